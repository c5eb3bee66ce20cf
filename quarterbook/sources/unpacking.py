"""Read steps that no Spark data source covers: unzipping, per-file charset detection and splitting text into chunks.

This runs inside tasks and never loops over records. Files are streamed in chunks aligned to record boundaries, so a
task's memory use does not depend on a file's uncompressed size and other tasks can process the chunks downstream.
Parsing them into records and fields is left to the expressions in `quarterbook.sources.delimited`.
"""

import codecs
import hashlib
import io
import itertools
import lzma
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

import pyarrow as pa

from quarterbook.sources.file_access import open_file

# A file's contents, or the URI to open it from.
Source = bytes | str

MEMBER_SUFFIXES = (".csv", ".txt")

PIECE_BYTES = 1 << 20

# A record must fit in a single column value. A file with a longer record is rejected entirely, never truncated.
RECORD_BYTES = 64 << 20

# Exceptions that `zipfile` raises for corrupt or encrypted data and unsupported compression methods.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# In these patterns `;` is a placeholder for the file's delimiter. Quoting can begin only at the start of a field.
_QUOTED_FIELD = rb'"(?<![^;\n]")(?:[^"]++|"")*+"'
_COMPLETE_FIELDS = rb'[^"\n]*+(?:(?:%s|(?<=[^;\n])")[^"\n]*+)*+' % _QUOTED_FIELD
_COMPLETE_RECORDS = rb"(?:%s\n)*+" % _COMPLETE_FIELDS
_EMPTY_LINE = re.compile(rb"\n(?=\r?\n)")


class _LongRecord(ValueError):
    def __init__(self):
        super().__init__(
            f"a record is longer than {RECORD_BYTES} bytes; a quote or a line end may be missing"
        )


def archive_pieces(source: Source, delimiters: str, with_text: bool) -> Iterator[dict]:
    """Yield the chunks of an archive's CSV and TXT members. A corrupt archive or member yields one `error` chunk."""
    with ExitStack() as stack:
        try:
            archive = _open_archive(stack.enter_context(_open_source(source)))
        except _READ_ERRORS as exc:
            yield _describe_error(exc)
            return
        for name, entry in {
            entry.filename: entry for entry in archive.infolist()
        }.items():
            if name.lower().endswith(MEMBER_SUFFIXES):
                for chunk in _read_chunks_or_error(
                    partial(archive.open, entry), delimiters, with_text
                ):
                    yield {"member_name": name, **chunk}


def file_pieces(source: Source, delimiters: str) -> Iterator[dict]:
    """Return the chunks of an uncompressed file, or one `error` chunk if it is unreadable."""
    return _read_chunks_or_error(
        partial(_open_source, source), delimiters, with_text=True
    )


def expand_batches(
    read: Callable[[Source], Iterator[dict]],
    source: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each row into the chunks that `read` returns for its `source` column, passing other columns through."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for content, passthrough in zip(
            batch[source], batch.drop_columns(source).to_pylist()
        ):
            for chunk in read(content.as_py() or b""):
                buffer.append(passthrough | chunk)
                buffered_bytes += len(chunk.get("text", b"")) + len(
                    chunk.get("header_line", b"")
                )
                if buffered_bytes >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _open_source(source: Source) -> BinaryIO:
    return open_file(source) if isinstance(source, str) else io.BytesIO(source)


def _describe_error(exc: Exception) -> dict:
    return {"error": f"{type(exc).__name__.lstrip('_')}: {exc}"}


def _open_archive(stream: BinaryIO) -> zipfile.ZipFile:
    starts_with_member = stream.read(4) == b"PK\x03\x04"
    archive = zipfile.ZipFile(stream)
    # In a truncated download, the last central directory may belong to a nested archive.
    if starts_with_member and all(entry.header_offset for entry in archive.infolist()):
        raise zipfile.BadZipFile("the closing directory is missing")
    return archive


def _read_chunks_or_error(
    open_stream: Callable[[], BinaryIO], delimiters: str, with_text: bool
) -> Iterator[dict]:
    chunks = _iter_chunks(open_stream, delimiters, with_text)
    try:
        # The whole file is read and validated before the first chunk is yielded, so it is never partially ingested.
        first = next(chunks)
    except _READ_ERRORS as exc:
        first = _describe_error(exc)
    return itertools.chain([first], chunks)


def _iter_chunks(
    open_stream: Callable[[], BinaryIO], delimiters: str, with_text: bool
) -> Iterator[dict]:
    """Yield the file's metadata chunk, then the text after the header as UTF-8 data chunks."""
    with open_stream() as stream:
        metadata = _read_file_metadata(stream, with_digest=not with_text)
    is_utf8 = metadata["charset"] == "UTF-8"

    def to_utf8(raw: bytes) -> bytes:
        return raw if is_utf8 else raw.decode("latin-1").encode()

    def read_header(stream: BinaryIO) -> bytes:
        line = to_utf8(stream.readline(RECORD_BYTES + 4)).removeprefix(codecs.BOM_UTF8)
        while line in (b"\n", b"\r\n"):
            line = to_utf8(stream.readline(RECORD_BYTES + 1))
        if len(line) > RECORD_BYTES:
            raise _LongRecord
        return re.sub(rb"\r?\n", b"", line)

    def iter_text_chunks() -> Iterator[bytes]:
        with open_stream() as stream:
            read_header(stream)
            yield from _align_to_record_boundaries(
                map(to_utf8, iter(partial(stream.read, PIECE_BYTES), b"")), delimiter
            )

    with open_stream() as stream:
        header = read_header(stream)
    field_counts = {
        sep: _mask_quoted_fields(header, sep).count(sep) + 1
        for sep in map(str.encode, delimiters)
    }
    delimiter = next((sep for sep, width in field_counts.items() if width > 1), None)
    layout = {"delimiter": delimiter, "header_line": header} if delimiter else {}
    if delimiter and metadata["size_bytes"] * (1 if is_utf8 else 2) > RECORD_BYTES:
        deque(iter_text_chunks(), maxlen=0)
    yield metadata | layout

    record_offset, previous = 0, b""
    for text in iter_text_chunks() if delimiter and with_text else ():
        record_offset += (
            _count_records(previous, delimiter, field_counts[delimiter])
            if previous
            else 0
        )
        yield {**layout, "records_before": record_offset, "text": (previous := text)}


def _read_file_metadata(stream: BinaryIO, with_digest: bool) -> dict:
    """Scan a whole file and return its size, charset and, optionally, its SHA-256 digest."""
    size = 0
    digest = hashlib.sha256()
    charset = "UTF-8"
    decoder = codecs.getincrementaldecoder("utf-8")()
    for chunk in itertools.chain(iter(partial(stream.read, PIECE_BYTES), b""), [b""]):
        size += len(chunk)
        if with_digest:
            digest.update(chunk)
        if charset == "UTF-8":
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                charset = "ISO-8859-1"
    return {
        "size_bytes": size,
        "sha256": digest.hexdigest() if with_digest else None,
        "charset": charset,
    }


def _align_to_record_boundaries(
    chunks: Iterator[bytes], delimiter: bytes
) -> Iterator[bytes]:
    """Re-split chunks so that each one ends on a record boundary.

    Each chunk is scanned once. A buffered partial record is represented by a prefix of at most one byte that restores
    the scanner's state: inside a quoted field, where a quote would open one, or where a quote is a literal character.
    """
    records_re, fields_re = (
        re.compile(pattern.replace(b";", delimiter))
        for pattern in (_COMPLETE_RECORDS, _COMPLETE_FIELDS)
    )
    buffer, state = bytearray(), b""
    for chunk, next_chunk in itertools.pairwise(itertools.chain(chunks, [b""])):
        if not next_chunk and len(buffer) + len(chunk) <= RECORD_BYTES:
            yield bytes(buffer) + chunk
            return
        scan_input = state + chunk
        remainder = scan_input[records_re.match(scan_input).end() :]
        has_boundary = len(remainder) < len(scan_input)
        continuation_bytes = (
            fields_re.match(scan_input).end() - len(state)
            if has_boundary
            else len(chunk)
        )
        if max(len(buffer) + continuation_bytes, len(remainder)) > RECORD_BYTES:
            raise _LongRecord
        buffer += chunk
        if has_boundary:
            yield bytes(buffer[: len(buffer) - len(remainder)])
            buffer = bytearray(remainder)
        state = (
            b'"'
            if not fields_re.fullmatch(remainder)
            else b"x" if fields_re.fullmatch(remainder + b'"') else b""
        )
    if buffer:
        yield bytes(buffer)


def _count_records(text: bytes, delimiter: bytes, width: int) -> int:
    """Count the complete records in `text`, excluding empty lines and records with more fields than the header."""
    masked = _mask_quoted_fields(text, delimiter)
    separators = masked.translate(
        None, delete=bytes(set(range(256)) - set(delimiter + b"\n"))
    )
    return (
        separators.count(b"\n")
        - separators.count(delimiter * width + b"\n")
        - len(_EMPTY_LINE.findall(b"\n" + masked))
    )


def _mask_quoted_fields(text: bytes, delimiter: bytes) -> bytes:
    return re.sub(_QUOTED_FIELD.replace(b";", delimiter), b"_", text)
