"""Read and write compressed token id files with random access by document.

A folder contains `part-N.zst` files in Zstandard's seekable format and a Parquet `manifest` that lists them. Each frame
stores one document's token ids as little-endian unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit.
Each file's metadata (`note`) stores its document ids and the token dtype as an Arrow stream.
"""

import io
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_extract, xxhash64
from tokenizers import Tokenizer

from quarterbook import storage
from quarterbook.llm.frames import select_texts
from quarterbook.llm.running_totals import with_running_totals
from quarterbook.llm.seekable import SeekableReader, SeekableWriter
from quarterbook.llm.task_memory import returns_memory, small_arrow_batches
from quarterbook.llm.words import (
    ROW_BYTES,
    counts_to_offsets,
    find_run_starts,
    sized_batches,
    split_words,
)
from quarterbook.sources.file_access import resolve_filesystem

_BATCH_BYTES = 8 << 20
_TRANSFER_BYTES = 2 << 20
_CACHED_WORDS = 2_000_000
_CACHED_BYTES = 64 << 20
_WORDS_PER_CALL = 2_000
_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    by_word: bool = False,
    file_text_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new `folder`, sorted by `doc_id`.

    tokenizer_file: a `tokenizers` JSON file. Its special tokens, padding and truncation are not applied.
    by_word: encode each distinct word once per task, which is many times faster. This produces the same ids if the
        tokenizer splits on whitespace and discards it, as tokenizers with an end-of-word suffix do.
    file_text_bytes: approximate bytes of input text per output file.

    Each task writes a hidden temporary file through Arrow's filesystem API and renames it on completion, so a retried
    task only overwrites its own file. The manifest is written last: a folder without one is incomplete.

    A null or empty text produces only `end_id`. Duplicate rows are preserved, null document ids sort first, and other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, folder, ""):
        raise ValueError(f"{folder} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer.to_str())
    folder_uri = storage.qualify_path(spark, folder)

    @returns_memory
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encode = (_CachingWordEncoder if by_word else _TextEncoder)(
                Tokenizer.from_str(tokenizer_bc.value)
            )
            rebatched = sized_batches(chain([first_batch], batches), _BATCH_BYTES)
            name = f"part-{TaskContext.get().partitionId():07d}.zst"
            yield _write_file(
                folder_uri,
                name,
                ((b["doc_id"], encode(b["text"])) for b in rebatched),
                end_id,
                id_type,
            )

    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_files = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // file_text_bytes)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    ordered = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    written = ordered.mapInArrow(
        write_partition,
        "file string, first_id long, last_id long, n_docs long, n_tokens long",
    )
    with small_arrow_batches(spark, _TRANSFER_BYTES):
        entries = storage.materialize(written, "files")
    manifest = with_running_totals(entries, ["file"], start=col("n_tokens"))
    manifest.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (its token offset across all files), `n_tokens` and `ids`.

    With `doc_ids`, files are pruned by id range and only matching frames are read; unknown ids are ignored.
    With `packed`, `ids` is a binary column of little-endian unsigned 32-bit integers instead of an array. Every frame
    read is verified against its checksum, and a corrupt frame fails the job.
    """
    folder_uri = storage.qualify_path(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def should_read_file(entry: dict) -> bool:
        if requested_ids is None or entry["first_id"] is None:
            return requested_ids is None
        return requested_ids.searchsorted(
            entry["first_id"]
        ) < requested_ids.searchsorted(entry["last_id"], "right")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in filter(
            should_read_file,
            chain.from_iterable(batch.to_pylist() for batch in batches),
        ):
            file_system, path = resolve_filesystem(folder_uri)
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                source = (
                    io.BufferedReader(stream, _BUFFER_BYTES)
                    if requested_ids is None
                    else stream
                )
                yield from _read_documents(
                    SeekableReader(source), entry["start"], requested_ids, packed
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    partition_id = regexp_extract("file", r"\d+", 0).cast("int")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionById(max(manifest.count(), 1), partition_id).mapInArrow(
        read_partition, schema
    )


def _write_file(
    folder_uri: str,
    name: str,
    encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    id_type: str,
) -> pa.RecordBatch:
    """Write batches of document ids and their token ids, and return the file's manifest entry."""
    file_system, folder = resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    end_bytes = np.array([end_id], id_type).tobytes()
    doc_id_chunks, n_tokens = [], 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_ids, token_lists in encoded_batches:
            tokens = token_lists.values.to_numpy().astype(id_type)
            for document in np.split(tokens, token_lists.offsets.to_numpy()[1:-1]):
                writer.add(document.tobytes() + end_bytes)
            # Copy the ids so that the batch's texts can be freed.
            doc_id_chunks.append(pa.concat_arrays([doc_ids]))
            n_tokens += len(tokens) + len(doc_ids)
        index = pa.table(
            {"doc_id": pa.concat_arrays(doc_id_chunks)}, metadata={"id_type": id_type}
        )
        index_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(index_buffer, index.schema) as index_writer:
            index_writer.write_table(index)
        writer.finish(index_buffer.getvalue().to_pybytes())
    file_system.move(temp_path, f"{folder}/{name}")
    first_id, last_id = pc.min_max(index["doc_id"]).as_py().values()
    stats = {
        "first_id": first_id,
        "last_id": last_id,
        "n_docs": index.num_rows,
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {
            "file": [name],
            **{key: pa.array([value], pa.int64()) for key, value in stats.items()},
        }
    )


def _read_documents(
    reader: SeekableReader,
    file_start: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    index = pa.ipc.open_stream(reader.note).read_all()
    doc_ids = index["doc_id"].combine_chunks()
    id_type = np.dtype(index.schema.metadata[b"id_type"].decode())
    lengths = reader.sizes.astype(np.int64) // id_type.itemsize
    starts = file_start + counts_to_offsets(lengths)
    frames = (
        np.arange(len(lengths))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids)))
    )
    batch_ids = counts_to_offsets(lengths[frames])[:-1] * 4 // _BATCH_BYTES
    for indices in np.split(frames, find_run_starts(batch_ids))[1:]:
        documents = [
            np.frombuffer(reader.frame(frame_index), id_type).astype("<i4")
            for frame_index in indices
        ]
        ids = pa.array(
            [document.tobytes() for document in documents] if packed else documents
        )
        columns = {
            "doc_id": doc_ids.take(indices),
            "start": starts[indices],
            "n_tokens": lengths[indices],
            "ids": ids,
        }
        yield pa.record_batch(columns)


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )


class _CachingWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    The cache is limited by `_CACHED_WORDS` and `_CACHED_BYTES`. It grows by one chunk per batch and is never copied
    in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cache = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        vocab_indices = pc.index_in(self._cache["word"], words.vocabulary)
        cached_ids = self._cache["ids"].filter(vocab_indices.is_valid())
        positions = np.full(len(words.vocabulary), -1)
        positions[vocab_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.vocabulary.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))
        word_batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode, word_batches), cached_ids.type
        ).combine_chunks()
        entries = pa.table({"word": new_words, "ids": new_ids})
        if (
            len(entries)
            and len(self._cache) < _CACHED_WORDS
            and self._cache.nbytes + entries.nbytes <= _CACHED_BYTES
        ):
            self._cache = pa.concat_tables([self._cache, entries])
        return words.joined(
            pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one string so normalization runs once. Assign each token to the word it starts in."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        space_offsets = np.cumsum(pc.utf8_length(words).to_numpy()[:-1] + 1) - 1
        token_counts = np.bincount(
            space_offsets.searchsorted(token_starts, "right"), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(token_counts), np.array(encoding.ids, np.int32)
        )
