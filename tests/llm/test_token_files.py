"""Test token files against direct tokenizer output. All file corruption here is simulated."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from quarterbook.llm import queries, token_files
from quarterbook.llm.seekable import SeekableReader, SeekableWriter
from quarterbook.llm.token_files import read_token_files, write_token_files
from quarterbook.llm.words import sized_batches
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def word_file() -> str:
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


def expected_token_ids(
    tokenizer_file: str, rows: list[tuple], end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text, *_ in rows
    ]


def assert_token_files_match(spark, output_dir: str, expected: list[tuple]) -> None:
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [(queries.WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, tmp_path, name, by_word, end_id
):
    write_token_files(
        odd_docs,
        str(tmp_path),
        queries.resolve_tokenizer_path(name),
        end_id=end_id,
        by_word=by_word,
    )
    assert_token_files_match(
        spark,
        str(tmp_path),
        expected_token_ids(
            queries.resolve_tokenizer_path(name), make_edge_case_rows(), end_id
        ),
    )


def test_per_word_encoding_matches_full_text_encoding_when_cache_is_full(
    spark, tmp_path, word_file, monkeypatch
):
    for name, value in {
        "_BATCH_BYTES": 500,
        "_CACHED_WORDS": 30,
        "_WORDS_PER_CALL": 7,
    }.items():
        monkeypatch.setattr(token_files, name, value)
    rng = random.Random(0)
    fragments = [
        *"aeΣİ1.'<| \t\n\v\f\r\x1c\x85\xa0\u0301\u2028\N{GRINNING FACE}",
        " ",
        "'s",
        "<|endoftext|>",
        "ing",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(1000)
    ]
    write_token_files(
        make_documents(spark, rows),
        str(tmp_path / "a b%"),
        word_file,
        end_id=1,
        by_word=True,
    )
    assert_token_files_match(
        spark, str(tmp_path / "a b%"), expected_token_ids(word_file, rows, 1)
    )


def test_only_requested_documents_are_decompressed(spark, tmp_path, word_file):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 80)) for doc_id in range(100)]
    expected = expected_token_ids(word_file, rows, 1)
    write_token_files(
        make_documents(spark, rows), str(tmp_path), word_file, end_id=1, by_word=True
    )
    files = sorted(tmp_path.glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == [
        token for _, ids in expected for token in ids
    ]

    corrupted = bytearray(files[0].read_bytes())
    corrupted[40] ^= 1
    files[0].write_bytes(corrupted)
    requested_rows = read_token_files(spark, str(tmp_path), [99, 1, 1, 500]).collect()
    assert sorted((row.doc_id, row.ids) for row in requested_rows) == [
        expected[1],
        expected[99],
    ]
    with pytest.raises(Exception, match="frame 0 is damaged"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_truncation_and_bit_flips_never_cause_silent_corruption():
    frames = [b"first" * 20, b"", b"third"]
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for frame in frames:
        writer.add(frame)
    writer.finish(b"note")
    content = stream.getvalue()
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :],
        ):
            try:
                reader = SeekableReader(io.BytesIO(corrupted))
                actual = [
                    reader.frame(i) for i in range(len(reader.sizes))
                ], reader.note
            except ValueError:
                continue
            assert actual == (frames, b"note")


def test_writes_empty_table_and_rejects_non_empty_output_dir(
    spark, no_docs, tmp_path, word_file
):
    write_token_files(no_docs, str(tmp_path), word_file, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(no_docs, str(tmp_path), word_file, end_id=1)


def test_query_digests_match_token_file_contents(spark, odd_dir, word_file):
    expected = expected_token_ids(
        word_file, sorted(queries.read_documents(spark, odd_dir).collect()), 1
    )
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    digests = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    assert sorted(queries.token_file_digests(spark, odd_dir).collect()) == digests


def test_arrow_batch_size_is_bounded_for_long_texts(
    spark, tmp_path, word_file, monkeypatch
):
    spark.conf.unset(ARROW_BATCH_SETTING)
    rows_received = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def track_batches(batches):
        for batch in batches:
            rows_received.add(batch.num_rows)
            oversized_batches.add(int(batch.nbytes > 3 << 20))
            yield batch

    monkeypatch.setattr(
        token_files,
        "sized_batches",
        lambda batches, limit: sized_batches(track_batches(batches), limit),
    )
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "repeat('information ', 10000) AS text"
    )
    write_token_files(docs, str(tmp_path), word_file, end_id=1, by_word=True)
    assert (rows_received.value, oversized_batches.value) == (400, 0)
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None

    [(_, ids)] = expected_token_ids(word_file, [docs.first()], 1)
    digest = zlib.crc32(np.array(ids, "<u4").tobytes())
    stored_df = read_token_files(spark, str(tmp_path), packed=True).selectExpr(
        "doc_id", "start", "crc32(ids)"
    )
    assert sorted(stored_df.collect()) == [
        (doc_id, doc_id * len(ids), digest) for doc_id in range(400)
    ]


def test_preserves_session_arrow_batch_size(spark, no_docs, tmp_path, word_file):
    spark.conf.set(ARROW_BATCH_SETTING, "1000")
    try:
        write_token_files(no_docs, str(tmp_path), word_file, end_id=1)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "1000"
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def test_cache_memory_is_bounded_for_long_words(word_file, monkeypatch):
    monkeypatch.setattr(token_files, "_CACHED_BYTES", 100_000, raising=False)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(word_file)
    encode = token_files._CachingWordEncoder(tokenizer)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(100):
        text = f"{generate_text(rng, 20)} {rng.randbytes(2000).hex()}"
        assert encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]
    assert pa.total_allocated_bytes() - baseline_bytes < 200_000


def test_token_ids_stay_aligned_when_normalization_changes_word_length(word_file):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(word_file)
    fragments = [
        *"aİ1\x00\xa0\u0301\u0316\u0344\u0958\u0f73\u1100\u1161\u2000\N{GRINNING FACE}",
        "<|endoftext|>",
    ]
    encode = token_files._CachingWordEncoder(tokenizer)
    for _ in range(3):
        words = [
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1000)
        ]
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        assert encode(pa.array(words)).to_pylist() == expected
        assert encode(pa.array(["", " "])).to_pylist() == [[], []]
        assert encode(pa.array(words[::-1])).to_pylist() == expected[::-1]
