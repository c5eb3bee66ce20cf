"""Test BPE token IDs against `sentencepiece`, and unigram token IDs against exhaustive segmentation."""

import random
from functools import cache

import pytest
import sentencepiece

from quarterbook.llm import queries
from quarterbook.llm.piece_lattice import (
    decode_documents,
    encode_documents,
    segment_words,
)
from quarterbook.llm.piece_model import PieceModel
from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.support.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def encode_with_reference_library(processor, rows: list[tuple]) -> list[tuple]:
    encoded = [(row[0], row[1] or "", processor.encode(row[1] or "")) for row in rows]
    return [
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 20_000}, {"lattice_bytes": 2}],
)
def test_token_ids_match_sentencepiece_regardless_of_size_limits(
    spark, model, library, as_if_large, bounds
):
    rng = random.Random(str(bounds))
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(600)]
    for alphabet in (" ", "-", "= ", "ab", "*/", "e n", "a▁\n", "─é\U0001f9ff"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(40)
        ]
    rows = list(enumerate(texts + texts[:1] * 400))
    encoded_df = encode_documents(make_documents(spark, rows), model, **bounds)
    assert_same_rows(
        collect_rows(encoded_df), encode_with_reference_library(library, rows)
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    pieces = sorted(
        {
            "▁",
            "a",
            "b",
            *("".join(rng.choices("aab▁é", k=rng.randint(2, 4))) for _ in range(60)),
        }
    )
    vocab = {
        piece: (256 + i, -rng.uniform(1, 9)) for i, piece in enumerate([*pieces, "é"])
    }
    scores = dict(vocab.values())

    @cache
    def best_score(text: str) -> float:
        prefixes = (piece for piece in vocab if text.startswith(piece))
        return max(
            (vocab[prefix][1] + best_score(text[len(prefix) :]) for prefix in prefixes),
            default=0.0,
        )

    texts = ["".join(rng.choices("aab é", k=rng.randint(1, 30))) for _ in range(200)]
    encoded_df = encode_documents(
        make_documents(spark, enumerate([*texts, "ñ"])),
        PieceModel(vocab, range(256), merges=False),
    )
    *in_vocab_rows, oov_row = sorted(encoded_df.collect())
    assert all(row.round_trip for row in in_vocab_rows) and oov_row.ids == [
        vocab["▁"][0],
        *"ñ".encode(),
    ]
    expected = [best_score(f" {text}".replace(" ", "▁")) for text in texts]
    assert [sum(map(scores.get, row.ids)) for row in in_vocab_rows] == pytest.approx(
        expected
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, model, library):
    decoded = collect_rows(decode_documents(encode_documents(odd_docs, model), model))
    expected = [
        (*encoded, row[1] or "")
        for encoded, row in zip(
            encode_with_reference_library(library, make_edge_case_rows()),
            make_edge_case_rows(),
        )
    ]
    assert_same_rows(decoded, expected)
    assert encode_documents(no_docs, model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    text_by_ids = {
        (1, *hello_ids, 2): "hello",
        (*hello_ids, 0, -5, 99_999, None): "hello" + " ⁇ " * 4,
        (3 + 0xC3,): "\ufffd",
        (): "",
    }
    encoded_df = spark.createDataFrame(
        [(list(ids), 1) for ids in text_by_ids] + [(None, 1)],
        "ids array<int>, text int",
    )
    assert [row.text for row in decode_documents(encoded_df, model).collect()] == [
        *text_by_ids.values(),
        None,
    ]


def test_segmentation_uses_one_shuffle_and_no_python_udfs(spark, model):
    plan = get_query_plan(
        segment_words(
            spark.range(9).selectExpr("binary(string(id)) AS word", "id AS uses"), model
        )
    )
    assert (
        plan.count(") Exchange") == 1
        and "Python" not in plan
        and "BroadcastHashJoin" in plan
    )


def test_query_matches_sentencepiece_on_sample_data(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = encode_with_reference_library(
        library, queries.read_documents(spark, data_dir).collect()
    )
    assert_same_rows(collect_rows(queries.piece_ids(spark, data_dir)), expected)
