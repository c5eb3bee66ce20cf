"""Test each pipeline stage's output on a synthetic corpus with injected defects and on edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents, apply_random_edits, generate_text
from tests.support.comparing import collect_rows


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write clean documents 0 to 119, of equal length and from three sources, plus two for each filter to drop."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, "abc"[doc_id % 3])
        for doc_id, lang in enumerate(["en", "es"] * 60)
    ]
    bad_texts = [
        None,
        "1234 5678",
        rows[0][1].replace(" ", " | "),
        "the end",
        rows[1][1],
        apply_random_edits(rng, rows[2][1], 1),
    ]
    rows += [(doc_id, text, None, "a") for doc_id, text in enumerate(bad_texts, 120)]
    make_documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, planted_dir, monkeypatch):
    original_materialize = corpus_pipeline.materialize
    ids_by_stage = {}

    def materialize_spy(docs, name):
        materialized = original_materialize(docs, name)
        ids_by_stage[name] = Counter(row.doc_id for row in materialized.collect())
        return materialized

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    result = corpus_pipeline.run(spark, planted_dir).collect()
    assert ids_by_stage["language_id"] == Counter([*range(120), 122, 123, 124, 125])
    assert ids_by_stage["quality_rules"] == Counter([*range(120), 124, 125])
    assert ids_by_stage["near_duplicates"] == Counter(range(120))
    assert Counter(
        "abc"[doc_id % 3] for doc_id in ids_by_stage["source_mix"].elements()
    ) == {"a": 20, "b": 40, "c": 60}
    assert ids_by_stage["sentencepiece"] == ids_by_stage["source_mix"] and all(
        row.round_trip and row.ids for row in result
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, planted_dir)
    rows = collect_rows(result)
    if name == "sentencepiece":
        assert len(rows) == odd_docs.count()
    else:
        assert (
            result.columns == odd_docs.columns
            and rows
            and set(rows) <= set(collect_rows(odd_docs))
        )
    assert stage(spark, no_docs, planted_dir).collect() == []
