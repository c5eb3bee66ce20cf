"""Test held-out accuracy on synthetic languages, including two closely related pairs."""

import random
import re
import statistics
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quarterbook.llm import queries
from quarterbook.llm.language_id import (
    OneVsOneClassifier,
    _extract_features,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    LANGUAGES,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.comparing import collect_rows


def make_labelled_documents(spark, seed: int, count: int):
    rng = random.Random(seed)
    languages = rng.choices([*LANGUAGES, "en", "en"], k=count)
    return make_documents(
        spark,
        (
            (doc_id, generate_text(rng, rng.randint(10, 60), lang), lang)
            for doc_id, lang in enumerate(languages)
        ),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_documents(spark, 0, 900), texts_per_language=60
    )


def test_hierarchical_model_distinguishes_related_languages(spark, model):
    families = {name: classifier.options for name, classifier in model.within.items()}
    assert families == {"Germanic": ["de", "en", "nl"], "Romance": ["es", "pt"]}
    assert [
        len(classifier.weights) for classifier in (model.family, *model.within.values())
    ] == [1, 3, 1]
    rows = identify_languages(make_labelled_documents(spark, 1, 500), model).collect()
    assert statistics.mean(row.lang == row.lang_pred for row in rows) > 0.99
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    assert (
        model.predict(
            generate_text(rng, 3000, "es") + generate_text(rng, 30_000, "de")
        )[0]
        == "de"
    )


def test_features_are_sqrt_of_hashed_char_ngram_frequencies():
    for text in {row[1] for row in make_edge_case_rows() if row[1] is not None} | {
        "a",
        "İ",
        "ΟΔΟΣ",
        "a  b\u2003 c.",
    }:
        normalized, counts = (
            " ".join(["", *re.findall(r"[a-z\x80-\U0010ffff]+", text.lower()), ""]),
            Counter(),
        )
        for start in range(len(normalized)):
            ngram_hash = 0
            for character in normalized[start : start + 4]:
                ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
                counts[ngram_hash >> 17] += 1
        features, values = _extract_features(text)
        frequencies = (
            np.array([counts[feature] for feature in sorted(counts)]) / counts.total()
        )
        assert features.tolist() == sorted(counts)
        assert values.tolist() == np.sqrt(frequencies, dtype=np.float32).tolist()


def test_prediction_avoids_extra_copies_of_words_and_ngrams(model):
    text = generate_text(random.Random(3), 50_000)
    tracemalloc.start()
    try:
        model.predict(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Allow 4 bytes per character, plus 8 bytes for each of its four n-grams.
    assert peak_bytes < 40 * len(text)


@pytest.mark.parametrize(
    "margins, winner, closest",
    [
        ([1, 0.5, -2], "a", 0.5),
        ([1, -2, 0.5], "c", -0.5),
        ([1, -1, 1], "c", -1),
        ([0, 0, 0], "c", 0),
    ],
)
def test_breaks_ties_by_minimum_margin_then_last_label(margins, winner, closest):
    classifier = OneVsOneClassifier(["a", "b", "c"], np.float32(margins).reshape(3, 1))
    assert classifier.decide(np.int16([0]), np.float32([1])) == (
        winner,
        1 / (1 + np.exp(-4.0 * closest)),
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and rows[0]["row"] == "row"
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )

    filtered_df = filter_by_language(odd_docs, model, min_score=0.8, languages=["en"])
    assert set(collect_rows(filtered_df)) == {
        row for row in collect_rows(odd_docs) if len((row[1] or "").split()) > 20
    }
    assert filter_by_language(no_docs, model).collect() == []


def test_fits_with_zero_or_one_language(spark, no_docs):
    assert fit_language_model(no_docs).predict("some text") == ("und", 0)
    single_language_df = make_documents(
        spark,
        [
            (1, "abc", "xx"),
            (1, "abc", "xx"),
            (2, "123", "yy"),
            (3, None, "zz"),
            (4, "abc", None),
        ],
    )
    assert fit_language_model(single_language_df).predict("some text") == ("xx", 1)


def test_query_is_accurate_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    docs = queries.read_documents(spark, sample_dir)
    rows = sorted(queries.document_languages(spark, sample_dir).collect())
    true_labels = dict(collect_rows(docs["doc_id", "lang"]))
    assert (
        statistics.mean(
            row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
        )
        > 0.98
    )

    relabelled_df = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    relabelled_df.drop("source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == rows
