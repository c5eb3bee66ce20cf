"""Test language model scores against the recursive definition of Stupid Backoff."""

import math
import random
from collections import Counter

import pytest

from quarterbook.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    extract_terms,
)
from tests.support.comparing import assert_same_rows, collect_rows


def expected_ngram_counts(text: str | None, order: int) -> Counter:
    terms = tuple(extract_terms(text))
    ends = range(1, len(terms) + 1)
    return Counter(
        terms[end - length : end]
        for end in ends
        for length in range(min(order, end) + 1)
    )


def expected_scores(
    rows: list[tuple], corpus: list[tuple] | None, order: int
) -> list[tuple]:
    corpus_counts = Counter()
    for row in rows if corpus is None else corpus:
        corpus_counts.update(expected_ngram_counts(row[1], order))

    def score_ngram(ngram: tuple, excluded_counts: Counter) -> float:
        count, context_count = (
            corpus_counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        if count:
            return count / context_count
        return 0.4 * (
            score_ngram(ngram[1:], excluded_counts)
            if len(ngram) > 1
            else 1 / max(context_count, 1)
        )

    results = []
    for doc_id, text, *_ in rows:
        terms, excluded_counts = tuple(extract_terms(text)), expected_ngram_counts(
            text if corpus is None else "", order
        )
        log_score = math.fsum(
            math.log10(score_ngram(terms[max(end - order, 0) : end], excluded_counts))
            for end in range(1, len(terms) + 1)
        )
        oov_count = sum(
            corpus_counts[(term,)] == excluded_counts[(term,)] for term in terms
        )
        results.append(
            (
                doc_id,
                len(terms),
                oov_count,
                log_score,
                10 ** (-log_score / len(terms)) if terms else None,
            )
        )
    return results


def test_score_matches_hand_computed_value(spark):
    corpus = make_documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c e")])
    (row,) = score_documents(
        make_documents(spark, [(9, "A, b c e z!")]), corpus
    ).collect()
    expected = (2 / 8) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 8)
    assert row[:4] == (9, 5, 1, pytest.approx(math.log10(expected)))


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_skewed_corpus_across_many_blocks(spark, order):
    rng = random.Random(order)
    rows = [
        (
            doc_id,
            (
                generate_text(rng, rng.randrange(40))
                if doc_id % 3
                else "the same old text"
            ),
        )
        for doc_id in range(300)
    ]
    scores_df = score_documents(
        make_documents(spark, rows), order=order, block_bytes=3000
    )
    assert_same_rows(collect_rows(scores_df), expected_scores(rows, None, order))


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    assert_same_rows(
        collect_rows(score_documents(odd_docs)),
        expected_scores(make_edge_case_rows(), None, 3),
    )
    assert_same_rows(
        collect_rows(score_documents(odd_docs, no_docs)),
        expected_scores(make_edge_case_rows(), [], 3),
    )
    assert score_documents(no_docs).collect() == []
    assert score_documents(make_documents(spark, [(1, None)])).collect() == [
        (1, 0, 0, 0.0, None)
    ]
