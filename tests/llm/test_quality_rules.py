"""Test quality counts against a reference implementation, and each rule on a failing text. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from quarterbook.llm import queries
from quarterbook.llm.quality_rules import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, get_query_plan, collect_rows

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a "] * 14 + [
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "#",
        "\xa0",
        "\N{GRINNING FACE}\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(500)]
    texts += [
        *("a " * word_count for word_count in (7, 8, 9, 200_000)),
        *(row[1] for row in make_edge_case_rows()),
    ]
    counts_df = assess_quality(make_documents(spark, enumerate(texts))).select(
        "doc_id", *BASE_COUNTS
    )
    assert_same_rows(
        collect_rows(counts_df),
        [(doc_id, *expected_counts(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_only_its_violating_text(spark):
    words = generate_text(random.Random(0), 120).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    text_by_rule = {
        "": "\n".join(lines),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join([*words, "x" * 2000]),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "few_stop_words": " ".join(f"{word}x" for word in words),
        "repeated_lines": " ".join(words) + "\nmore" * 6,
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    assessed = assess_quality(
        make_documents(
            spark, ((1, text, None, rule) for rule, text in text_by_rule.items())
        )
    ).collect()
    verdicts = {row.source: (";".join(row.failed_rules), row.kept) for row in assessed}
    assert verdicts == {rule: (rule, not rule) for rule in text_by_rule}


def test_supports_custom_rules_with_inclusive_bounds(spark):
    docs = make_documents(
        spark,
        enumerate(
            [
                "# a b c d e f g h i",
                "### a b c d e f g h i",
                "#### a b c d e f g h i",
                "",
            ]
        ),
    )
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.2, at_most=0.3)
    ]
    assert sorted(row.doc_id for row in filter_by_quality(docs, rules).collect()) == [
        1,
        3,
    ]
    assert filter_by_quality(docs, []).count() == 4
    with pytest.raises(ValueError):
        QualityRule("unknown", "n_emoji")


def test_preserves_input_columns_for_edge_case_rows(odd_docs, no_docs):
    assessed = assess_quality(odd_docs).collect()
    assert len(assessed) == len(make_edge_case_rows()) and assessed[0]["a.b"] == "a.b"
    passing_ids = {row.doc_id for row in assessed if row.kept is True}
    assert passing_ids == {
        row[0] for row in make_edge_case_rows() if len((row[1] or "").split()) >= 20
    }
    assert_same_rows(
        collect_rows(filter_by_quality(odd_docs)),
        [row for row in collect_rows(odd_docs) if row[0] in passing_ids],
    )
    assert assess_quality(no_docs).collect() == []


def test_query_matches_labels_and_uses_no_python_udfs(spark, sample_dir):
    quality_df = queries.document_quality(spark, sample_dir)
    labelled = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(row.kept != row.base_failed for row in labelled if row.quality)
    assert sum(row.kept for row in labelled if not row.quality) < 0.05 * sum(
        not row.quality for row in labelled
    )
    plan = get_query_plan(quality_df.filter("kept"))
    assert "Python" not in plan and "Join" not in plan and plan.count("[#*$%&|<>]") == 1
