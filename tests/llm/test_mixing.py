"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from quarterbook.llm import queries
from quarterbook.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.support.comparing import collect_rows


def make_source_weights(spark, **weights: int):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def assert_near_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        size, target = rows[0].source_size, rows[0].target
        rate = target / size if size else 0
        assert size == sum(row.size for row in rows)
        assert {row.copies for row in rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.001
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "\uffff", "\N{GRINNING FACE}", None]
    weights = assign_cyclic_weights(
        make_documents(spark, ((1, "x", None, source) for source in sources * 2))
    )
    assert dict(weights.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3]))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 390,
        "larger": 400,
        "unweighted": 100,
        "blank": 0,
    }
    docs = make_documents(
        spark,
        (
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ),
    )
    plan = plan_mix(
        docs,
        make_source_weights(
            spark, tiny=4, small=2, large=1, larger=3, blank=5, absent=9
        ),
    )
    # Capping "tiny" at 30 of the 1,000 words raises "small" from 200 to 323, so it is capped at 300, leaving 670 to allocate.
    expected = {
        "tiny": 30,
        "small": 300,
        "large": 167.5,
        "larger": 502.5,
        "unweighted": 0,
        "blank": 0,
    }
    assert dict(collect_rows(plan.select("source", "target"))) == pytest.approx(
        expected
    )


def test_sampling_skewed_sources_is_independent_of_partitioning(
    spark, configure, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "w " * int(rng.paretovariate(1.2) * 9),
            None,
            rng.choice("aaaabcdefgh"),
        )
        for doc_id in range(3000)
    ]
    docs = make_documents(spark, rows)
    weights = assign_cyclic_weights(docs)
    plan = sorted(plan_mix(docs, weights).collect())
    assert_near_targets(plan)
    configure({"spark.sql.shuffle.partitions": "5"})
    assert (
        sorted(plan_mix(make_documents(spark, rows[::-1]), weights).collect()) == plan
    )
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != plan


def test_mix_matches_plan_for_edge_case_rows(odd_docs, no_docs):
    weights = assign_cyclic_weights(odd_docs)
    plan = plan_mix(odd_docs, weights).collect()
    assert len(plan) == len(make_edge_case_rows())
    assert_near_targets(plan)

    mixed_df = mix(odd_docs, weights)
    rows = collect_rows(mixed_df)
    assert mixed_df.columns == odd_docs.columns and set(rows) <= set(
        collect_rows(odd_docs)
    )
    assert Counter(row[0] for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert mix(no_docs, assign_cyclic_weights(no_docs)).collect() == []


def test_rows_differing_only_in_passthrough_columns_are_sampled_separately(
    spark, as_if_large
):
    docs = make_documents(
        spark, [(None, "the same words", f"label {i}", "a") for i in range(1000)]
    )
    copies = Counter(
        row.lang
        for row in mix(docs, make_source_weights(spark, a=1), share=1.5).collect()
    )
    assert Counter(copies.values()) == {1: 500, 2: 500}


def test_query_approximately_preserves_total_word_count(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.03
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
