"""Test that the scaling utilities match naive implementations and distribute a hot key with a third of the rows."""

import itertools
import random
import statistics
import threading
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
)
from quarterbook.operators.moments import sum_moments, with_moments, with_statistics
from quarterbook.scaling.components import find_connected_components
from quarterbook.scaling.edit_distance import find_similar_pairs
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.ranking import with_position
from quarterbook.scaling.sizes import get_broadcast_threshold, estimate_size_bytes
from quarterbook.scaling.skew import (
    FrequentKeys,
    repartition_with_salting,
    aggregate_per_group,
)
from quarterbook.storage import materialize
from tests.support.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and another third have a null key."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 6000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(
        (col("id") % 3000).alias("key"), col("id").alias("value")
    )


def get_largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        collect_rows(lookup_join(skewed, lookup, ["key"], how)),
        collect_rows(skewed.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("lookup_partitions", [2, 24])
def test_join_distributes_hot_keys_on_lookup_side(
    spark, skewed, as_if_large, how, lookup_partitions
):
    left_df = spark.range(0, 60, numPartitions=3).select(
        nullif(col("id") % 6, lit(5)).alias("key"), "id"
    )
    joined_df = lookup_join(
        left_df, skewed.coalesce(lookup_partitions), ["key"], how, repeats=True
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(skewed, "key", how))
    )
    assert get_largest_task_share(joined_df) < 0.6


def test_salting_distributes_hot_keys(skewed, lookup, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "24"})
    assert get_largest_task_share(skewed.join(lookup, "key", "left")) > 0.4
    assert get_largest_task_share(lookup_join(skewed, lookup, ["key"], "left")) < 0.2
    assert get_largest_task_share(repartition_with_salting(skewed, ["key"])) < 0.2


def test_salting_splits_hot_key_concentrated_in_one_partition(
    spark, lookup, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    clustered_df = spark.range(0, 6000, numPartitions=3).withColumn(
        "key", greatest("id", lit(2000))
    )
    assert (
        get_largest_task_share(lookup_join(clustered_df, lookup, ["key"], "left"))
        < 0.15
    )


def test_broadcast_decision_uses_uncompressed_lookup_size(spark, skewed):
    compressible_df = materialize(
        spark.range(3000).selectExpr("id AS key", "repeat('x', 10000) AS text"), "bulky"
    )
    assert estimate_size_bytes(compressible_df) < get_broadcast_threshold(spark)
    assert "SortMergeJoin" in get_query_plan(
        lookup_join(skewed, compressible_df, ["key"])
    )


def test_lookup_is_broadcast_only_within_threshold(skewed, lookup, configure):
    overestimated_df = lookup.join(lookup.select("value"), "value")
    assert "SortMergeJoin" not in get_query_plan(lookup_join(skewed, lookup, ["key"]))
    assert "SortMergeJoin" not in get_query_plan(
        lookup_join(skewed, overestimated_df, ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "SortMergeJoin" in get_query_plan(lookup_join(skewed, lookup, ["key"]))


def test_aggregate_per_group_matches_plain_aggregation_on_skewed_data(skewed):
    df = materialize(skewed.withColumn("part", spark_partition_id()), "rows")

    def count_distinct_partitions(input_df):
        return input_df.distinct().groupBy("key").count()

    hot_keys = FrequentKeys(df, ["key"])
    assert len(hot_keys) == 2
    assert_same_rows(
        collect_rows(
            aggregate_per_group(df, ["key"], count_distinct_partitions, hot_keys)
        ),
        collect_rows(count_distinct_partitions(df)),
    )


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(0, 3000, numPartitions=5).withColumn(
        "size", greatest(col("id") * 7919 % 900, lit(300))
    )
    ranked_df = with_position(df, desc("size"), "id")
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert sorted(collect_rows(ranked_df)) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]
    assert len(ranked_df.inputFiles()) > 1


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(-50, 1000), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    ring = nodes[650:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], "high long, low long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_rows(find_connected_components(edges_df)), expected)


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(
    "max_edits, block_size", [(2, 10_000), (2, 12), (1, 5), (3, 400)]
)
def test_similar_pairs_match_brute_force_for_any_block_size(
    spark, max_edits, block_size
):
    rng = random.Random(max_edits + block_size)
    stems = (
        "".join(rng.choices("abç\N{GRINNING FACE}", k=rng.randrange(7)))
        for _ in range(300)
    )
    texts = list(
        enumerate(
            sorted(
                {
                    (rng.choice("xxy"), stem + rng.choice(["", " ltda"]))
                    for stem in stems
                }
            )
        )
    )
    expected = [
        (left_id, right_id, distance)
        for (left_id, left), (right_id, right) in itertools.combinations(texts, 2)
        if left[0] == right[0]
        and (distance := edit_distance(left[1], right[1])) <= max_edits
    ]
    df = spark.createDataFrame(
        [(text_id, *entry) for text_id, entry in texts],
        "id long, state string, text string",
    )
    assert_same_rows(
        collect_rows(
            find_similar_pairs(
                materialize(df, "texts"), ["state"], max_edits, block_size
            )
        ),
        expected,
    )


def test_stddev_is_numerically_stable_for_large_and_nearly_equal_amounts(spark):
    large_amount = Decimal("9999999999999.00")
    close_amounts = [
        large_amount,
        large_amount + Decimal("0.01"),
        large_amount + Decimal("0.03"),
    ]
    groups = {
        "near": close_amounts,
        "equal": [large_amount] * 7,
        "wide": [-large_amount, large_amount],
    }
    df = spark.createDataFrame(
        [(name, amount) for name, amounts in groups.items() for amount in amounts],
        "name string, valor_despesas decimal(15,2)",
    )
    result_df = with_statistics(
        with_moments(df).groupBy("name").agg(*sum_moments())
    ).select("name", "deviation")
    expected = {
        name: float(statistics.stdev(amounts)) for name, amounts in groups.items()
    }
    assert dict(result_df.collect()) == pytest.approx(expected, rel=1e-14, abs=0)
