"""Top-N selection and global row numbering."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from quarterbook.storage import materialize


def get_top_rows(df: DataFrame, top_n: int, *sort_keys: Column | str) -> DataFrame:
    """Return the first `top_n` rows by ascending `sort_keys`, nulls first, with a 1-based `position` prepended.

    Each task emits only its local top rows, and at most `top_n` rows are collected for numbering.
    """
    top_rows = (
        df.orderBy(*sort_keys)
        .limit(top_n)
        .select(struct(*sort_keys).alias("key"), struct("*").alias("row"))
    )
    ranked = top_rows.agg(
        sort_array(collect_list(struct("key", "row"))).alias("ranked")
    )
    numbered = ranked.select(posexplode("ranked.row").alias("index", "row"))
    return numbered.select((col("index") + 1).alias("position"), "row.*")


def with_position(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Prepend a 1-based `position` column without the single-partition shuffle of a global window.

    Sorting range-partitions the rows. Each partition is numbered independently, then offset by the number of rows in
    earlier partitions, which requires one count per partition. The sorted rows are materialized first because
    recomputing the sort could change the partition boundaries.
    """
    numbered = df.orderBy(*sort_keys).withColumns(
        {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    sorted_rows = materialize(numbered, "sorted")
    offsets, rows_before = {}, 0
    for partition_id, min_id, row_count in sorted(
        sorted_rows.groupBy("_run").agg(F.min("_serial"), count("*")).collect()
    ):
        offsets[partition_id] = rows_before + 1 - min_id
        rows_before += row_count
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), "_run")
    return sorted_rows.select((col("_serial") + offset).alias("position"), *df.columns)
