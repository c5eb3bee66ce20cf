"""Prefix sums over a whole table, avoiding the single partition that a global window requires."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from quarterbook.storage import materialize, create_local_dataframe


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column for each name in `amounts`, holding that amount's inclusive running total in `order_by` order.

    Amounts must be non-null, non-negative integers. The sort range-partitions the rows, each partition computes local
    running totals, and these are offset by the totals of the preceding partitions. The partitions are materialized in
    between, because recomputing the sort could produce different partition boundaries.
    """
    names = list(amounts)
    sorted_df = df.orderBy(*order_by).withColumns(
        {name: amount.cast("long") for name, amount in amounts.items()}
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                totals = prev_totals[name] + np.cumsum(batch[name].to_numpy())
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(totals)
                )
                prev_totals[name] = totals[-1]
            yield batch

    local_totals = sorted_df.mapInArrow(accumulate, sorted_df.schema).withColumn(
        "_run", spark_partition_id()
    )
    materialized = materialize(local_totals, "runs")
    offsets, offset_rows = [0] * len(names), []
    for partition_id, *totals in sorted(
        materialized.groupBy("_run").max(*names).collect()
    ):
        offset_rows.append((partition_id, offsets))
        offsets = [offset + total for offset, total in zip(offsets, totals)]
    joined = materialized.join(
        broadcast(
            create_local_dataframe(
                df.sparkSession, offset_rows, "_run int, _before array<long>"
            )
        ),
        "_run",
    )
    return joined.select(
        *df.columns,
        *((col(name) + col("_before")[i]).alias(name) for i, name in enumerate(names))
    )
