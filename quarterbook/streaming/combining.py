"""A map-side combine for the streaming operators that lack one."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def preaggregate_batches(
    df: DataFrame, key_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Group by `key_cols` and sum `sum_cols` within each Arrow batch. This is stateless and needs no shuffle.

    Streaming deduplication and joins shuffle every row, and a query in update mode may aggregate only once.
    Pre-aggregating reduces a hot key to one row per Arrow batch before the shuffle.
    """
    key_cols, sum_cols = list(key_cols), list(sum_cols)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                key_cols, use_threads=False
            )
            aggregated = grouped.aggregate([(name, "sum") for name in sum_cols])
            columns = [aggregated[name] for name in key_cols] + [
                aggregated[f"{name}_sum"] for name in sum_cols
            ]
            yield from pa.table(columns, names=key_cols + sum_cols).cast(
                batch.schema
            ).to_batches()

    projected = df.select(*key_cols, *sum_cols)
    return projected.mapInArrow(combine, projected.schema)
