"""Instrumentation for capturing the query plans of a job's writes and counting its table scans."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.comparing import get_query_plan


@contextmanager
def written_plans() -> Iterator[dict[str | None, list[str]]]:
    """Capture the query plan of every DataFrame written within the context, keyed by Spark job group."""
    plans = defaultdict(list)

    def with_plan_capture(write):
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            plans[
                writer._spark.sparkContext.getLocalProperty("spark.jobGroup.id")
            ].append(get_query_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet", "jdbc"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


class ScanCounter:
    """Count scans of a DataFrame. `frame` wraps `df`, and `scans` is the number of full passes over its rows."""

    def __init__(self, df: DataFrame):
        self._rows = df.count()
        self._read = rows_read = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.frame = df.mapInArrow(count_rows, df.schema)

    @property
    def scans(self) -> float:
        return self._read.value / self._rows
