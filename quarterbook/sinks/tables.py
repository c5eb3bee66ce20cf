"""Parquet tables with atomic writes."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, split_part, struct
from pyspark.sql.types import StructType

from quarterbook import storage
from quarterbook.functions.periods import quarter_start
from quarterbook.sinks.versions import VersionedFolder


class Table(VersionedFolder):
    """A table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def draft(self, df: DataFrame) -> str:
        """Write `df` as a draft version and return its path. Call `publish` to make it visible to readers."""
        return self.write_draft(self._writer(df))

    def read_draft(self, draft_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(draft_path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored data."""
        self.publish(self.draft(df))
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until that data is overwritten."""
        return self.spark.read.schema(self.schema).parquet(*self.live_versions())

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return df.select(*schema.names).to(schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write.format("parquet")

    def _amend(self, df: DataFrame) -> None:
        self.publish(self.write_draft(self._writer(df), full=False))


class QuarterlyTable(Table):
    """A table partitioned by the calendar quarter of `trimestre`, with support for overwriting single partitions.

    Each file is sorted by operator, so that a scan for one operator skips most of it.
    """

    def replace_quarters(self, df: DataFrame) -> None:
        """Overwrite the quarter partitions present in `df`, leaving the other partitions untouched."""
        self._amend(df)

    def read(self, quarters: Collection[datetime.date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the quarters that start on the given dates."""
        latest_paths = {
            name: f"{version}/{name}"
            for version in self.live_versions()
            for name in storage.list_names(self.spark, version, "quarter=")
        }
        selected = (
            latest_paths.keys()
            if quarters is None
            else latest_paths.keys() & {f"quarter={q}" for q in quarters}
        )
        return self.spark.read.schema(self.schema).parquet(
            *(latest_paths[name] for name in sorted(selected))
        )

    def _show(self, live_versions: dict[str, str]) -> None:
        """Move partitions overwritten by a later version to `_superseded` before exposing the live versions."""
        seen_partitions = set()
        for version, folder in reversed(live_versions.items()):
            partitions = set(storage.list_names(self.spark, folder, "quarter="))
            for name in partitions & seen_partitions:
                storage.move_into(
                    self.spark, f"{folder}/{name}", f"{folder}/_superseded"
                )
            seen_partitions |= partitions
        super()._show(live_versions)

    def _writer(self, input_df: DataFrame) -> DataFrameWriter:
        df = self._conform(input_df).withColumn(
            "quarter", quarter_start(col("trimestre"))
        )
        return (
            df.sortWithinPartitions("quarter", "registro_ans")
            .write.format("parquet")
            .partitionBy("quarter")
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, for frequent small upserts.

    An upsert writes only the changed rows, and a read returns the latest row for each key. The table is compacted on
    reaching `max_versions`, which bounds the number of versions a read must merge. Reading the table's folder directly
    returns the data as of the last compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        max_versions: int = 16,
    ):
        super().__init__(spark, root, schema)
        self.keys = keys
        self.max_versions = max_versions

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows in `df`, whose keys must be unique. The operation is idempotent."""
        if not self.exists():
            self.replace(df)
            return
        self._amend(df)
        if len(self.live_versions()) >= self.max_versions:
            self.fold()

    def fold(self) -> DataFrame:
        """Compact the live versions into one and return the current snapshot."""
        return (
            self.replace(self.read()) if len(self.live_versions()) > 1 else self.read()
        )

    def read(self) -> DataFrame:
        history_df = super().read()
        if len(self.live_versions()) == 1:
            return history_df
        version = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        latest_row = max_by(struct(*history_df.columns), version)
        return (
            history_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )

    def _show(self, live_versions: dict[str, str]) -> None:
        super()._show(
            {
                name: folder
                for name, folder in live_versions.items()
                if name.endswith("full")
            }
        )
