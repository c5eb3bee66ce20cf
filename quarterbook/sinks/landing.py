"""Landing area that stores the raw bytes of every ingested archive, partitioned by year and quarter."""

import posixpath
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, octet_length, raise_error

from quarterbook import schemas
from quarterbook.scaling.joins import lookup_join
from quarterbook.sinks.versions import VersionedFolder

_SCHEMA = f"{schemas.STATEMENT_ARCHIVES}, size_bytes bigint, ano int, quarter_no int"


class LandingArea(VersionedFolder):
    """A Parquet table that packs many small archives into a few files. Each run adds a version.

    Appending in place is unsafe: the next append to a folder also commits the leftover output of a killed job, which
    would duplicate those archives.
    """

    def read(self) -> DataFrame:
        """Read all landed archives. After an interrupted run, the latest version may still be in the drafts folder."""
        by_base_path = groupby(self.live_versions(), posixpath.dirname)
        dfs = (
            self.spark.read.load(list(folders), "parquet", _SCHEMA, basePath=base)
            for base, folders in by_base_path
        )
        return reduce(DataFrame.unionByName, dfs).drop("version")

    def land(self, incoming_df: DataFrame, quarter_filter: Column) -> DataFrame:
        """Ingest the new archives that match `quarter_filter`, and return all landed archives that match it.

        `quarter_filter` is a predicate on `ano` and `quarter_no`.
        """
        new_df = incoming_df.filter(quarter_filter)
        is_first_load = not self.exists()
        if not is_first_load:
            existing_df = self.read().filter(quarter_filter).select("archive_path")
            new_df = lookup_join(new_df, existing_df, ["archive_path"], "left_anti")
        read_error = raise_error(
            concat("archive_path", lit(" is too large to land, or may not be read"))
        )
        size_bytes = coalesce(
            octet_length("file_bytes").cast("bigint"), read_error
        ).alias("size_bytes")
        df = new_df.select(
            "archive_path", "landed_at", "file_bytes", size_bytes, "ano", "quarter_no"
        )
        self.publish(
            self.write_draft(
                df.write.format("parquet").partitionBy("ano", "quarter_no"),
                full=is_first_load,
            )
        )
        return self.read().filter(quarter_filter)
