"""CSV and JSON exports for consumers outside Spark. Each export replaces the previous one."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import concat_ws, crc32, md5, regexp_replace, substring
from pyspark.sql.types import StructType

from quarterbook.scaling.skew import repartition_with_salting
from quarterbook.sinks.versions import VersionedFolder

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so limit the size of each file.
_RECORDS_PER_FILE = 2_000_000

_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "maxRecordsPerFile": _RECORDS_PER_FILE,
}


class FileExport(VersionedFolder):
    """A versioned folder of exported part files."""

    def write_csv(self, df: DataFrame, *, compression: str = "none") -> None:
        """Write UTF-8 CSV with a header. If `df` is sorted, reading the part files by name preserves its order."""
        self._deliver(
            df.write.format("csv").options(**_WRITE_OPTIONS, compression=compression)
        )

    def write_csv_by_source(self, df: DataFrame, column: str) -> None:
        """Write UTF-8 CSV with a header, partitioned by the source in `column`, which is also kept in the files.

        Partition folders are named with a readable stem and a hash, because the values may be too long for a file name
        or differ only in case. A small source is written to one file, and a large one is salted across tasks.
        """
        stem = substring(regexp_replace(column, "[^A-Za-z0-9_.-]", "_"), 1, 60)
        salted_df = repartition_with_salting(df, [column]).withColumn(
            "source", concat_ws("-", stem, md5(column))
        )
        self._deliver(
            salted_df.write.format("csv")
            .options(**_WRITE_OPTIONS)
            .partitionBy("source")
        )

    def write_json(self, df: DataFrame) -> None:
        """Write JSON Lines, including null fields."""
        self._deliver(df.write.format("json").option("ignoreNullFields", False))

    def write_lines(self, df: DataFrame) -> None:
        """Write a single string column as text, one value per line."""
        self._deliver(df.write.format("text"))

    def write_lines_by_key(
        self, lines_df: DataFrame, key: str, num_buckets: int
    ) -> None:
        """Write the non-key column as text, partitioned by `bucket=crc32(key) % num_buckets` and sorted per file."""
        df = lines_df.withColumn("bucket", crc32(key) % num_buckets).drop(key)
        self._deliver(
            df.sortWithinPartitions(*df.columns[::-1])
            .write.format("text")
            .partitionBy("bucket")
        )

    def read_csv(self, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.options(
            **CSV_DIALECT, lineSep="\n", multiLine=True, recursiveFileLookup=True
        )
        return reader.csv(self.live_versions(), schema, mode="FAILFAST")

    def read_json(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(self.live_versions(), schema, mode="FAILFAST")

    def _deliver(self, writer: DataFrameWriter) -> None:
        self.publish(self.write_draft(writer))
