"""Batch and streaming readers for whole files in a folder tree.

Spark's file sources skip empty files and names that start with `_` or `.`. Either can be a valid input, so this
module lists the files itself and opens them in tasks.
"""

import uuid
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, timestamp_micros, when
from pyspark.sql.streaming import DataStreamReader

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.sources.file_access import list_files, open_file

# Metadata columns that let a reader check a listed file's size and open it without loading it fully into memory.
FILE_HANDLE_COLUMNS = ("address", "file_size")

_LISTING_SCHEMA = (
    "path string, modified_micros bigint, address string, file_size bigint, task int"
)

# Limit micro-batch input per core so that progress is checkpointed regularly while processing a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20
_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 256 << 10
_MAX_CELL_BYTES = (2 << 30) - 2 * _TASK_BYTES


def build_file_stream_reader(
    spark: SparkSession, **rate_limits: int
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age on arrival."""
    rate_limits = rate_limits or {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
    return spark.readStream.options(**rate_limits, maxFileAge="36500d")


def read_folder(
    spark: SparkSession, folder: str, pattern: str, *, recursive: bool = True
) -> DataFrame:
    """Read the files whose names match `pattern` as `path`, `modified_at`, `file_bytes` and `FILE_HANDLE_COLUMNS`.

    Paths start with the folder's own name, so that parent folders cannot be mistaken for a year or a date. A file is
    read only if `file_bytes` is used. That column is null if the file is too large for one value or access is denied.
    """
    return _with_contents(_build_file_listing(spark, folder, pattern, recursive))


def stream_folder(
    spark: SparkSession, folder: str, pattern: str, log_path: str
) -> DataFrame:
    """Streaming version of `read_folder`. Each call appends newly discovered files to a log under `log_path`."""
    listing_df = _build_file_listing(spark, folder, pattern, recursive=True)
    if storage.exists(spark, log_path):
        logged_df = spark.read.schema(_LISTING_SCHEMA).parquet(
            log_path, recursiveFileLookup=True
        )
        listing_df = listing_df.join(logged_df, "path", "left_anti").repartition("task")
    # Write one log file per task's group of files; each log file is then read by one task.
    listing_df.withColumn("share", col("task")).write.partitionBy("share").parquet(
        f"{log_path}/{uuid.uuid4().hex}"
    )
    num_cores = spark.sparkContext.defaultParallelism
    stream_df = (
        build_file_stream_reader(spark, maxFilesPerTrigger=num_cores)
        .schema(_LISTING_SCHEMA)
        .parquet(log_path, recursiveFileLookup=True)
    )
    return _with_contents(stream_df)


def _build_file_listing(
    spark: SparkSession, folder: str, pattern: str, recursive: bool
) -> DataFrame:
    """List the paths and sizes of matching files, bin-packed into partitions by size."""
    if not storage.is_folder(spark, folder):
        raise MissingInputError(f"there is no folder {folder}")
    root = storage.qualify_path(spark, folder)
    entries = list_files(root, recursive=recursive)
    files = {
        name: entry for name, entry in entries if fnmatchcase(entry.base_name, pattern)
    }
    total_bytes = sum(entry.size + _OPEN_COST_BYTES for entry in files.values())
    target_bytes = min(
        total_bytes // spark.sparkContext.defaultParallelism, _TASK_BYTES
    )
    rows, task, task_bytes = [], 0, 0
    for name, entry in sorted(files.items()):
        if task_bytes >= target_bytes:
            task, task_bytes = task + 1, 0
        task_bytes += entry.size + _OPEN_COST_BYTES
        rows.append(
            (
                f"{root.rpartition('/')[2]}/{name}",
                entry.mtime_ns // 1000,
                f"{root}/{name}",
                entry.size,
                task,
            )
        )
    return storage.create_local_dataframe(spark, rows, _LISTING_SCHEMA).repartitionById(
        task + 1, "task"
    )


def _with_contents(listing_df: DataFrame) -> DataFrame:
    def read_bytes(uri: str | None) -> bytes | None:
        try:
            with open_file(uri) as stream:
                return stream.read()
        except PermissionError:
            return None

    @arrow_udf("binary")
    def read_contents(uris: pa.Array) -> pa.Array:
        return pa.array(
            [uri and read_bytes(uri) for uri in uris.to_pylist()], pa.binary()
        )

    file_bytes = read_contents(
        when(col("file_size") <= _MAX_CELL_BYTES, col("address"))
    ).alias("file_bytes")
    return listing_df.select(
        "path",
        timestamp_micros("modified_micros").alias("modified_at"),
        file_bytes,
        *FILE_HANDLE_COLUMNS,
    )
