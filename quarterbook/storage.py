"""Helpers for the cluster's file system, and scratch tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its scratch folder.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme, as Spark file sources report it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names directly under `folder` that start with `prefix`, or [] if the folder is missing."""
    file_system, pattern = _resolve(spark, f"{folder}/{prefix}*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move `path` into `folder`, keeping its name and creating the folder if needed."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, f"{folder}/{path.rpartition('/')[2]}"
    )
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not move {path} into {folder}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that this application is known to have created."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder inside the shared folder. It is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/quarterbook-{label}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage like a reliable checkpoint, and downstream reads benefit from column pruning.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    frame.write.parquet(f"{folder}/rows")
    table = spark.read.schema(frame.schema).parquet(f"{folder}/rows")
    _scratch_tables[table] = folder
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables before the application exits. Each must be a DataFrame returned by `materialize`."""
    for table in tables:
        remove_owned_folder(table.sparkSession, _scratch_tables.pop(table))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
