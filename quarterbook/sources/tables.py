"""Read input tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.schemas import INPUT_TABLES
from quarterbook.sources.folders import build_file_stream_reader
from quarterbook.workspace import Workspace


def read_table_if_exists(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read `NAME.parquet` (file or folder), falling back to the table an earlier job published there, or None."""
    path = f"{data_dir}/{name}.parquet"
    if storage.exists(spark, path):
        return spark.read.schema(INPUT_TABLES[name]).parquet(path)
    published = Workspace(spark, str(data_dir)).published_inputs().get(name)
    return published.read() if published and published.exists() else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table_if_exists`, but raise on a missing table so the job fails before writing anything."""
    table = read_table_if_exists(spark, data_dir, name)
    if table is None:
        raise MissingInputError(f"there is no table {name} in {data_dir}")
    return table


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table in the data folder as a temporary view of the same name."""
    for name in INPUT_TABLES:
        if (table := read_table_if_exists(spark, data_dir, name)) is not None:
            table.createOrReplaceTempView(name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet` as a stream. If it is a folder, every file added to it is read once, regardless of age.

    The landing area is the only workspace table that can be streamed, because it is append-only. The others are
    fully overwritten, and a stream would treat each overwrite as new rows.
    """
    path = f"{data_dir}/{name}.parquet"
    if not storage.exists(spark, path):
        if (
            name == "statement_archives"
            and (landing := Workspace(spark, str(data_dir)).landing).exists()
        ):
            return (
                build_file_stream_reader(spark)
                .schema(INPUT_TABLES[name])
                .parquet(landing.root, recursiveFileLookup=True)
            )
        raise MissingInputError(
            f"a stream needs {name}.parquet in {data_dir}: a file, or a folder that only grows"
        )
    if not storage.is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}}}.parquet"
    return build_file_stream_reader(spark).schema(INPUT_TABLES[name]).parquet(path)
