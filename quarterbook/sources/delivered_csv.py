"""Readers for CSV files exported by an upstream pipeline stage."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.sinks.deliveries import CSV_DIALECT, FileExport


def read_csv_if_exists(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame | None:
    """Read an export, a folder of CSV files with the same layout, or a single file. Return None if there are no files.

    Columns are matched by header, ignoring case and underscores, so `RegistroANS` matches `registro_ans`. Strings are
    unchanged, except that empty strings become null. Columns in `optional` may be missing, and a missing `row_no` is
    generated in record order. Any other missing column, or a value that cannot be cast to its type, fails the job.
    """
    files = f"{path}/*.{{csv,csv.gz}}" if storage.is_folder(spark, path) else path
    if (export := FileExport(spark, path)).exists():
        files = export.live_versions()
    elif not storage.has_glob_matches(spark, files):
        return None
    raw_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(files)

    def normalize_name(name: str) -> str:
        return name.lower().replace("_", "")

    defaults = {
        "row_no": monotonically_increasing_id() + 1,
        **dict.fromkeys(optional, lit(None)),
    }
    headers = {normalize_name(header): header for header in reversed(raw_df.columns)}
    columns = []
    for field in StructType.fromDDL(schema):
        if header := headers.get(normalize_name(field.name)):
            cast_error = raise_error(
                concat(lit(f"{path}: {header} cannot be "), header)
            )
            # Integers that were converted to floats upstream are written like `2025.0`.
            is_integer = field.dataType.simpleString() in ("int", "bigint")
            value = (
                regexp_replace(header, r"\.0*\z", "") if is_integer else col(header)
            ).try_cast(field.dataType)
            columns.append(
                when(col(header).isNotNull(), coalesce(value, cast_error)).alias(
                    field.name
                )
            )
        elif field.name in defaults:
            columns.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            raise MissingInputError(
                f"the CSV files in {path} have no column {field.name}"
            )
    return raw_df.select(*columns)


def read_csv(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Like `read_csv_if_exists`, but fail fast if there are no files, before the job writes any output."""
    df = read_csv_if_exists(spark, path, schema, optional)
    if df is None:
        raise MissingInputError(f"there are no CSV files in {path}")
    return df
