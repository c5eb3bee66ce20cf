"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.registry import require_non_empty
from quarterbook.sources.archives import read_archive_folder
from quarterbook.sources.registry_files import read_registry_folder
from quarterbook.sources.tables import read_table


def read_archives(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """The ZIP files under `archive_dir` if that is given, else the table `statement_archives`."""
    return (
        read_archive_folder(spark, archive_dir)
        if archive_dir
        else read_table(spark, data_dir, "statement_archives")
    )


def registry_files(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    """Read the CSV files under `registry_dir` if provided, otherwise the `registry_files` table."""
    return (
        read_registry_folder(spark, registry_dir)
        if registry_dir
        else read_table(spark, data_dir, "registry_files")
    )


def read_lines_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "consolidated_lines"), read_table(
        spark, data_dir, "registry_rows"
    )


def read_lines_and_nonempty_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the lines and registry, failing on an empty registry so unmatched lines do not overwrite valid output."""
    consolidated, registry = read_lines_and_registry(spark, data_dir)
    return consolidated, require_non_empty(registry)


def read_expenses_and_operators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "despesas"), read_table(
        spark, data_dir, "operadoras"
    )
