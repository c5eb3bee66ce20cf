"""Jobs for `staged_lines`, the expense lines extracted from each source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.operators.consolidation import LINE_KEY_COLUMNS, filter_staged_files
from quarterbook.plans import stages
from quarterbook.reports import load_audits
from quarterbook.schemas import MEMBER_KEYS, STAGED_CSV
from quarterbook.sources.tables import read_table
from quarterbook.workspace import Workspace


def consolidate_quarters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    staging_dir: str | None = None
) -> DataFrame:
    """Merge all staged files into one table of distinct, non-zero lines with parsed dates, and export it as CSV.

    If `staging_dir` is set, its CSV files are read instead of the table, and unreadable files are recorded and
    skipped. A restated amount is kept as a separate line; `restated_lines` reports the resulting overstatement.
    """
    workspace = Workspace(spark, output)
    if staging_dir:
        staged = stages.scan_staging_folder(staging_dir, workspace)
    else:
        staged = filter_staged_files(read_table(spark, data_dir, "staged_lines"))
    return stages.consolidate(staged, workspace).drop("row_no")


def unite_staged_files(
    spark: SparkSession, data_dir: str, *, staging_dir: str, output: str | None = None
) -> DataFrame:
    """Union the CSV files in `staging_dir` by column name into the `staged_lines` table, allowing different schemas.

    Short records are padded; duplicates and zero amounts are kept. Unreadable files and non-numeric values are recorded
    in the workspace, which can then be used as input to `consolidate_quarters`.
    """
    workspace = Workspace(spark, output)
    lines = stages.scan_staging_folder(staging_dir, workspace)
    lines_with_null_lineage = lines.withColumns(
        dict.fromkeys([*MEMBER_KEYS, "line_no"], lit(None))
    )
    return workspace.staged.replace(lines_with_null_lineage).select(
        "file_name", *LINE_KEY_COLUMNS
    )


def staging_csv_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the staged lines as standard CSV, one directory per source file, then read the export back."""
    staged = read_table(spark, data_dir, "staged_lines").select(
        "file_name", *LINE_KEY_COLUMNS
    )
    export = Workspace(spark, output).delivery("staged")
    export.write_csv_by_source(staged, "file_name")
    return export.read_csv(STAGED_CSV)


def consolidation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per period, the duplicates and zero amounts that consolidation drops and the anomalous amounts it keeps."""
    return load_audits.compute_consolidation_counts(
        read_table(spark, data_dir, "staged_lines")
    )


def restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances reported with more than one amount, and the overstatement caused by summing all versions."""
    return load_audits.find_restatements(read_table(spark, data_dir, "staged_lines"))
