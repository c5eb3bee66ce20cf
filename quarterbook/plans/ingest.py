"""Jobs on the statement archives. Each reads the table `statement_archives`, or the ZIP files under `archive_dir`."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.functions.descriptions import KEYWORDS
from quarterbook.functions.periods import quarter_label
from quarterbook.plans import inputs, stages
from quarterbook.reports.ledger_audits import find_duplicate_files
from quarterbook.schemas import MEMBER_KEYS
from quarterbook.sources.archives import (
    HEADER_ALIASES,
    select_lines,
    list_members,
    list_rejects,
    unpack,
)
from quarterbook.workspace import Workspace

# A fixed date keeps calls from Python reproducible. The CLI passes today's date by default.
DEFAULT_AS_OF = datetime.date(2025, 9, 30)


def land_latest_quarters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    quarters: int = 3,
    archive_dir: str | None = None,
) -> DataFrame:
    """Copy the archives for the latest quarters that ended before `as_of` into the landing area.

    Unpublished quarters are skipped, with a lookback of up to three years. Archives that have already landed are not
    copied again. Returns every landed archive for the selected quarters, with its size.
    """
    landed = stages.land(
        inputs.read_archives(spark, data_dir, archive_dir),
        Workspace(spark, output),
        as_of,
        quarters,
    )
    label = quarter_label(col("ano"), col("quarter_no")).alias("quarter_label")
    return landed.select("archive_path", "ano", "quarter_no", label, "size_bytes")


def archive_members(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """List the intact CSV and TXT files in the archives, with their uncompressed size and SHA-256 digest."""
    members = list_members(inputs.read_archives(spark, data_dir, archive_dir))
    return members.select(*MEMBER_KEYS, "source_name", "size_bytes", "sha256")


def member_formats(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Report each statement file's charset, delimiter, date column and missing columns, to detect format drift."""
    members = list_members(inputs.read_archives(spark, data_dir, archive_dir))
    return members.select(
        *MEMBER_KEYS,
        "charset",
        "delimiter",
        "field_count",
        "date_column",
        "missing_columns",
    )


def repeated_deliveries(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Find byte-identical duplicate statement files and the storage that the duplicates use.

    Consolidation deduplicates their lines, unless the file has no dates and the duplicate is in another quarter's
    directory. In that case, `counted_times` is greater than 1.
    """
    return find_duplicate_files(
        list_members(inputs.read_archives(spark, data_dir, archive_dir))
    )


def archive_lines(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Read all usable statement files into one table of raw strings, regardless of charset and column order.

    Empty lines and records with too many fields are skipped; short records are padded with nulls.
    """
    return select_lines(
        unpack(inputs.read_archives(spark, data_dir, archive_dir))
    ).select(*MEMBER_KEYS, "line_no", *HEADER_ALIASES)


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Publish the list of archives and files rejected during extraction, each with the first applicable reason."""
    rejects = list_rejects(inputs.read_archives(spark, data_dir, archive_dir))
    return Workspace(spark, output).ingest_rejects.replace(rejects)


def extract_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    archive_dir: str | None = None,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Stage the leaf-level expense lines from all archives, with lineage to their source file and line.

    Overwrites previously staged lines. A corrupt archive or file is recorded as a reject without affecting the others.
    """
    staged = stages.stage_archives(
        inputs.read_archives(spark, data_dir, archive_dir),
        Workspace(spark, output),
        keywords,
    )
    return staged.drop("file_name", "staged_at")
