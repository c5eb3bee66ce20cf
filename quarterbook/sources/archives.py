"""Readers for statement archives: ZIP files whose CSV and TXT members contain ledger lines."""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    translate,
    when,
)

from quarterbook.functions.periods import period_from_path
from quarterbook.functions.text import source_name, strip_space
from quarterbook.schemas import MEMBER_KEYS
from quarterbook.sources import delimited, unpacking
from quarterbook.sources.folders import FILE_HANDLE_COLUMNS, read_folder, stream_folder

# Delimiters in the order they are tried.
DELIMITERS = ";,"

# Accepted header names for each statement column, after trimming and uppercasing.
REQUIRED_HEADER_ALIASES = {
    "reg_ans": ["REG_ANS"],
    "cd_conta_contabil": ["CD_CONTA_CONTABIL"],
    "descricao": ["DESCRICAO"],
    "vl_saldo_final": ["VL_SALDO_FINAL"],
}
HEADER_ALIASES = {
    "dt_fim_exercicio": ["DATA", "DT_FIM_EXERCICIO"],
    **REQUIRED_HEADER_ALIASES,
}

NO_PERIOD = "NO_PERIOD"
NO_PERIOD_DETAIL = "the file has no dates, and its path names no year and quarter"

_ARCHIVE_COLUMN_RENAMES = {"path": "archive_path", "modified_at": "landed_at"}


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder tree of ZIP files in the shape of the table `statement_archives`."""
    return read_folder(spark, folder, "*.zip").withColumnsRenamed(
        _ARCHIVE_COLUMN_RENAMES
    )


def stream_archive_folder(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Streaming version of `read_archive_folder`. Discovered files are tracked in a log under `log_path`."""
    return stream_folder(spark, folder, "*.zip", log_path).withColumnsRenamed(
        _ARCHIVE_COLUMN_RENAMES
    )


def filter_zip_files(df: DataFrame) -> DataFrame:
    """Filter out partial downloads and other files without a `.zip` extension."""
    columns = [
        "archive_path",
        "landed_at",
        "file_bytes",
        *(name for name in FILE_HANDLE_COLUMNS if name in df.columns),
    ]
    return df.filter(col("archive_path").endswith(".zip")).select(*columns)


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per readable member, with its size, hash, charset, delimiter and header metadata."""
    readable_df = _read_member_metadata(archives_df).filter(col("error").isNull())
    return readable_df.select(
        *MEMBER_KEYS,
        "landed_at",
        source_name(col("member_name")).alias("source_name"),
        "size_bytes",
        "sha256",
        "charset",
        "delimiter",
        array_size("names").alias("field_count"),
        get("names", col("place.dt_fim_exercicio")).alias("date_column"),
        when(col("delimiter").isNotNull(), col("missing")).alias("missing_columns"),
    )


def list_rejects(archives_df: DataFrame) -> DataFrame:
    """Return the archives and members rejected from staging, without parsing their records."""
    return select_rejects(_read_member_metadata(archives_df))


def unpack(archives_df: DataFrame) -> DataFrame:
    """Extract ledger lines and rejects into one DataFrame in a single pass.

    Use `select_lines` and `select_rejects` to separate them. Also supports streaming DataFrames.
    """
    reader = partial(unpacking.archive_pieces, delimiters=DELIMITERS, with_text=True)
    df = _with_reject_reason(
        delimited.read_balanced_chunks(
            filter_zip_files(archives_df), reader, "archive_path"
        )
    )
    is_reject = delimited.is_metadata_chunk() & col("reason").isNotNull()
    has_lines = ~delimited.is_metadata_chunk() & (col("missing") == "")
    filtered_df = df.filter(is_reject | has_lines).withColumns(
        {name: when(is_reject, col(name)) for name in ("reason", "detail")}
    )
    passthrough_cols = [
        *MEMBER_KEYS,
        "landed_at",
        "has_date_column",
        "reason",
        "detail",
    ]
    records_df = delimited.parse_records(
        filtered_df, passthrough_cols, "line_no", list(HEADER_ALIASES)
    )
    return records_df.filter(col("line_no").isNotNull() | col("reason").isNotNull())


def select_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return the ledger lines as strings. `has_date_column` is true if the member has a date column, even if empty."""
    return unpacked_df.filter(col("line_no").isNotNull()).drop("reason", "detail")


def select_rejects(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter(col("reason").isNotNull()).select(
        *MEMBER_KEYS, "reason", "detail"
    )


def _read_member_metadata(archives_df: DataFrame) -> DataFrame:
    reader = partial(unpacking.archive_pieces, delimiters=DELIMITERS, with_text=False)
    return _with_reject_reason(
        delimited.read_chunks(filter_zip_files(archives_df), reader)
    )


def _normalize_header(heading: Column) -> Column:
    """Trim and uppercase a header name.

    Known headers are ASCII, so `translate` suffices and avoids loading the Unicode case tables that `upper` needs.
    """
    return translate(strip_space(heading), ascii_lowercase, ascii_uppercase)


def _with_reject_reason(chunks_df: DataFrame) -> DataFrame:
    """Add column positions to each chunk, plus the first `reason`, if any, for rejecting its member."""
    resolved_df = delimited.locate_columns(
        chunks_df, HEADER_ALIASES, _normalize_header
    ).withColumns(
        {
            "missing": delimited.missing_headers(REQUIRED_HEADER_ALIASES),
            "has_date_column": col("place.dt_fim_exercicio").isNotNull(),
        }
    )
    is_missing_period = (
        ~col("has_date_column") & period_from_path(col("archive_path")).isNull()
    )
    reject_rules = [
        (col("member_name").isNull(), "BAD_ARCHIVE", col("error")),
        (col("error").isNotNull(), "BAD_MEMBER", col("error")),
        (col("delimiter").isNull(), "NO_TABLE", "no delimiter splits the first line"),
        (
            col("missing") != "",
            "MISSING_COLUMNS",
            concat(lit("the header lacks "), "missing"),
        ),
        (is_missing_period, NO_PERIOD, NO_PERIOD_DETAIL),
    ]
    return resolved_df.withColumns(
        {
            "reason": coalesce(
                *(when(condition, reason) for condition, reason, _ in reject_rules)
            ),
            "detail": coalesce(
                *(when(condition, detail) for condition, _, detail in reject_rules)
            ),
        }
    )
