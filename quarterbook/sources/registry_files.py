"""Read the published operator registry: `;`-delimited files, downloaded as dated snapshots."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from quarterbook.functions.periods import parse_period
from quarterbook.functions.text import strip_space
from quarterbook.sources import delimited, unpacking
from quarterbook.sources.folders import FILE_HANDLE_COLUMNS, read_folder

# Header names under which each registry column has been published. Matching is case-sensitive.
HEADER_ALIASES = {
    "registro_operadora": ["REGISTRO_OPERADORA", "Registro_ANS", "Reg_ANS"],
    "cnpj": ["CNPJ"],
    "razao_social": ["Razao_Social", "Razão_Social"],
    "modalidade": ["Modalidade"],
    "uf": ["UF"],
}


def read_registry_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files recursively into the schema of the `registry_files` table.

    A subfolder named like `2025-08-04` is a snapshot. All other files form one undated snapshot, treated as the oldest.
    """
    files = read_folder(spark, folder, "*.[cC][sS][vV]")
    folder_date = regexp_extract("path", r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    snapshot_date = parse_period(folder_date).alias("snapshot_date")
    return files.select(
        col("path").alias("file_path"),
        snapshot_date,
        "file_bytes",
        *FILE_HANDLE_COLUMNS
    )


def filter_latest_snapshot(files: DataFrame) -> DataFrame:
    return files.filter(
        col("snapshot_date").eqNullSafe(files.agg(F.max("snapshot_date")).scalar())
    )


def unpack(files: DataFrame) -> DataFrame:
    """Parse files in one pass into a DataFrame of records and rejects. Split it with `select_records` and `rejects_of`."""
    chunks = delimited.read_balanced_chunks(
        files, partial(unpacking.file_pieces, delimiters=";"), "file_path"
    )
    with_positions = delimited.locate_columns(chunks, HEADER_ALIASES, _normalize_header)
    validated = with_positions.withColumn(
        "missing", delimited.missing_headers(HEADER_ALIASES)
    )
    # Keep only the metadata chunk of an invalid file, and only the data chunks of a valid one.
    filtered = validated.filter(delimited.is_metadata_chunk() == (col("missing") != ""))
    return delimited.parse_records(
        filtered,
        ["file_path", "snapshot_date", "error", "missing"],
        "record_no",
        list(HEADER_ALIASES),
    )


def select_records(unpacked: DataFrame) -> DataFrame:
    """Return the records of every file that has all five columns, as strings and numbered per file."""
    return unpacked.filter(col("record_no").isNotNull()).drop("error", "missing")


def rejects_of(unpacked: DataFrame) -> DataFrame:
    reason = (
        when(col("error").isNull(), "MISSING_COLUMNS")
        .otherwise("UNREADABLE")
        .alias("reason")
    )
    detail = coalesce("error", concat(lit("the header lacks "), "missing")).alias(
        "detail"
    )
    return unpacked.filter(col("missing") != "").select("file_path", reason, detail)


def _normalize_header(heading: Column) -> Column:
    return translate(strip_space(heading), ' "', "_")
