"""Read a staging folder of UTF-8 CSV files with headers, written by an upstream system or `staging_csv_round_trip`."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    substring_index,
    when,
)

from quarterbook import schemas, storage
from quarterbook.errors import MissingInputError
from quarterbook.functions.money import parse_amount
from quarterbook.functions.numbers import operator_key
from quarterbook.operators.consolidation import filter_staged_files
from quarterbook.scaling.joins import lookup_join
from quarterbook.sinks.deliveries import FileExport
from quarterbook.sources import delimited, unpacking
from quarterbook.sources.folders import read_folder

# Each column's header name in upstream files and in the files that this library writes.
HEADER_ALIASES = {
    "registro_ans": ["RegistroANS", "registro_ans"],
    "conta": ["Conta", "conta"],
    "descricao": ["Descricao", "descricao"],
    "valor_despesas": ["ValorDespesas", "valor_despesas"],
    "trimestre": ["Trimestre", "trimestre"],
}
_PARSERS = {"registro_ans": operator_key, "valor_despesas": parse_amount}


class StagedFolder(NamedTuple):
    lines: DataFrame
    rejects: DataFrame


def read_staged_folder(spark: SparkSession, folder: str) -> StagedFolder:
    """Read staged files non-recursively and return their lines, with `file_name` and `staged_at`, and the rejects.

    A file's first record is its header, and columns are matched by name. Unknown columns are ignored; missing columns,
    missing trailing fields and empty strings become null. A non-numeric key or amount also becomes null and is
    reported as `BAD_VALUE`. An entire file is rejected as `UNREADABLE` if it cannot be opened, is not UTF-8, has none
    of the expected columns, or has a record with more fields than its header.
    """
    if (export := FileExport(spark, folder)).exists():
        lines = filter_staged_files(export.read_csv(schemas.STAGED_CSV))
        lines = lines.withColumn("staged_at", col("_metadata.file_modification_time"))
        return StagedFolder(
            lines, storage.create_local_dataframe(spark, [], schemas.FILE_REJECTS)
        )
    files = read_folder(spark, folder, "*.csv", recursive=False)
    files = files.withColumnsRenamed({"path": "file_path", "modified_at": "staged_at"})
    if files.isEmpty():
        raise MissingInputError(f"there are no CSV files in {folder}")
    staged_files = filter_staged_files(
        files.withColumn("file_name", substring_index("file_path", "/", -1))
    )
    records = storage.materialize(_read_records(staged_files), "staged")

    unreadable = (
        records.dropna(subset="fault")
        .groupBy("file_path")
        .agg(F.min("fault").alias("detail"))
    )
    readable_records = lookup_join(
        records.dropna(subset="record_no"), unreadable, ["file_path"], "left_anti"
    )
    lines = readable_records.withColumns(
        {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )
    rejects = unreadable.select(
        "file_path", lit("UNREADABLE").alias("reason"), "detail"
    ).union(_find_bad_values(readable_records))
    return StagedFolder(
        lines.select("file_name", *HEADER_ALIASES, "staged_at"), rejects
    )


def _read_records(files: DataFrame) -> DataFrame:
    """Return the records as strings, plus one metadata row per file. A `fault` on any row invalidates its file."""
    chunks = delimited.read_balanced_chunks(
        files, partial(unpacking.file_pieces, delimiters=","), "file_path"
    )
    file_error = (
        when(col("error").isNotNull(), col("error"))
        .when(col("charset") != "UTF-8", "the file is not UTF-8")
        .when(
            coalesce(*(col("place")[name] for name in HEADER_ALIASES)).isNull(),
            "the header names no known column",
        )
    )
    validated = delimited.locate_columns(
        chunks, HEADER_ALIASES, lambda header: header
    ).withColumn("fault", file_error)
    passthrough_cols = ["file_path", "file_name", "staged_at", "fault"]
    records = delimited.parse_records(
        validated,
        passthrough_cols,
        "record_no",
        list(HEADER_ALIASES),
        null_tokens=[""],
        flag_long="too_long",
    )
    extra_fields_error = when(
        col("too_long"), "one of the records has more fields than the header"
    )
    return records.withColumn("fault", coalesce("fault", extra_fields_error)).drop(
        "too_long"
    )


def _find_bad_values(records: DataFrame) -> DataFrame:
    details = (
        when(
            parse(col(name)).isNull(),
            concat(format_string(f"record %d: {name} is ", "record_no"), name),
        )
        for name, parse in _PARSERS.items()
    )
    return records.select(
        "file_path", lit("BAD_VALUE"), explode(array(*details)).alias("detail")
    ).dropna()
