"""Parsing for delimited files whose charset, delimiter and column order vary from file to file.

`spark.read.csv` takes one set of options for all files and binds columns by position, which would silently misalign
a file whose columns were reordered. Instead, each file is read as *chunks*: one metadata row, plus rows that hold its
text. Records, fields and columns are then parsed per file with native Spark expressions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat_ws,
    get,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.functions.csv_text import split_fields, split_records, unquote
from quarterbook.scaling.sizes import estimate_size_bytes, get_shuffle_partitions
from quarterbook.sources import unpacking
from quarterbook.sources.folders import FILE_HANDLE_COLUMNS

cloudpickle.register_pickle_by_value(unpacking)

Reader = Callable[[unpacking.Source], Iterator[dict]]

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Files up to this size are not worth splitting across tasks.
SMALL_FILE_BYTES = 4 << 20

# Assumed maximum compression ratio of a file stored in a table. A file that exceeds it is still read, by a single task.
_MAX_COMPRESSION_RATIO = 4

_CHUNK_COLUMNS = """
    member_name string, error string, size_bytes bigint, sha256 string, charset string, delimiter string,
    header_line string, records_before bigint, text string
"""


def read_chunks(files_df: DataFrame, reader: Reader) -> DataFrame:
    """Split each file into chunks with an `unpacking` reader, using `address` if present and `file_bytes` otherwise."""
    source_col = "address" if "address" in files_df.columns else "file_bytes"
    passthrough_df = files_df.drop("file_bytes", *FILE_HANDLE_COLUMNS)
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(_CHUNK_COLUMNS)])
    expand = partial(
        unpacking.expand_batches, reader, source_col, to_arrow_schema(schema)
    )
    return files_df.select(*passthrough_df.columns, source_col).mapInArrow(
        expand, schema
    )


def read_balanced_chunks(files_df: DataFrame, reader: Reader, path: str) -> DataFrame:
    """Like `read_chunks`, but avoid skew by repartitioning the chunks of files larger than the average task input.

    The task that reads a large file then only decompresses it, which is relatively cheap. Chunks of the other files
    are never shuffled.
    """
    total_bytes = _total_bytes(files_df)
    if 0 < total_bytes <= SMALL_FILE_BYTES:
        return read_chunks(files_df, reader)
    num_tasks = get_shuffle_partitions(files_df.sparkSession)
    is_large = _is_larger_than(
        files_df, max(SMALL_FILE_BYTES, total_bytes // num_tasks)
    )
    large_df = read_chunks(files_df.where(is_large), reader).repartition(
        num_tasks, path, "member_name", "records_before"
    )
    return read_chunks(files_df.where(~is_large), reader).unionByName(large_df)


def _total_bytes(df: DataFrame) -> int:
    """Return the total size of the files, or 0 for a streaming DataFrame, whose size is unknown."""
    if df.isStreaming:
        return 0
    return (
        (df.agg(F.sum("file_size")).first()[0] or 0)
        if "file_size" in df.columns
        else estimate_size_bytes(df)
    )


def _is_larger_than(files_df: DataFrame, limit: int) -> Column:
    """Return a predicate that matches files larger than `limit` bytes.

    A large `file_bytes` value implies a large data file on disk, so filtering on `_metadata` prunes the other files.
    """
    if "file_size" in files_df.columns:
        return col("file_size") > limit
    is_large = octet_length("file_bytes") > limit
    try:
        return is_large & (
            files_df.metadataColumn("_metadata")["file_size"]
            > limit // _MAX_COMPRESSION_RATIO
        )
    except AnalysisException:
        return is_large


def is_metadata_chunk() -> Column:
    """Return a predicate that matches the one chunk per file that holds its metadata or error instead of text."""
    return col("records_before").isNull()


def locate_columns(
    chunks_df: DataFrame,
    header_aliases: Mapping[str, Sequence[str]],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Add the header's `names` and a `place` struct with the index of each column's first matching header, or null."""

    def find_first_index(aliases: Sequence[str]) -> Column:
        position = array_position(
            transform("names", lambda name: name.isin(*aliases)), True
        )
        return when(position > 0, position - 1).cast("int")

    names = transform(
        split_fields(col("header_line"), col("delimiter")),
        lambda name: normalize(unquote(name)),
    )
    indexes = struct(
        *(
            find_first_index(aliases).alias(column)
            for column, aliases in header_aliases.items()
        )
    )
    return _with_columns_no_pushdown(
        _with_columns_no_pushdown(chunks_df, {"names": names}), {"place": indexes}
    )


def missing_headers(required: Mapping[str, Sequence[str]]) -> Column:
    """Return the comma-separated canonical headers of the required columns that `locate_columns` did not find."""
    missing = (
        when(col("place")[column].isNull(), aliases[0])
        for column, aliases in required.items()
    )
    return concat_ws(",", *missing)


def parse_records(
    chunks_df: DataFrame,
    passthrough_cols: Sequence[str],
    number: str,
    columns: Sequence[str],
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
    flag_long: str | None = None,
) -> DataFrame:
    """Parse chunks into one row per record, with `passthrough_cols`, a record number and the located `columns`.

    `number` names the column that holds the record's position in its file. Short records are padded with nulls.
    Records with more fields than the header are dropped, or flagged in the column `flag_long` if it is given. A chunk
    without records yields one row with a null record number.
    """
    delimiter = col("delimiter")
    num_fields = array_size("names")
    records = posexplode_outer(
        split_records(col("text"), delimiter, lit(2**30) if flag_long else num_fields)
    )
    flags = [(array_size("fields") > num_fields).alias(flag_long)] if flag_long else []
    fields_df = (
        chunks_df.select("*", records.alias("index", "record"))
        .withColumn(number, col("records_before") + col("index") + 1)
        .withColumn("fields", split_fields(col("record"), delimiter))
        .select(
            *passthrough_cols,
            number,
            *flags,
            *(get("fields", col("place")[c]).alias(c) for c in columns),
        )
    )
    unquoted_df = _with_columns_no_pushdown(
        fields_df, {column: unquote(col(column)) for column in columns}
    )
    return unquoted_df.withColumns(
        {name: when(~col(name).isin(*null_tokens), col(name)) for name in columns}
    )


def _with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown, which would re-evaluate an expression for each reference."""
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*df.drop(*columns).columns, inline(array(struct_col)))
