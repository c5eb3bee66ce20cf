"""Helpers for building test input tables and archives."""

import datetime
import io
import re
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.schemas import INPUT_TABLES

NOON = datetime.datetime(2025, 10, 1, 12, tzinfo=datetime.timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal": pa.decimal128(15, 2),
}
_STRING_PARSERS = {"date": datetime.date.fromisoformat, "decimal": Decimal}


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an input table from tuples or dicts. Missing columns are null; dates and amounts may be strings."""
    column_types = dict(re.findall(r"(\w+) ([a-z]+)", INPUT_TABLES[name]))

    def parse_row(row: Mapping | tuple) -> dict:
        fields = row.items() if isinstance(row, Mapping) else zip(column_types, row)
        return {
            key: (
                _STRING_PARSERS.get(column_types[key], str)(value)
                if isinstance(value, str)
                else value
            )
            for key, value in fields
        }

    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    return pa.Table.from_pylist([parse_row(row) for row in rows], schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def add_part_file(data_dir: Path, name: str, part: pa.Table) -> None:
    """Add a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(part, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()
