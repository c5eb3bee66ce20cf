"""Helpers for running the SQL statements in DuckDB and comparing results as multisets of rows."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.plans import sql
from quarterbook.schemas import INPUT_TABLES
from tests.support import plain_reading


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a connection with views of the input tables in `data_dir` and the unpacked archives and registry files."""
    conn = duckdb.connect()
    table_paths = {
        name: path
        for name in INPUT_TABLES
        if (path := Path(data_dir, f"{name}.parquet")).exists()
    }
    for name, path in table_paths.items():
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    if "statement_archives" in table_paths:
        archives = conn.sql(
            "SELECT archive_path, file_bytes FROM statement_archives"
        ).fetchall()
        members, lines = plain_reading.unpack_archives(archives)
        conn.register("unpacked_members", members)
        conn.register("unpacked_lines", lines)
    if "registry_files" in table_paths:
        files = conn.sql(
            "SELECT file_path, snapshot_date, file_bytes FROM registry_files"
        ).fetchall()
        conn.register("unpacked_registry", plain_reading.unpack_registry(files))
    return conn


def run_statement(name: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    return connect(str(data_dir)).sql(sql.statement(name))


def _fetched(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _fetched(result).columns)))


def format_rows(result: DataFrame) -> list[str]:
    """Return the rows as sorted, pipe-delimited strings for comparison with hand-written expected rows."""
    return sorted("|".join(map(str, row)) for row in collect_rows(result))


def get_query_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output. Calls the JVM directly because capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, other values exactly."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 3) if isinstance(value, float) else value)
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that `result` has the same columns and rows as the SQL statement `name`.

    The free-text `detail` column is ignored, and JSON documents are normalized before comparison.
    """
    result = _fetched(result)
    result = result.select(
        [column for column in result.column_names if column != "detail"]
    )
    relation = run_statement(name, data_dir)
    assert result.column_names == relation.columns

    def normalize_json(rows: list[tuple]) -> list[tuple]:
        if result.column_names[-1] != "document":
            return rows
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
        ]

    assert_same_rows(
        normalize_json(collect_rows(result)), normalize_json(relation.fetchall())
    )
