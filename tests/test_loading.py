"""Tests for reloads, merges and the database load. Names and tax ids are synthetic."""

import shutil
import uuid

import pytest
from quarterbook.operators.enrichment import enrich
from quarterbook.operators.registry import best_row_per_key
from quarterbook.plans import inputs
from quarterbook.sinks.database import build_clear_table_statements

OPERATORS = [(1, "123", "SAÚDE ", None, "SP"), (2, None, "", "Cooperativa", None)]
EXPENSES = [
    (10, 1, "2025-01-01", 2025, "071", "Provisão", "1.50"),
    (12, 1),
    (13, None),
    (14, 99),
]


@pytest.fixture
def url() -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module", autouse=True)
def database_log(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )


def test_enrich_with_deduplicated_registry_preserves_row_count(spark, awkward_dir):
    consolidated_df, registry_df = inputs.read_lines_and_registry(spark, awkward_dir)
    assert enrich(consolidated_df, registry_df).count() > consolidated_df.count()
    assert (
        enrich(consolidated_df, best_row_per_key(registry_df)).count()
        == consolidated_df.count()
    )


def test_postgresql_tables_are_truncated_together():
    statements = build_clear_table_statements(
        "jdbc:postgresql://db.example/serving", ["operadoras", "despesas"]
    )
    assert statements == ["TRUNCATE TABLE operadoras, despesas"]
