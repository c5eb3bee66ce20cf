import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Synthetic URLs covering edge cases of the host and path rules.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net/",
    "http://example.net",
    "http://EXAMPLE.Net/en/?a=http://example.org/fr/",
    "http://notexample.net/en/",
    "http://a.b.example.com/de",
    "http://a.b.example.com/de/#x",
    "http://example.com?/de/",
    "http://example.net:80/",
    "http://Ü.org/FR/\nx",
    "x://..org/fr//",
]


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a data folder of edge-case rows with unique, non-null IDs."""
    folder = tmp_path_factory.mktemp("odd")
    rows_by_id = {
        row[0]: dict(zip(DOCUMENTS_SCHEMA.names, row))
        for row in make_edge_case_rows()
        if row[0] is not None
    }
    pq.write_table(
        pa.Table.from_pylist(list(rows_by_id.values()), DOCUMENTS_SCHEMA),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        folder / "pages.parquet",
    )
    return str(folder)
