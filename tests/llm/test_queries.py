"""Test that the full-table queries return the same results as their reference SQL."""

import pytest

from quarterbook.errors import ConfigurationError
from quarterbook.llm import queries, statements
from tests.llm.corpora import assert_matches_sql

SQL_BY_QUERY = {
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLUSTERS_SQL,
    queries.backoff_scores: statements.BACKOFF_SCORES_SQL,
    queries.bm25_neighbours: statements.BM25_NEIGHBOURS_SQL,
    queries.document_quality: statements.BASE_QUALITY_COUNTS_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_unset_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        queries.resolve_tokenizer_path(queries.PIECE_MODEL)
