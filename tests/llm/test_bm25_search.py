"""Compare BM25 search results with a brute-force reference that scores every document for every query."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quarterbook.llm import bm25_search
from quarterbook.llm.block_max_wand import Bm25, ShardSearcher, build_shard
from quarterbook.llm.bm25_search import build_index, search_index
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    extract_terms,
)
from tests.support.comparing import assert_same_rows, collect_rows


def expected_top_hits(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    docs = [
        (row[0], Counter(extract_terms(row[1]))) for row in rows if row[0] is not None
    ]
    doc_freqs = Counter(term for _, doc_terms in docs for term in doc_terms)
    avg_doc_length = sum(doc_terms.total() for _, doc_terms in docs) / len(docs)

    def score(query_terms: Counter, doc_terms: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc_terms.total() / avg_doc_length)
        matched_terms = query_terms.keys() & doc_terms.keys()
        weights = {
            term: query_terms[term]
            * math.log((len(docs) + 1) / (doc_freqs[term] + 0.5))
            for term in matched_terms
        }
        return round(
            sum(
                weight * doc_terms[term] * 2.2 / (doc_terms[term] + length_norm)
                for term, weight in weights.items()
            ),
            6,
        )

    hits = []
    for query_id, text in {row[:2] for row in queries if row[0] is not None}:
        query_terms = Counter(extract_terms(text))
        ranked = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in docs
            if query_terms.keys() & doc_terms.keys()
        )
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def with_query_id(docs):
    return docs.withColumn("query_id", col("doc_id"))


@pytest.mark.parametrize("k, shard_bytes", [(1, 1 << 20), (7, 12_000)])
def test_matches_brute_force_across_shards_and_query_blocks(
    spark, tmp_path, as_if_large, monkeypatch, k, shard_bytes
):
    monkeypatch.setattr(bm25_search, "_FAN_IN", 4)
    rng = random.Random(k)
    duplicate_text = generate_text(rng, 20)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randrange(60)) if doc_id % 3 else duplicate_text,
        )
        for doc_id in range(1500)
    ]
    queries = list(
        enumerate(
            [
                duplicate_text,
                "the",
                "unheard",
                *(generate_text(rng, rng.choice([2, 5, 40])) for _ in range(30)),
            ]
        )
    )
    build_index(make_documents(spark, rows), str(tmp_path), shard_bytes=shard_bytes)
    hits = search_index(
        with_query_id(make_documents(spark, queries)), str(tmp_path), k, block_terms=200
    )
    assert_same_rows(collect_rows(hits), expected_top_hits(queries, rows, k))


def test_most_documents_are_pruned():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(10, 200)) for _ in range(3000)]
    searcher = ShardSearcher(
        build_shard(pa.record_batch({"doc_id": np.arange(3000), "text": texts})),
        Bm25(100),
    )
    term_ids = np.array(
        [
            searcher.terms.to_pylist().index(term)
            for term in ("the", "thing", "shouly", "whighter")
        ]
    )
    weights = np.array([0.1, 2.0, 4.0, 4.0])
    doc_ids, _ = searcher.top(term_ids, weights, 5)
    assert searcher.fully_scored < 300
    assert doc_ids.tolist() == searcher.top(term_ids, weights, 3000)[0][:5].tolist()


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    edge_case_index = str(tmp_path / "odd")
    empty_index = str(tmp_path / "empty")
    build_index(odd_docs, edge_case_index)
    build_index(no_docs, empty_index)
    assert_same_rows(
        collect_rows(search_index(with_query_id(odd_docs), edge_case_index, 4)),
        expected_top_hits(make_edge_case_rows(), make_edge_case_rows(), 4),
    )
    assert search_index(with_query_id(no_docs), edge_case_index).collect() == []
    assert search_index(with_query_id(odd_docs), empty_index).collect() == []
