"""Exact top-k BM25 search: each shard is searched using corpus-wide statistics, then the results are merged."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
)

from quarterbook.llm.block_max_wand import (
    SHARD_SCHEMA,
    Bm25,
    ShardSearcher,
    build_shard,
)
from quarterbook.llm.frames import repartition_if_small, select_texts
from quarterbook.llm.packing import to_single_row_list_array, pack, unpack
from quarterbook.llm.words import (
    counts_to_offsets,
    find_run_starts,
    sized_batches,
    split_terms,
)
from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize

_BLOCK_SCHEMA = "query_ids array<long>, term_counts binary, query_terms array<string>, codes binary, weights binary"
_QUERY_BATCH_BYTES = 4 << 20
# Number of per-shard result lists merged at a time for each query.
_FAN_IN = 1024


def build_index(
    docs: DataFrame, index_dir: str, *, shard_bytes: int = 14 << 20
) -> None:
    """Write a new index to `index_dir`: `shards` covering about `shard_bytes` of text each, and `doc_count` per term.

    Each shard is built within one task, so no text is shuffled and common terms do not become hot keys. Terms are
    lowercased words with surrounding punctuation stripped. Null or blank text is indexed as a zero-length document, and
    duplicate rows count as separate documents. Rows with a null `doc_id` are dropped, as a hit could not identify them.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(build_shard, sized_batches(batches, shard_bytes))

    shards = repartition_if_small(select_texts(docs).dropna()).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    one_shard_per_row_group = {
        "parquet.block.row.count.limit": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**one_shard_per_row_group).parquet(f"{index_dir}/shards")
    shards = docs.sparkSession.read.parquet(f"{index_dir}/shards")
    counts = shards.select(inline(arrays_zip("terms", "doc_counts"))).toDF(
        "term", "doc_count"
    )
    counts.groupBy("term").agg(F.sum("doc_count").alias("doc_count")).write.parquet(
        f"{index_dir}/terms"
    )


def search_index(
    queries: DataFrame,
    index_dir: str,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return the top `k` documents for the full `text` of each `query_id`, as `rank` (1-based), `doc_id` and `score`.

    Each occurrence of a query term has the IDF weight `ln(1 + (N - n + 0.5) / (n + 0.5))`, where `n` of `N` documents
    contain it. Scores are rounded to six decimals, with ties broken by lowest ID. Documents must contain a query term,
    so a query may have fewer than `k` hits. Queries run against the shards in blocks of about `block_terms` terms.

    Null or blank queries, null query IDs and an empty index produce no rows. Query rows are deduplicated, and
    different texts with the same ID are combined into one query. Other columns are ignored.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be at least 1, k1 not negative, and b from 0 to 1")
    spark = queries.sparkSession
    shards = spark.read.parquet(f"{index_dir}/shards")
    terms = spark.read.parquet(f"{index_dir}/terms")
    n_shards, n_docs, n_words = (
        shards.agg(count("*"), F.sum("n_docs"), F.sum("n_words")).fillna(0).first()
    )
    bm25 = Bm25(n_words / n_docs if n_words else 1.0, k1, b)

    query_terms = materialize(_query_terms(queries), "queries")
    idf = log1p((n_docs - col("doc_count") + 0.5) / (col("doc_count") + 0.5))
    n_blocks = query_terms.count() // block_terms + 1
    block = pmod(F.hash("query_id"), lit(n_blocks)).alias("block")
    weight = (col("times") * idf).alias("weight")
    entries = lookup_join(query_terms, terms, ["term"]).select(
        block, "query_id", "term", weight
    )
    blocks = (
        entries.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_build_query_block, _BLOCK_SCHEMA)
    )
    blocks = materialize(blocks, "blocks")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = batch.slice(row, 1)
                yield _search_shard(ShardSearcher(pair, bm25), pair, k)

    # Cross join shards with query blocks. Tasks read both sides from their files, with no broadcast or shuffle.
    pairs = shards.join(blocks.hint("shuffle_replicate_nl"))
    shard_hits = pairs.mapInArrow(
        search_partition,
        "query_id long, hits array<struct<cost: double, doc_id: long>>",
    )
    ranked = _merge_top_k(shard_hits, n_shards, k).select(
        "query_id", posexplode("hits").alias("index", "hit")
    )
    return ranked.selectExpr(
        "query_id", "index + 1 as rank", "hit.doc_id", "-hit.cost as score"
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, _QUERY_BATCH_BYTES):
            words = split_terms(batch["text"])
            pairs, counts = np.unique(
                words.owners().astype(np.int64) << 32 | words.codes, return_counts=True
            )
            ids = batch["query_id"].take(pairs >> 32)
            terms = words.vocabulary.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({"query_id": ids, "term": terms, "times": counts})

    distinct_queries = (
        queries.select(col("query_id").cast("long"), "text").dropna().distinct()
    )
    return distinct_queries.mapInArrow(
        count_terms, "query_id long, term string, times long"
    )


def _build_query_block(entries: pa.Table) -> pa.Table:
    """Pack a block of queries into one row: a term dictionary, plus each query's term `codes` and `weights`."""
    entries = entries.sort_by("query_id")
    query_ids = entries["query_id"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    starts = find_run_starts(query_ids)
    block = {
        "query_ids": to_single_row_list_array(query_ids[starts]),
        "term_counts": [pack(np.diff(starts, append=len(query_ids)))],
        "query_terms": to_single_row_list_array(terms.dictionary),
        "codes": [pack(terms.indices.to_numpy())],
        "weights": [entries["weight"].to_numpy().tobytes()],
    }
    return pa.table(block)


def _search_shard(
    shard: ShardSearcher, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Search a shard for a block of queries. A hit's `cost` is its negated score, so the best hit sorts first."""
    term_ids = (
        pc.index_in(block["query_terms"][0].values, shard.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )
    terms = term_ids[unpack(block["codes"][0])]
    matched_indices = np.flatnonzero(terms >= 0)
    terms, weights = (
        terms[matched_indices],
        np.frombuffer(block["weights"][0].as_py())[matched_indices],
    )
    offsets = matched_indices.searchsorted(
        counts_to_offsets(unpack(block["term_counts"][0]))
    ).tolist()
    ids, scores = zip(
        *(
            shard.top(terms[start:stop], weights[start:stop], k)
            for start, stop in pairwise(offsets)
        )
    )
    hits = pa.StructArray.from_arrays(
        [-np.concatenate(scores), np.concatenate(ids)], ["cost", "doc_id"]
    )
    hit_lists = pa.ListArray.from_arrays(
        counts_to_offsets([len(hit_ids) for hit_ids in ids]), hits
    )
    return pa.record_batch(
        {"query_id": block["query_ids"][0].values, "hits": hit_lists}
    )


def _merge_top_k(hit_lists: DataFrame, lists_per_query: int, k: int) -> DataFrame:
    """Merge up to `lists_per_query` hit lists into each query's top `k`, by tree aggregation with fan-in `_FAN_IN`."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while lists_per_query > 1:
        lists_per_query = -(-lists_per_query // _FAN_IN)
        hit_lists = hit_lists.groupBy(
            "query_id", pmod(F.hash("hits"), lit(lists_per_query))
        ).agg(top_hits)
    return hit_lists
