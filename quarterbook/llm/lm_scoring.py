"""Score documents with a Stupid Backoff language model, using hash-partitioned n-gram count tables.

Based on Brants, Popat, Xu, Och and Dean, "Large Language Models in Machine Translation" (2007).

The job is an aggregation followed by a join. Documents are partitioned into blocks and exploded into n-grams. These are
aggregated into the count table, joined to it shard by shard, and shuffled back to their blocks, where scores are summed
per document. Each block emits an n-gram only once, so even very common n-grams do not become hot keys. Each row packs
a sorted run of n-grams, which takes about a quarter of the space of one row per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, try_divide

from quarterbook.llm.frames import select_texts
from quarterbook.llm.packing import pack, unpack
from quarterbook.llm.words import (
    ROW_BYTES,
    TokenizedTexts,
    extend_ngram_hashes,
    counts_to_offsets,
    find_run_starts,
    split_terms,
)

# N-grams are keyed by a hash wide enough that fewer than one lookup in 2 ** _SPARE_BITS collides,
# up to a maximum width of 64 bits.
_SPARE_BITS = 22
# The empty n-gram precedes every word, so its count is the corpus size.
_EMPTY_NGRAM = np.zeros(1, np.uint64)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_unknown` words, total `log10_score` and per-word `perplexity`.

    Words are lowercased and stripped of surrounding punctuation. A word's score is its relative frequency given the
    previous `order - 1` words, or fewer at the start of a text. An unseen n-gram scores `backoff` times the score with
    one less word of context; an out-of-vocabulary word scores `backoff` divided by the total word count.

    Counts come from all of `corpus`. If it is omitted, scoring is leave-one-out: a document's own counts are excluded,
    since otherwise all its n-grams would count as seen. `block_bytes` is the approximate amount of text per task.

    A null or blank text has no words, score 0 and null perplexity. Each input row yields one output row, even with a
    null id, and duplicate rows are separate documents. Other columns are ignored; empty input returns an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    texts = select_texts(docs)
    all_texts = texts if corpus is None else texts.union(select_texts(corpus))
    total_bytes = all_texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // block_bytes),
    )
    scorer = _BackoffScorer(
        order,
        backoff,
        min(total_bytes.bit_length() + _SPARE_BITS, 64),
        num_partitions,
        leaves_out=corpus is None,
    )

    blocks = _partition_into_blocks(texts, num_partitions)
    ngrams = _explode_ngrams(blocks, scorer).groupBy("shard")
    schema = "block int, shard int, counts binary"
    # Each shard of the count table is aggregated in the task that joins it, so the table itself is never shuffled.
    if corpus is None:
        joined_counts = ngrams.applyInArrow(
            lambda doc_ngrams: _join_counts(doc_ngrams, _build_count_table(doc_ngrams)),
            schema,
        )
    else:
        by_shard = ngrams.cogroup(
            _explode_ngrams(
                _partition_into_blocks(select_texts(corpus), num_partitions), scorer
            ).groupBy("shard")
        )
        joined_counts = by_shard.applyInArrow(
            lambda doc_ngrams, corpus_ngrams: _join_counts(
                doc_ngrams, _build_count_table(corpus_ngrams)
            ),
            schema,
        )
    by_block = blocks.groupBy("block").cogroup(
        joined_counts.repartitionById(num_partitions, "block").groupBy("block")
    )
    score_schema = "doc_id long, n_words long, n_unknown long, log10_score double"
    scores = by_block.applyInArrow(
        lambda block, counts: scorer.score(block, counts), score_schema
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _BackoffScorer:
    """Extracts n-grams and computes scores for one block of documents at a time."""

    order: int
    backoff: float
    key_bits: int
    shards: int
    leaves_out: bool

    def explode(self, block: pa.Table) -> pa.Table:
        """Count the block's distinct n-grams of all orders, returning one row per shard with delta-encoded keys."""
        words = split_terms(block["text"].combine_chunks())
        occurrences = np.concatenate(
            [_EMPTY_NGRAM, *(keys for _, keys in self._ngrams(words))]
        )
        occurrences.sort()
        starts = find_run_starts(occurrences)
        keys = occurrences[starts]
        counts = np.diff(starts, append=len(occurrences))
        counts[0] = len(words.codes)
        shards = (keys >> self.key_bits - 24) * np.uint64(self.shards) >> 24
        shard_starts = find_run_starts(shards)
        columns = {
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shards[shard_starts].astype(np.int32),
            "keys": [_pack_keys(run) for run in np.split(keys, shard_starts[1:])],
            "counts": [pack(run) for run in np.split(counts, shard_starts[1:])],
        }
        return pa.table(columns)

    def score(self, block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        """Score the block, given the corpus counts of the n-grams emitted by `explode`, in the same order."""
        words = split_terms(block["text"].combine_chunks())
        doc_indices = words.owners()
        ngrams = list(self._ngrams(words))
        block_keys = np.concatenate([_EMPTY_NGRAM, *(keys for _, keys in ngrams)])
        block_keys.sort()
        block_keys = block_keys[find_run_starts(block_keys)]
        corpus_counts = np.concatenate(
            [unpack(cell) for cell in joined_counts.sort_by("shard")["counts"]]
        )

        context_counts = np.maximum(
            corpus_counts[0] - self.leaves_out * words.counts, 1
        )[doc_indices]
        scores, oov_doc_indices = 1 / context_counts, None
        for end_mask, keys in ngrams:
            sort_order = np.argsort(keys)
            key_indices = np.empty(len(keys), np.int64)
            key_indices[sort_order] = block_keys.searchsorted(keys[sort_order])
            counts = corpus_counts[key_indices] - (
                _count_in_document(key_indices, doc_indices[end_mask])
                if self.leaves_out
                else 0
            )
            scores[end_mask] = np.where(
                counts > 0,
                counts / np.maximum(context_counts[end_mask], 1),
                self.backoff * scores[end_mask],
            )
            oov_doc_indices = (
                doc_indices[counts == 0] if oov_doc_indices is None else oov_doc_indices
            )
            context_counts[end_mask] = counts
            context_counts = np.roll(context_counts, 1)
        columns = {
            "doc_id": block["doc_id"],
            "n_words": words.counts.astype(np.int64),
            "n_unknown": np.bincount(oov_doc_indices, minlength=block.num_rows),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), block.num_rows
            ).astype(np.float64),
        }
        return pa.table(columns)

    def _ngrams(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield a mask of the words that end an n-gram and the keys of those n-grams."""
        word_hashes = hashes = words.hashes()
        word_positions = np.arange(len(hashes)) - np.repeat(
            counts_to_offsets(words.counts)[:-1], words.counts
        )
        for context_length in range(self.order):
            if context_length:
                hashes = extend_ngram_hashes(np.roll(hashes, 1), word_hashes)
            end_mask = word_positions >= context_length
            yield end_mask, hashes[end_mask] >> 64 - self.key_bits


def _partition_into_blocks(texts: DataFrame, num_blocks: int) -> DataFrame:
    return texts.withColumn(
        "block", pmod(F.hash("doc_id", "text"), lit(num_blocks))
    ).repartitionById(num_blocks, "block")


def _explode_ngrams(blocks: DataFrame, scorer: _BackoffScorer) -> DataFrame:
    schema = "block int, shard int, keys binary, counts binary"
    ngrams = blocks.groupBy("block").applyInArrow(
        lambda block: scorer.explode(block), schema
    )
    return ngrams.repartitionById(scorer.shards, "shard")


def _build_count_table(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build one shard of the count table: sorted distinct keys and their counts, ending in a maximal sentinel key."""
    keys = np.concatenate([*map(_unpack_keys, ngrams["keys"]), ~_EMPTY_NGRAM])
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    counts = np.concatenate([*map(unpack, ngrams["counts"]), [0]])[sort_order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def _join_counts(
    ngrams: pa.Table, count_table: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Left-join one shard's n-grams to its count table. Unmatched n-grams get a count of 0."""
    keys, counts = count_table
    packed_counts = []
    for lookup_keys in map(_unpack_keys, ngrams["keys"]):
        indices = keys.searchsorted(lookup_keys)
        packed_counts.append(pack(counts[indices] * (keys[indices] == lookup_keys)))
    return ngrams.select(["block", "shard"]).append_column(
        "counts", pa.array(packed_counts, pa.binary())
    )


def _count_in_document(key_indices: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """For each n-gram occurrence, return the count of that n-gram within its own document."""
    _, inverse, counts = np.unique(
        doc_indices.astype(np.int64) << 32 | key_indices,
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]


def _pack_keys(keys: np.ndarray) -> bytes:
    return int(keys[0]).to_bytes(8, "little") + pack(np.diff(keys, prepend=keys[:1]))


def _unpack_keys(cell: pa.BinaryScalar) -> np.ndarray:
    packed = cell.as_py()
    return np.frombuffer(packed, "<u8", 1) + np.cumsum(
        unpack(pa.scalar(packed[8:]), np.uint64)
    )
