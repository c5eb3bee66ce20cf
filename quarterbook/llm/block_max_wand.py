"""Build an inverted index shard and run top-k searches on it with block-max WAND pruning.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are document ranges
shared by all terms, as in Dimopoulos, Nepomnyachiy and Suel (2013), so all pivots in a shard can be found with
vectorized operations instead of advancing one cursor per term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.packing import to_single_row_list_array, pack, unpack
from quarterbook.llm.words import counts_to_offsets, split_terms

SHARD_SCHEMA = """
    n_docs long, n_words long, doc_ids array<long>, lengths binary,
    terms array<string>, doc_counts array<long>, postings binary, frequencies binary
"""
# Round scores so that identical texts tie even when shards sum their terms in different orders.
SCORE_DECIMALS = 6
BLOCK_DOCS = 4
# A posting list is considered long if it covers at least 1 / LONG_LIST_SHARE of the shard's documents.
LONG_LIST_SHARE = 12


@dataclass(frozen=True)
class Bm25:
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def impacts(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each posting's score contribution before term weighting."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


def build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Index `doc_id` and `text` into a single-row shard. Documents are ordered by length to keep block maxima tight."""
    words = split_terms(docs["text"])
    length_order = np.argsort(words.counts, kind="stable")
    local_doc_ids = np.repeat(np.argsort(length_order), words.counts)
    postings, frequencies = np.unique(
        words.codes.astype(np.int64) << 32 | local_doc_ids, return_counts=True
    )
    shard = {
        "n_docs": [docs.num_rows],
        "n_words": [len(words.codes)],
        "doc_ids": to_single_row_list_array(docs["doc_id"].take(length_order)),
        "lengths": [pack(words.counts[length_order])],
        "terms": to_single_row_list_array(words.vocabulary),
        "doc_counts": to_single_row_list_array(np.bincount(postings >> 32)),
        "postings": [pack(postings & 0xFFFFFFFF)],
        "frequencies": [pack(frequencies)],
    }
    return pa.record_batch(shard)


class ShardSearcher:
    """Search a single shard using corpus-wide statistics. `fully_scored` counts the documents that were not pruned.

    Long posting lists are stored densely for random access by document, along with their maximum impact per block.
    Short lists rarely have multiple postings in a block, so each posting serves as its own upper bound.
    """

    def __init__(self, shard: pa.RecordBatch, bm25: Bm25):
        self.terms = shard["terms"][0].values
        self.fully_scored = 0
        self._doc_ids = shard["doc_ids"][0].values.to_numpy()
        self._sizes = shard["doc_counts"][0].values.to_numpy()
        self._starts = counts_to_offsets(self._sizes)
        self._docs = unpack(shard["postings"][0])
        lengths = unpack(shard["lengths"][0], np.int32)
        self._impacts = bm25.impacts(
            unpack(shard["frequencies"][0], np.int32), lengths[self._docs]
        )

        n_blocks = -(-len(lengths) // BLOCK_DOCS)
        frequent_terms = np.flatnonzero(self._sizes * LONG_LIST_SHARE >= len(lengths))
        self._long_rows = np.full(len(self._sizes), -1)
        self._long_rows[frequent_terms] = np.arange(len(frequent_terms))
        self._long_lists = np.zeros((n_blocks * BLOCK_DOCS, len(frequent_terms)))
        postings = self._postings_of(frequent_terms)
        rows = np.arange(len(frequent_terms)).repeat(self._sizes[frequent_terms])
        self._long_lists[self._docs[postings], rows] = self._impacts[postings]
        self._block_maxima = (
            self._long_lists.reshape(n_blocks, BLOCK_DOCS, len(frequent_terms))
            .max(axis=1)
            .T.copy()
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` documents containing any of `terms`, breaking ties by lowest ID.

        A document remains a pivot while its score upper bound meets the threshold, the k-th best score so far. Only
        pivots are fully scored, highest bounds first, and the threshold is raised after each batch.
        """
        rows = self._long_rows[terms]
        is_frequent = rows >= 0
        rows = rows[is_frequent]
        rare_terms = terms[~is_frequent]
        postings = self._postings_of(rare_terms)
        contributions = self._impacts.take(postings) * weights[~is_frequent].repeat(
            self._sizes[rare_terms]
        )
        rare_scores = np.bincount(
            self._docs.take(postings), contributions, len(self._doc_ids)
        )
        block_bounds = weights[is_frequent] @ self._block_maxima.take(rows, 0)
        upper_bounds = rare_scores + block_bounds.repeat(BLOCK_DOCS)[: len(rare_scores)]
        frequent_weights = np.bincount(
            rows, weights[is_frequent], len(self._block_maxima)
        )

        pivots = np.arange(len(upper_bounds))
        batch_size = 4 * k
        threshold = np.nextafter(0, 1)
        scores = np.zeros(len(upper_bounds))
        while len(pivots := pivots[upper_bounds[pivots] >= threshold]):
            if len(pivots) > batch_size:
                pivots = pivots[upper_bounds[pivots].argpartition(-batch_size)]
            docs = pivots[-batch_size:]
            pivots = pivots[:-batch_size]
            batch_size = 4 * batch_size
            scores[docs] = (
                rare_scores[docs] + self._long_lists.take(docs, 0) @ frequent_weights
            )
            self.fully_scored += len(docs)
            if len(top_scores := scores[scores >= threshold]) >= k:
                threshold = max(
                    np.partition(top_scores, -k)[-k] - 10.0**-SCORE_DECIMALS, threshold
                )
        ids = self._doc_ids[scores >= threshold]
        scores = scores[scores >= threshold].round(SCORE_DECIMALS)
        top_indices = np.lexsort([ids, -scores])[:k]
        return ids[top_indices], scores[top_indices]

    def _postings_of(self, terms: np.ndarray) -> np.ndarray:
        sizes = self._sizes[terms]
        return (self._starts[terms + 1] - sizes.cumsum()).repeat(sizes) + np.arange(
            sizes.sum()
        )
