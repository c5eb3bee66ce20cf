"""Task-local utilities for word shingling, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quarterbook.llm.words import (
    extend_ngram_hashes,
    counts_to_offsets,
    find_run_starts,
    split_words,
)

LABEL_DIGITS = 8
DIGIT_BITS = 8
_SHINGLE_BATCH_SIZE = 512
_MATRIX_CELLS = 4 << 20


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text. A text under `shingle_size` words is one shingle."""
    words = split_words(texts)
    offsets = counts_to_offsets(words.counts)
    hashes = word_hashes = words.hashes()
    text_starts = offsets[:-1][words.counts > 0]
    for _ in range(shingle_size - 1):
        hashes = extend_ngram_hashes(np.roll(hashes, 1), word_hashes)
        hashes[text_starts] = word_hashes[text_starts]
    first_shingle_indices = offsets[:-1] + np.clip(words.counts, 1, shingle_size) - 1
    sorted_shingles = (
        np.sort(hashes[start:stop])
        for start, stop in zip(first_shingle_indices, offsets[1:])
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class MinHasher:
    """Computes a set's LSH forest labels: `LABEL_DIGITS` digits per tree, each from a separate MinHash value."""

    trees: int
    seed: int

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**32, (self.trees * LABEL_DIGITS, 1), np.uint32
            )
            | 1
        )

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=signature,
            )
        return signature

    def digits(self, signatures: np.ndarray) -> np.ndarray:
        """Convert MinHash signatures to label digits, indexed by set, tree and depth."""
        hashed = signatures * np.uint32(0x9E3779B1) >> 32 - DIGIT_BITS
        return hashed.astype(np.uint8).reshape(-1, self.trees, LABEL_DIGITS)


def jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between `left` and `right`, or within `left` if `right` is omitted.

    Sets must be non-empty. Intersection sizes are products of binary incidence matrices, restricted to shingles that
    occur in more than one set.
    """
    sets = [*left, *(right or ())]
    sizes = np.array([len(shingles) for shingles in sets])
    rows = slice(len(left))
    columns = slice(len(left) if right else 0, None)
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.diff(find_run_starts(all_shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]

    intersections = np.zeros((len(sizes[rows]), len(sizes[columns])))
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersections += incidence[rows] @ incidence[columns].T
    similarities = intersections / (sizes[rows, None] + sizes[columns] - intersections)
    return similarities if right else np.triu(similarities, 1)
