"""Task-local word tokenization of text batches, using Arrow and NumPy."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters stripped from both ends of a word to form a term: ASCII punctuation and its typographic variants.
PUNCTUATION = string.punctuation + "¡«»¿–—‘’‚“”„…"
# Per-row overhead, so that empty texts still count toward the batch size.
ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words: `codes` index `vocabulary`, and `counts` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def joined(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, look up each word's list and concatenate the results per text."""
        word_lists = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            word_lists.offsets.take(counts_to_offsets(self.counts)), word_lists.values
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length `columns`."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_word_indices(
    words: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index in `vocabulary` of each of the distinct `words`, or -1 if absent.

    The hash table is built on `words` because `vocabulary` may be large.
    """
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(words), -1)
    matches = np.flatnonzero(word_indices >= 0)
    vocab_indices[word_indices[matches]] = matches
    return vocab_indices


def extend_ngram_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word, using the SplitMix64 mixing constants."""
    mixed = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9) + next_word_hashes
    return (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)


def sized_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the `text` that brings it to `target_bytes`. Texts are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        offsets, start = counts_to_offsets(sizes), 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, consistent with `WORD_PATTERN`. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase terms, stripping surrounding punctuation and dropping punctuation-only words."""
    words = split_words(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    encoded = pc.if_else(pc.equal(trimmed, ""), None, trimmed).dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()[words.codes]
    is_term = codes >= 0
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_term],
        np.diff(counts_to_offsets(is_term)[counts_to_offsets(words.counts)]),
    )
