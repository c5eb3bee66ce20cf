"""A SentencePiece vocabulary as a piece table, with support for pre-tokenizing text and decoding ids."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quarterbook.llm.words import TokenizedTexts, counts_to_offsets

SPACE_MARK = "▁"
NO_MERGE_RANK = 2**31 - 1
_UNKNOWN_SURFACE = " ⁇ ".encode()
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """A row of the piece table. `spelling` uses literal spaces rather than `SPACE_MARK`.

    In a BPE vocabulary, `rank` is the merge rank at which the piece forms, and `closes` holds, for each byte offset in
    it, the rank at which that boundary is merged; both ends are `NO_MERGE_RANK`. In a unigram vocabulary no piece is
    formed by merging.
    """

    spelling: bytes
    id: int
    score: float
    rank: int = NO_MERGE_RANK
    closes: Sequence[int] | None = None


class PieceModel:
    """A vocabulary with byte fallback and no normalization other than adding a leading space.

    vocab: maps the text of each regular piece to its id and score.
    byte_ids: the ids of the bytes 0 to 255.
    merges: whether the scores are merge priorities (BPE) rather than log probabilities (unigram).
    silent_ids: control token ids, which decode to an empty string.
    """

    def __init__(
        self,
        vocab: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        *,
        merges: bool,
        silent_ids: Sequence[int] = (),
    ):
        vocab = {text.replace(SPACE_MARK, " "): entry for text, entry in vocab.items()}
        pieces = (
            _build_bpe_pieces(vocab)
            if merges
            else [Piece(text.encode(), *entry) for text, entry in vocab.items()]
        )
        unknown_score = (
            min((piece.score for piece in pieces), default=0.0) - _UNKNOWN_PENALTY
        )
        # Penalize an unknown character only once, on its leading UTF-8 byte.
        byte_pieces = [
            Piece(bytes([byte]), byte_ids[byte], unknown_score * (byte >> 6 != 2))
            for byte in range(256)
        ]
        self._by_spelling = {piece.spelling: piece for piece in byte_pieces + pieces}
        self.pieces, self.longest = list(self._by_spelling.values()), max(
            map(len, self._by_spelling)
        )
        extra_surfaces = {
            piece.id: piece.spelling for piece in byte_pieces
        } | dict.fromkeys(silent_ids, b"")
        self.codec = Codec(self.pieces, extra_surfaces)

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a BPE or unigram `.model` file. Raise `ValueError` if it normalizes text or lacks byte fallback."""
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(processor.vocab_size())
        byte_ids = list(filter(processor.is_byte, ids))
        control_ids = list(filter(processor.is_control, ids))
        if len(byte_ids) != 256 or processor.normalize(" ﬁ  Ａ\tb ") != "▁▁ﬁ▁▁Ａ\tb▁":
            raise ValueError(
                f"{model_file} must have byte fallback, add a leading space and not normalize text"
            )
        special_ids = {
            *byte_ids,
            *control_ids,
            processor.unk_id(),
            *filter(processor.is_unused, ids),
        }
        vocab = {
            processor.id_to_piece(i): (i, processor.get_score(i))
            for i in ids
            if i not in special_ids
        }
        # BPE merge priorities are integers, whereas unigram log probabilities are not.
        is_bpe = all(score.is_integer() for _, score in vocab.values())
        return cls(vocab, byte_ids, merges=is_bpe, silent_ids=control_ids)

    def walk(self, word: bytes) -> bytes:
        """Return the packed ids of a word whose lattice is too large for one row, using Viterbi with lazy edge lookup."""
        scores, last_pieces = [0.0], [Piece(b"", 0, 0.0)]

        def has_conflicting_merge(boundary: int, piece: Piece) -> bool:
            prev_piece = last_pieces[boundary]
            return any(
                (merged := self._by_spelling.get(word[start:end]))
                and merged.rank < left_rank
                and merged.rank <= right_rank
                for end, right_rank in enumerate((piece.closes or ())[1:], boundary + 1)
                for start, left_rank in enumerate(
                    (prev_piece.closes or ())[:-1], boundary - len(prev_piece.spelling)
                )
            )

        for end in range(1, len(word) + 1):
            best_score, best_piece = -np.inf, None
            for start in range(max(end - self.longest, 0), end):
                piece = self._by_spelling.get(word[start:end])
                score = scores[start] + piece.score if piece else best_score
                if score > best_score and (
                    end - start == 1 or not has_conflicting_merge(start, piece)
                ):
                    best_score, best_piece = score, piece
            scores.append(best_score)
            last_pieces.append(best_piece)
        ids, end = [], len(word)
        while end:
            ids.append(last_pieces[end].id)
            end -= len(last_pieces[end].spelling)
        return np.array(ids[::-1], self.codec.id_type).tobytes()


def _build_bpe_pieces(vocab: Mapping[str, tuple[int, float]]) -> list[Piece]:
    """Replay the BPE merges within each piece. Pieces with equal scores share a rank, and ties merge leftmost first."""
    rank_by_score = {
        score: i
        for i, score in enumerate(
            sorted({score for _, score in vocab.values()}, reverse=True)
        )
    }
    ranks = {text: rank_by_score[score] for text, (_, score) in vocab.items()}
    pieces = []
    for text, (piece_id, _) in vocab.items():
        offsets = [0, *accumulate(len(character.encode()) for character in text)]
        boundaries = list(range(len(text) + 1))
        boundary_ranks = [NO_MERGE_RANK, *[-1] * (offsets[-1] - 1), NO_MERGE_RANK]
        rank = -1
        while len(boundaries) > 2 and rank < NO_MERGE_RANK:
            candidates = zip(boundaries, boundaries[1:], boundaries[2:])
            merge_rank, boundary = min(
                (ranks.get(text[start:end], NO_MERGE_RANK), mid)
                for start, mid, end in candidates
            )
            boundary_ranks[offsets[boundary]] = rank = max(rank, merge_rank)
            boundaries.remove(boundary)
        pieces.append(Piece(text.encode(), piece_id, 0.0, rank, boundary_ranks))
    return [piece for piece in pieces if piece.rank < NO_MERGE_RANK]


class Codec:
    """The pre-tokenizer and decoder: the parts of a model that tasks need outside the lattice search."""

    def __init__(self, pieces: Sequence[Piece], extra_surfaces: Mapping[int, bytes]):
        surfaces = {**extra_surfaces, **{piece.id: piece.spelling for piece in pieces}}
        self.id_type = np.dtype("<u2" if max(surfaces) < 2**16 else "<u4")
        self._surfaces = pa.array(
            [
                surfaces.get(piece_id, _UNKNOWN_SURFACE)
                for piece_id in range(max(surfaces) + 2)
            ]
        )
        self._separate = np.ones((256, 256), bool)
        for piece in pieces:
            for pair in pairwise(piece.spelling):
                self._separate[pair] = False

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words between any two bytes that are never adjacent in a piece, so no piece spans words."""
        encoded = [
            f" {text}".replace(SPACE_MARK, " ").encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = counts_to_offsets([len(text) for text in encoded])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separate[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_array = words.dictionary_encode()
        return TokenizedTexts(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            np.diff(offsets.searchsorted(text_starts)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Null stays null, unknown ids become ` ⁇ `, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._surfaces) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), unknown_id
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        joined = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(
            [
                text and text.decode(errors="replace").removeprefix(" ")
                for text in joined
            ],
            pa.string(),
        )
