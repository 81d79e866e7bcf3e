"""SentencePiece unigram model (Kudo, "Subword regularization", 2018).

Text is segmented into the pieces that maximise the total log score. The search is vectorised over
all words in a batch, one position at a time, and words are deduplicated before searching.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.arrays import (
    from_binary_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from lectern.llm.double_array import STOP_BYTE, DoubleArrayTrie

# SentencePiece conventions: the space marker, the text of an unknown piece, and the penalty
# subtracted from the lowest piece score for an out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
_SPACE = 0x20


class _Lattice(NamedTuple):
    """Every occurrence of a piece in a byte array."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class UnigramModel:
    """Unigram tokenizer for batch encoding and decoding.

    ``pieces`` maps each id to its text and log score. ``byte_ids`` holds the ids of the 256 byte
    tokens, or is empty if there is no byte fallback. Other ids below ``size`` are control symbols,
    which are never emitted and decode to an empty string. Text is not normalised, and literal
    space markers are encoded as bytes, so the round trip is lossless with byte fallback.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        unknown_id: int,
        size: int,
        leading_space: bool = True,
    ):
        piece_bytes = {
            i: text.replace(SPACE_MARKER, " ").encode()
            for i, (text, _) in pieces.items()
        }
        self.trie = DoubleArrayTrie.of({text: i for i, text in piece_bytes.items()})
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.leading_space = leading_space
        self.splits_at_words = not any(
            b" " in text.lstrip(b" ") for text in piece_bytes.values()
        )
        self.scores = np.zeros(size)
        self.scores[list(pieces)] = [score for _, score in pieces.values()]
        self.scores[unknown_id] = self.scores.min() - UNKNOWN_PENALTY
        surfaces = piece_bytes | {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[unknown_id] = UNKNOWN_TEXT.encode()
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(size)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of piece ids and per-text offsets."""
        data, offsets = from_binary_array(texts)
        if self.leading_space:
            is_non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_non_empty], _SPACE)
            offsets = offsets + counts_to_offsets(is_non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(*from_binary_array(words.dictionary))
        word_indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[word_indices]
        return (
            ids[concat_ranges(id_offsets[word_indices], counts)],
            counts_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id sequences into text. Out-of-vocabulary ids are treated as unknown."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, byte_offsets = from_binary_array(
            self.surfaces.take(valid_ids.astype(np.int32, copy=False))
        )
        text_bytes = to_binary_array(data, byte_offsets[offsets])
        if self.leading_space:
            trimmed = pc.binary_replace_slice(text_bytes, 0, 1, b"")
            text_bytes = pc.if_else(
                pc.starts_with(text_bytes, " "), trimmed, text_bytes
            )
        try:
            return text_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            decoded = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            return pa.array(decoded, pa.large_string())

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.insert(data, offsets[1:], STOP_BYTE)
        offsets = offsets + np.arange(len(offsets))
        starts, ends, piece_ids = _viterbi_path(
            self._lattice(data), self.scores, len(data)
        )
        use_fallback = (piece_ids == self.unknown_id) & bool(len(self.byte_ids))
        counts = np.where(use_fallback, ends - starts, 1)
        ids = np.repeat(piece_ids, counts)
        fallback_ids = self.byte_ids[
            data[concat_ranges(starts[use_fallback], counts[use_fallback])]
        ]
        ids[np.repeat(use_fallback, counts)] = fallback_ids
        return ids, counts_to_offsets(counts)[np.searchsorted(starts, offsets)]

    def _lattice(self, data: np.ndarray) -> _Lattice:
        """Build a lattice of all matches, plus an unknown piece per out-of-vocabulary character."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_text = data[char_offsets[:-1]] != STOP_BYTE
        starts = char_offsets[:-1][is_text]
        ends = char_offsets[1:][is_text]
        unmatched_ends = np.zeros(len(data), np.int64)
        unmatched_ends[starts] = ends
        edge_groups = []
        for length, positions, piece_ids in self.trie.matches(data, starts):
            edge_groups.append((positions, positions + length, piece_ids))
            unmatched_ends[
                positions[unmatched_ends[positions] == positions + length]
            ] = 0
        positions = np.flatnonzero(unmatched_ends)
        edge_groups.append(
            (
                positions,
                unmatched_ends[positions],
                np.full(len(positions), self.unknown_id, np.int32),
            )
        )
        return _Lattice(
            *(np.concatenate(column, dtype=np.int32) for column in zip(*edge_groups))
        )


def _viterbi_path(lattice: _Lattice, scores: np.ndarray, size: int) -> _Lattice:
    """Find the highest-scoring path with Viterbi search. Ties go to the longer final piece.

    The lattice is split into independent segments at positions that no piece spans, and all
    segments are searched in lockstep.
    """
    max_ends = np.zeros(size + 1, np.int32)
    np.maximum.at(max_ends, lattice.start + 1, lattice.end)
    is_boundary = np.maximum.accumulate(max_ends) <= np.arange(size + 1)
    boundaries = np.flatnonzero(is_boundary)
    relative_positions = np.arange(size) - boundaries[segment_ids(boundaries)]
    edge_steps = relative_positions.astype(
        np.min_scalar_type(relative_positions.max(initial=0))
    )[lattice.start]
    order = np.argsort(edge_steps, kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.full(size + 1, -1)
    step_offsets = run_offsets(edge_steps[order])
    for step_start, step_end in zip(step_offsets, step_offsets[1:]):
        edges = order[step_start:step_end]
        ends = lattice.end[edges]
        path_scores = scores.take(lattice.piece[edges])
        if step_start:
            path_scores += best_scores.take(lattice.start[edges])
        improved = np.flatnonzero(path_scores > best_scores.take(ends))
        ends = ends[improved]
        best_scores[ends], backpointers[ends] = path_scores[improved], edges[improved]

    on_path = np.zeros(size + 1, bool)
    positions = boundaries[backpointers[boundaries] >= 0]
    while len(positions):
        on_path[positions] = True
        positions = lattice.start[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    path_edges = backpointers[on_path]
    return _Lattice(*(column[path_edges] for column in lattice))
