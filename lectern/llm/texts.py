"""Vectorised extraction of words, lines and shingles from the UTF-8 bytes of a batch of texts.

A word is a run of characters other than space and U+0009 to U+000D. Words, lines and shingles
are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    segment_sums,
)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Half-open byte ranges in a batch; the spans of text ``i`` start at index ``offsets[i]``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Wraps an Arrow string column. Nulls are treated as empty texts."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = from_binary_array(column)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> ByteSpans:
        return self._stretches(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.words)

    @cached_property
    def lines(self) -> ByteSpans:
        """Byte spans of the non-blank lines, excluding their line feeds."""
        start, end, _ = self._stretches(self.data != 0x0A)
        has_words = np.searchsorted(self.words.start, start) < np.searchsorted(
            self.words.start, end
        )
        return ByteSpans(
            start[has_words],
            end[has_words],
            np.searchsorted(start[has_words], self.offsets),
        )

    @cached_property
    def line_words(self) -> np.ndarray:
        """Offsets that split the batch's words into ``lines``."""
        return np.append(
            np.searchsorted(self.words.start, self.lines.start), len(self.words.start)
        )

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Hash each span, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        counts = (spans.end - spans.start + 7) >> 3
        offsets = counts_to_offsets(counts)
        chunk_starts = np.repeat(
            spans.start - 8 * offsets[:-1], counts
        ) + 8 * np.arange(offsets[-1])
        remaining_bytes = np.repeat(spans.end, counts) - chunk_starts
        chunks = (
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return segment_sums(
            mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), offsets
        )

    def _stretches(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        start = np.flatnonzero(mask & ~continues_run[:-1])
        end = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return ByteSpans(start, end, np.searchsorted(start, self.offsets))


class WordSpans(NamedTuple):
    """Half-open word ranges in a batch, each with its text index and signed hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def take(self, indexer: np.ndarray) -> WordSpans:
        return WordSpans(*(column[indexer] for column in self))

    def listed(self, hashes: np.ndarray, offsets: np.ndarray) -> WordSpans:
        """Return the spans whose hash appears in their own text's segment of ``hashes``."""
        span_keys = (
            self.hashes.view(np.uint64) + self.text.view(np.uint64) * GOLDEN_GAMMA
        )
        lookup_keys = (
            hashes.view(np.uint64) + segment_ids(offsets).view(np.uint64) * GOLDEN_GAMMA
        )
        return self.take(
            pc.is_in(span_keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)
        )


class WordWindows(NamedTuple):
    """Sliding word windows: their hashes, first word indices and per-segment offsets."""

    hashes: np.ndarray
    first_word: np.ndarray
    offsets: np.ndarray


def windows(word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> WordWindows:
    """Compute a rolling polynomial hash of every ``width``-word window within each segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), GOLDEN_GAMMA).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(word_hashes), _GOLDEN_GAMMA_INVERSE).cumprod()
    rolling_hashes = (
        prefix_sums[starts + width] - prefix_sums[starts]
    ) * inverse_powers[starts]
    return WordWindows(mix64(rolling_hashes), starts, counts_to_offsets(counts))


def shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's shingle hashes, including duplicates, and their offsets.

    A segment with fewer than ``width`` words, even an empty one, produces a single shingle.
    """
    counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(np.maximum(counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    ngrams = windows(padded, padded_offsets, width)
    return ngrams.hashes, ngrams.offsets


def sequence_hashes(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a signed, order-sensitive hash of each segment's words."""
    positions = np.arange(len(word_hashes)) - offsets[segment_ids(offsets)]
    return segment_sums(
        mix64(word_hashes + positions.view(np.uint64) * GOLDEN_GAMMA), offsets
    ).view(np.int64)


def repeats(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes that are duplicated within their segment.

    The first marks every occurrence; the second marks all but one occurrence of each hash.
    """
    keys = hashes + segment_ids(offsets).view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[match_indices]] = True
    return is_duplicated, is_redundant
