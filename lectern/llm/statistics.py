"""Text structure counts and the derived ratios used as features by the quality models."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import coverage_mask, segment_ids, run_offsets, segment_sums
from lectern.llm.batches import add_columns
from lectern.llm.texts import TextBatch, repeats, windows

REPEAT_WIDTH = 8
SHORT_WORD_BYTES = 3
# Count distinct words per block of this many words, so that long texts don't look repetitive.
DIVERSITY_WINDOW = 100

# Byte values included in each count. UTF-8 continuation bytes (0x80 to 0xBF) are never counted.
_BYTE_CLASSES = {
    "word_chars": bytes(set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0))),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Numerator and denominator of each ratio.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over each full text; all are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words in eight-word windows that occur more than once, including the first occurrence.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return add_columns(
        docs, lambda column: compute_text_counts(TextBatch(column)), [text], schema
    )


def ratio_columns() -> dict[str, Column]:
    """Build the ``RATIOS`` from the ``with_statistics`` columns; a zero denominator gives 0."""
    return {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def compute_text_counts(batch: TextBatch) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text in a batch."""
    words, lines = batch.words, batch.lines
    bin_indices = (
        np.repeat(256 * np.arange(len(batch)), np.diff(batch.offsets)) + batch.data
    )
    histogram = np.bincount(bin_indices, minlength=256 * len(batch)).reshape(-1, 256)
    counts = {
        name: histogram[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }

    ngrams = windows(batch.word_hashes, words.offsets, REPEAT_WIDTH)
    repeat_starts = ngrams.first_word[repeats(ngrams.hashes, ngrams.offsets)[0]]
    repeat_mask = coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WIDTH, len(words.start)
    )
    text_ids = segment_ids(words.offsets)
    block_offsets = run_offsets(
        text_ids,
        (np.arange(len(text_ids)) - words.offsets[text_ids]) // DIVERSITY_WINDOW,
    )
    return counts | {
        "n_words": np.diff(words.offsets),
        "n_short_words": segment_sums(
            words.end - words.start <= SHORT_WORD_BYTES, words.offsets
        ),
        "n_distinct_words": segment_sums(
            ~repeats(batch.word_hashes, block_offsets)[1], words.offsets
        ),
        "n_repeat_words": segment_sums(repeat_mask, words.offsets),
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": segment_sums(
            repeats(batch.hashes(lines), lines.offsets)[1], lines.offsets
        ),
    }
