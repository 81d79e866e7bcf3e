"""Detect exact duplicate passages that start or end mid-paragraph, or span short paragraphs.

Each word window is keyed by an anchor: its MinHash, the smallest hash of the shorter n-grams in it.
Adjacent windows usually share an anchor, so a run of them is shuffled as a single row (the
super-k-mers of Li et al., "Memory efficient minimum substring partitioning", 2013). Equal windows
have equal anchors, so runs only need expanding into individual windows where different runs share
an anchor, which happens at the two ends of a duplicate passage. The result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    from_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from lectern.llm.batches import Columns, map_chunks
from lectern.llm.holders import find_later_occurrences, with_first_doc_id
from lectern.llm.texts import WordSpans, TextBatch, windows
from lectern.operators.joins import materialize_lookup
from lectern.sources.scratch import materialize


class Passages:
    """A batch's ``windows``, their same-anchor runs (``stretches``) and the runs' ``anchors``."""

    def __init__(self, batch: TextBatch, width: int):
        word_hashes = batch.word_hashes
        hashes, starts, offsets = windows(word_hashes, batch.words.offsets, width)
        text_ids = segment_ids(offsets)
        self.windows = WordSpans(
            text_ids, starts, starts + width, hashes.view(np.int64)
        )

        ngram_width = max(2 * width // 5, 1)
        ngram_hashes = windows(
            word_hashes, np.array([0, len(word_hashes)]), ngram_width
        ).hashes
        anchors = _sliding_minimum(ngram_hashes, width - ngram_width + 1)[starts]
        self._bounds = run_offsets(text_ids, anchors)
        first = self._bounds[:-1]
        last = self._bounds[1:] - 1
        self.anchors = anchors[first].view(np.int64)
        run_hashes = segment_sums(hashes, self._bounds).view(np.int64)
        self.stretches = WordSpans(
            text_ids[first], starts[first], starts[last] + width, run_hashes
        )

    def windows_of(self, runs: WordSpans) -> WordSpans:
        """Expand ``runs``, a subset of ``stretches``, into individual windows."""
        indices = np.searchsorted(self.stretches.start, runs.start)
        return self.windows.take(
            concat_ranges(self._bounds[indices], np.diff(self._bounds)[indices])
        )


class PassageSearch:
    """Indexes the ``width``-word windows of ``rows (text, id)`` by anchor.

    ``wanted (id, hash)`` lists the first document of each run that shares its anchor with a
    different run.
    """

    def __init__(self, rows: DataFrame, width: int):
        runs = map_chunks(
            rows, partial(_anchor_kernel, width), "id long, anchor long, hash long"
        )
        shared = materialize(
            with_first_doc_id(materialize(runs), "anchor").drop("first_id")
        )
        anchors = shared.groupBy("anchor").agg(
            F.expr("min(hash) <> max(hash) AS varies")
        )
        collisions = shared.join(
            materialize_lookup(anchors.filter("varies").select("anchor")), "anchor"
        )
        self._width = width
        self._shared = shared.drop("anchor")
        self.wanted = collisions.groupBy("hash").agg(F.expr("min(id) AS id"))

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return ``id, hash`` for runs and windows that together cover every window also found
        under a smaller id. ``texts (text, id, hashes)`` are the documents listed in ``wanted``.
        """
        kernel = partial(_expand_windows_kernel, self._width)
        windows_df = map_chunks(
            texts.select("text", "id", "hashes"), kernel, "id long, hash long"
        )
        return find_later_occurrences(self._shared.unionByName(materialize(windows_df)))


def _anchor_kernel(width: int, column: pa.Array, ids: pa.Array) -> Columns:
    passages = Passages(TextBatch(column), width)
    runs = passages.stretches
    return {"id": ids.take(runs.text), "anchor": passages.anchors, "hash": runs.hashes}


def _expand_windows_kernel(
    width: int, column: pa.Array, ids: pa.Array, wanted: pa.Array
) -> Columns:
    passages = Passages(TextBatch(column), width)
    window_spans = passages.windows_of(
        passages.stretches.listed(*from_list_array(wanted))
    )
    return {"id": ids.take(window_spans.text), "hash": window_spans.hashes}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
