"""Detect exact and near-duplicate paragraphs across documents with MinHash LSH banding."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from lectern.llm.batches import Columns, map_chunks
from lectern.llm.components import connected_components
from lectern.llm.holders import find_later_occurrences
from lectern.llm.jaccard import link_similar_members, shingle_sets
from lectern.llm.minhash import LshBanding
from lectern.llm.texts import WordSpans, TextBatch, sequence_hashes, shingles
from lectern.operators.joins import materialize_lookup
from lectern.sources.scratch import materialize


class SimilarityConfig(NamedTuple):
    """Lines match if the Jaccard similarity of their ``width``-word shingles reaches ``threshold``.

    A duplicate must span at least ``min_words`` words, in one line or several consecutive lines.
    """

    min_words: int
    width: int
    threshold: float


def extract_paragraphs(batch: TextBatch) -> WordSpans:
    """Return the word span of each non-blank line, hashed by its word sequence."""
    offsets = batch.line_words
    hashes = sequence_hashes(batch.word_hashes, offsets)
    return WordSpans(
        segment_ids(batch.lines.offsets), offsets[:-1], offsets[1:], hashes
    )


def filter_long_runs(lines: WordSpans, min_words: int) -> WordSpans:
    """Keep runs of consecutive ``lines`` within a text that total at least ``min_words`` words."""
    counts = lines.end - lines.start
    skipped_words = lines.end - np.cumsum(counts)
    offsets = run_offsets(lines.text, skipped_words)
    return lines.take(
        np.repeat(segment_sums(counts, offsets) >= min_words, np.diff(offsets))
    )


class ParagraphSearch:
    """LSH search for duplicate paragraphs in ``rows (text, id)``.

    ``wanted (id, hash)`` lists one source document for each paragraph with a band collision.
    """

    def __init__(self, rows: DataFrame, likeness: SimilarityConfig, recall: float):
        kernel = partial(
            _band_kernel, likeness, LshBanding.tuned(likeness.threshold, recall)
        )
        self._likeness = likeness
        self._banded = materialize(
            map_chunks(rows, kernel, "id long, hash long, bands array<long>")
        )
        self._members = _find_band_collisions(self._banded)
        self.wanted = self._members.groupBy(F.expr("node AS hash")).agg(
            F.expr("min(id) AS id")
        )

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return ``id, hash`` for paragraphs whose cluster contains a smaller document id.

        Collisions are verified against the full shingle sets, computed from the ``texts (text,
        hashes)`` listed in ``wanted``. A cluster is a connected component of the verified links.
        """
        kernel = partial(_shingle_kernel, self._likeness)
        schema = "node long, shingles array<long>"
        shingles_df = map_chunks(texts.select("text", "hashes"), kernel, schema)
        members = self._members.selectExpr("group", "node", "1L AS copies")
        links = link_similar_members(
            members, shingles_df, self._likeness.threshold, count_links=False
        )
        clusters = materialize_lookup(
            connected_components(links).toDF("hash", "cluster")
        )
        return find_later_occurrences(
            self._banded.join(clusters, "hash", "left"), "coalesce(cluster, hash)"
        )


def _find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return ``group, node, id`` for distinct paragraphs that share an LSH bucket.

    ``id`` is the paragraph's first document. Buckets with identical members are deduplicated.
    """
    entries = paragraphs.selectExpr("explode(bands) AS group", "hash AS node", "id")
    buckets = entries.groupBy("group").agg(F.expr("min(node) <> max(node) AS collides"))
    collisions = entries.join(
        materialize_lookup(buckets.filter("collides").select("group")), "group"
    )
    members = materialize(
        collisions.groupBy("group", "node").agg(F.expr("min(id) AS id"))
    )
    fingerprints = members.groupBy("group").agg(F.expr("bit_xor(node) AS roster"))
    distinct_buckets = (
        fingerprints.groupBy("roster")
        .agg(F.expr("min(group) AS group"))
        .select("group")
    )
    return members.join(materialize_lookup(distinct_buckets), "group")


def _band_kernel(
    likeness: SimilarityConfig, banding: LshBanding, column: pa.Array, ids: pa.Array
) -> Columns:
    batch = TextBatch(column)
    paragraphs = extract_paragraphs(batch)
    band_keys = banding.keys(*_paragraph_shingles(batch, paragraphs, likeness.width))
    bands = to_list_array(
        band_keys.ravel(), banding.bands * np.arange(len(band_keys) + 1)
    )
    return {"id": ids.take(paragraphs.text), "hash": paragraphs.hashes, "bands": bands}


def _shingle_kernel(
    likeness: SimilarityConfig, column: pa.Array, wanted: pa.Array
) -> Columns:
    batch = TextBatch(column)
    paragraphs = extract_paragraphs(batch).listed(*from_list_array(wanted))
    unique_shingles = shingle_sets(
        *_paragraph_shingles(batch, paragraphs, likeness.width)
    )
    return {"node": paragraphs.hashes, "shingles": unique_shingles}


def _paragraph_shingles(
    batch: TextBatch, paragraphs: WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = paragraphs.end - paragraphs.start
    return shingles(
        batch.word_hashes[concat_ranges(paragraphs.start, counts)],
        counts_to_offsets(counts),
        width,
    )
