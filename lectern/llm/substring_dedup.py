"""Deduplicate long substrings across documents, keeping them only in the first document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.concurrency import concurrently
from lectern.llm.arrays import (
    coverage_mask,
    from_list_array,
    segment_ids,
    run_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from lectern.llm.batches import Columns, add_columns, quoted, unique_column_name
from lectern.llm.holders import collect_hashes_by_document
from lectern.llm.paragraphs import (
    SimilarityConfig,
    ParagraphSearch,
    extract_paragraphs,
    filter_long_runs,
)
from lectern.llm.passages import Passages, PassageSearch
from lectern.llm.texts import ByteSpans, TextBatch
from lectern.operators.joins import union_all
from lectern.sources.scratch import materialize

_REPORT_SCHEMA = (
    "n_removed_words long, n_removed_paragraphs long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 50,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    inside_paragraphs: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all ``docs``, removing text that also appears in a document with a smaller integer key.

    A paragraph is a line of any length. Two paragraphs are linked if their ``width``-word shingles
    have a Jaccard similarity of at least ``threshold``; the LSH bands are tuned to find a pair
    exactly at the threshold with probability ``recall``. A paragraph is a duplicate if its
    connected component includes an earlier document. Duplicates are removed when one, or several
    consecutive ones, total at least ``min_words`` words. With ``inside_paragraphs``, any other run
    of ``min_words`` words that appears verbatim in an earlier document is also removed. Shorter
    duplicates are kept.

    Adds ``n_removed_words``, ``n_removed_paragraphs`` and ``removed_spans``, the half-open code
    point ranges that were removed. Texts with nothing to remove, including null and empty ones,
    are returned unchanged. Duplicates within a document are kept, rows that share a key count as
    one document, and rows with a null key are excluded from matching.
    """
    doc_id = F.col(key).cast("long")
    rows = docs.select(F.col(text).alias("text"), doc_id.alias("id")).dropna()
    duplicates = _find_duplicate_hashes(
        rows, SimilarityConfig(min_words, width, threshold), recall, inside_paragraphs
    )

    id_col, hashes_col, output_col = (
        unique_column_name(docs, name) for name in ("holder", "hashes", "rest")
    )
    joined = docs.join(
        duplicates.toDF(id_col, hashes_col), doc_id == F.col(id_col), "left"
    )
    has_duplicates = F.col(hashes_col).isNotNull()
    kernel = partial(_remove_duplicates_kernel, min_words, output_col)
    deduplicated = add_columns(
        joined,
        kernel,
        [F.when(has_duplicates, F.col(text)), hashes_col],
        f"{output_col} string, {_REPORT_SCHEMA}",
    )
    output_text = F.when(F.col("n_removed_words") > 0, quoted(output_col)).otherwise(
        F.col(text)
    )
    return deduplicated.withColumn(text, output_text).drop(
        id_col, hashes_col, output_col
    )


def _find_duplicate_hashes(
    rows: DataFrame, config: SimilarityConfig, recall: float, inside: bool
) -> DataFrame:
    """Return ``id, hashes`` of the duplicates. The searches share one second pass over the texts."""
    init_tasks = {"paragraphs": partial(ParagraphSearch, rows, config, recall)}
    if inside:
        init_tasks["passages"] = partial(PassageSearch, rows, config.min_words)
    searches = concurrently(rows.sparkSession, init_tasks)
    candidates = collect_hashes_by_document(
        union_all(search.wanted for search in searches.values())
    )
    texts = materialize(rows.join(candidates, "id"))
    match_tasks = {
        name: partial(search.repeats, texts) for name, search in searches.items()
    }
    return collect_hashes_by_document(
        union_all(concurrently(rows.sparkSession, match_tasks).values())
    )


def _remove_duplicates_kernel(
    min_words: int, rest: str, column: pa.Array, doomed: pa.Array
) -> Columns:
    batch = TextBatch(column)
    hash_lists = from_list_array(doomed)
    passages = Passages(batch, min_words)
    paragraphs = filter_long_runs(
        extract_paragraphs(batch).listed(*hash_lists), min_words
    )
    matches = (
        paragraphs,
        passages.stretches.listed(*hash_lists),
        passages.windows.listed(*hash_lists),
    )
    _, starts, ends, _ = map(np.concatenate, zip(*matches))
    is_removed = coverage_mask(starts, ends, len(batch.words.start))

    spans = _removed_byte_spans(batch, is_removed)
    keep_indices = np.flatnonzero(
        ~coverage_mask(spans.start, spans.end, len(batch.data))
    )
    output_texts = to_binary_array(
        batch.data[keep_indices], np.searchsorted(keep_indices, batch.offsets)
    )
    return {
        rest: output_texts.view(pa.large_string()),
        "n_removed_words": segment_sums(is_removed, batch.words.offsets),
        "n_removed_paragraphs": np.bincount(paragraphs.text, minlength=len(batch)),
        "removed_spans": _to_code_point_spans(batch, spans),
    }


def _removed_byte_spans(batch: TextBatch, is_removed: np.ndarray) -> ByteSpans:
    """Return the byte span of each run of removed words, including whitespace on one side.

    A run that starts a line includes its trailing whitespace; any other run includes its leading
    whitespace. This prevents separate lines from being merged.
    """
    words = batch.words
    text_ids = segment_ids(batch.words.offsets)
    offsets = run_offsets(text_ids, is_removed)
    run_start = offsets[:-1][is_removed[offsets[:-1]]]
    run_end = offsets[1:][is_removed[offsets[:-1]]]
    starts_text = np.isin(run_start, words.offsets)
    ends_text = np.isin(run_end, words.offsets)
    trim_trailing = np.isin(run_start, batch.line_words) & ~ends_text
    start = np.where(
        trim_trailing | starts_text, words.start[run_start], words.end[run_start - 1]
    )
    end = np.where(
        trim_trailing, words.start.take(run_end, mode="clip"), words.end[run_end - 1]
    )
    return ByteSpans(start, end, np.searchsorted(run_start, words.offsets))


def _to_code_point_spans(batch: TextBatch, spans: ByteSpans) -> pa.ListArray:
    continuations = np.flatnonzero((batch.data & 0xC0) == 0x80)
    start, end, text_start = (
        byte_pos - np.searchsorted(continuations, byte_pos)
        for byte_pos in (
            spans.start,
            spans.end,
            batch.offsets[segment_ids(spans.offsets)],
        )
    )
    pairs = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return to_list_array(pairs, spans.offsets)
