"""Score document quality with a factorisation machine over word, structure and metadata features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from lectern.llm.batches import Columns, add_columns
from lectern.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from lectern.llm.sampling import sample_labelled_rows
from lectern.llm.statistics import RATIOS, compute_text_counts
from lectern.llm.texts import TextBatch

# Feature layout: hashed words, then log2 bins per statistic, then hash buckets per metadata field.
WORD_BITS = 17
LOWEST_OCTAVE, OCTAVES = -9, 26
METADATA_BUCKETS = 1024
_STATISTICS_OFFSET = 1 << WORD_BITS
_METADATA_OFFSET = _STATISTICS_OFFSET + (len(RATIOS) + 1) * (OCTAVES + 1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine (5 MB at rank 8) and its training metadata expressions."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rank: int = 8,
    epochs: int = 3,
    max_training_rows: int = 10_000,
) -> QualityModel:
    """Train a binary classifier on documents whose ``label`` is 0 or 1.

    ``metadata`` lists SQL expressions over ``docs`` to use as categorical features; null is its
    own category. Executors extract features from at most ``max_training_rows`` labelled documents,
    and only those features are collected to the driver. Null keys and labels are ignored. With no
    training examples, every score is 0.5.
    """
    input_cols = [
        F.col(key).alias("id"),
        F.col(text).alias("text"),
        _metadata_feature_indices(metadata),
    ]
    sample = sample_labelled_rows(
        docs.select(*input_cols), labels.select(key, label), max_training_rows
    )
    schema = "features array<int>, values array<float>"
    features_df = add_columns(sample, _features_kernel, ["text", "categories"], schema)
    table = features_df.select("id", "label", "features", "values").toArrow()
    table = table.sort_by([("id", "ascending"), ("label", "ascending")])
    features, offsets = from_list_array(table["features"].combine_chunks())
    matrix = SparseRows(
        features, from_list_array(table["values"].combine_chunks())[0], offsets
    )
    n_features = _METADATA_OFFSET + METADATA_BUCKETS * len(metadata)
    machine = fit_factorisation_machine(
        matrix, table["label"].to_numpy(), n_features, rank, epochs
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the estimated probability of label 1, without a shuffle.

    Each row is scored independently, in time linear in its full text length. Null text is treated
    as empty, identical rows get the same score, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.machine)

    def score_batch(texts: pa.Array, categories: pa.Array) -> Columns:
        return {
            "score": broadcast_model.value.probabilities(
                _extract_features(texts, categories)
            )
        }

    return add_columns(
        docs,
        score_batch,
        [text, _metadata_feature_indices(model.metadata)],
        "score double",
    )


def _metadata_feature_indices(metadata: Sequence[str]) -> Column:
    """Return an array column with the hashed feature index of each metadata expression."""
    indices = [
        F.expr(f"{_METADATA_OFFSET + METADATA_BUCKETS * field_index}")
        + F.expr(f"pmod(xxhash64(CAST(({sql}) AS string)), {METADATA_BUCKETS})")
        for field_index, sql in enumerate(metadata)
    ]
    return F.array(*indices).cast("array<int>").alias("categories")


def _features_kernel(texts: pa.Array, categories: pa.Array) -> Columns:
    features, values, offsets = _extract_features(texts, categories)
    return {
        "features": to_list_array(features, offsets),
        "values": to_list_array(values, offsets),
    }


def _extract_features(column: pa.Array, categories: pa.Array) -> SparseRows:
    """Build one sparse row per text: structure and metadata features, then word features."""
    texts = TextBatch(column)
    word_features = _word_features(texts)
    indices, weights = _structure_features(texts)
    metadata_indices = from_list_array(categories)[0].reshape(len(texts), -1)
    indices = np.hstack([indices, metadata_indices])
    weights = np.hstack([weights, np.ones(metadata_indices.shape)])

    n_fixed = indices.shape[1]
    word_counts = np.diff(word_features.offsets)
    offsets = counts_to_offsets(word_counts + n_fixed)
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    fixed_pos = offsets[:-1, None] + np.arange(n_fixed)
    word_pos = concat_ranges(offsets[:-1] + n_fixed, word_counts)
    features[fixed_pos], values[fixed_pos] = indices, weights
    features[word_pos], values[word_pos] = word_features.features, word_features.values
    return SparseRows(features, values, offsets)


def _word_features(texts: TextBatch) -> SparseRows:
    """Return the square root of each word bucket's relative frequency, giving unit L2 norm rows."""
    buckets = (texts.word_hashes >> np.uint64(64 - WORD_BITS)).view(np.int64)
    packed_keys = np.sort(segment_ids(texts.words.offsets) << WORD_BITS | buckets)
    group_offsets = run_offsets(packed_keys)
    row, bucket = np.divmod(packed_keys[group_offsets[:-1]], 1 << WORD_BITS)
    frequencies = np.diff(group_offsets) / np.diff(texts.words.offsets)[row]
    return SparseRows(
        bucket, np.sqrt(frequencies), np.searchsorted(row, np.arange(len(texts) + 1))
    )


def _structure_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Encode each statistic by interpolating between its two adjacent log2 bins.

    This lets the model learn a non-linear response to each statistic without fitting a scaler.
    """
    counts = compute_text_counts(texts)
    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom in RATIOS.values()
    ]
    statistics = np.column_stack([counts["n_words"], *ratios]) / 2.0**LOWEST_OCTAVE
    log_values = np.log2(np.clip(statistics, 1, 2.0 ** (OCTAVES - 1)))
    fraction, bins = np.modf(log_values)
    lower = (
        _STATISTICS_OFFSET
        + (OCTAVES + 1) * np.arange(log_values.shape[1])
        + bins.astype(np.int64)
    )
    return np.hstack([lower, lower + 1]), np.hstack([1 - fraction, fraction])
