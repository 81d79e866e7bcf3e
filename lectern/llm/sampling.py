"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes of the first column.

    The sample is independent of input partitioning. A pre-filter passes only about twice ``limit``
    rows, which bounds the input to the final top-k task regardless of the number of scan tasks.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    scaled_hash = F.shiftrightunsigned(F.xxhash64(df.columns[0]), 1) / 2.0**63
    candidates = df.withColumn("lot", scaled_hash).filter(F.col("lot") <= fraction)
    return candidates.orderBy("lot", *df.columns).limit(limit).drop("lot")


def sample_labelled_rows(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``df (id, ...)``, each joined to its ``label``.

    ``labels`` has two columns: an id and a label of 0 or 1. Other labels and null ids are ignored,
    and the result is deduplicated on id and label. Only sampled rows are shuffled.
    """
    valid_labels = labels.toDF("id", "label").filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    return df.join(F.broadcast(hash_sample(valid_labels, limit)), "id").dropDuplicates(
        ["id", "label"]
    )
