"""Helpers for ``id, hash`` DataFrames that map documents to the text fragments they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import materialize_lookup


def with_first_doc_id(fragments: DataFrame, key_expr: str) -> DataFrame:
    """Return the fragments whose key, the SQL expression ``key_expr``, is in multiple documents.

    Adds ``first_id``, the smallest document id for the key. ``fragments`` is read twice, so it
    should be materialized first.
    """
    fragments = fragments.withColumn("kind", F.expr(key_expr))
    id_ranges = fragments.groupBy("kind").agg(
        F.expr("min(id) AS first_id"), F.expr("max(id) AS last_id")
    )
    duplicate_keys = id_ranges.filter("first_id < last_id").drop("last_id")
    return fragments.join(materialize_lookup(duplicate_keys), "kind").drop("kind")


def find_later_occurrences(fragments: DataFrame, key_expr: str = "hash") -> DataFrame:
    """Return ``id, hash`` for fragments whose key also occurs in a document with a smaller id."""
    return (
        with_first_doc_id(fragments, key_expr)
        .filter("id > first_id")
        .select("id", "hash")
    )


def collect_hashes_by_document(fragments: DataFrame) -> DataFrame:
    """Return an ``id, hashes`` lookup to join to the texts. Document length bounds each list."""
    doc_hashes = fragments.groupBy("id").agg(F.expr("collect_set(hash) AS hashes"))
    return materialize_lookup(doc_hashes, "8 * size(hashes)")
