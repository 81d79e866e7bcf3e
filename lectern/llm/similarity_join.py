"""Find near-duplicate documents with a Jaccard similarity join on word n-grams."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import (
    Columns,
    add_columns,
    map_chunks,
    quoted,
    unique_column_name,
)
from lectern.llm.chosen_path import candidate_edges, embed
from lectern.llm.components import connected_components
from lectern.llm.jaccard import link_similar_members, shingle_sets
from lectern.llm.texts import TextBatch, sequence_hashes, shingles
from lectern.operators.joins import join_aggregate, materialize_lookup, union_all
from lectern.sources.scratch import materialize, materialize_with_metrics


def find_similar_documents(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    count_links: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: its key, ``class_id`` and, with ``count_links``, ``n_links``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. A class is a connected component of the links, identified by its
    smallest key. Every link is verified against the full sets. ``recall`` is the target probability
    of finding a pair exactly at the threshold in the largest bucket; it is higher for other pairs.

    Exact duplicates are searched once and never expanded into pairs. A text with fewer than
    ``width`` words is a single shingle, and null or blank texts have no links. Each row counts as a
    document, so duplicate rows are linked to each other. A null key never identifies a class.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    result = _assign_duplicate_classes(
        rows, threshold, width, recall, count_links
    ).select(
        F.col("id").alias(key),
        F.expr("coalesce(class_id, id) AS class_id"),
        F.expr("coalesce(n_links, 0) AS n_links"),
    )
    return result if count_links else result.drop("n_links")


def keep_one_per_class(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each ``find_similar_documents`` class, keeping the full row with the smallest key.

    Null keys sort last and hashes break ties, so only one of several duplicate rows is kept. Rows
    that share only a key are evaluated independently. All null and blank texts are kept.
    """
    id_and_digest = F.col(key).alias("id"), F.xxhash64(text).alias("digest")
    rows = docs.select(*id_and_digest, F.col(text).alias("text"))
    linked = _assign_duplicate_classes(rows, threshold, width, recall, False).filter(
        "component IS NOT NULL"
    )
    members = materialize(
        linked.groupBy("component", F.expr("(id, digest) AS mark")).count()
    )
    first_member = F.expr("min(struct(isnull(mark.id), mark, count)) AS first")
    canonical = (
        members.groupBy("component")
        .agg(first_member)
        .select("first.mark", "first.count")
    )
    canonical, metrics = materialize_with_metrics(
        canonical, repeated="count_if(count > 1)"
    )

    join_key = F.struct(*id_and_digest)
    keys_to_drop = members.join(canonical.filter("count = 1"), "mark", "left_anti")
    retained = _filter_by_membership(docs, join_key, keys_to_drop, "left_anti")
    if not metrics["repeated"]:
        return retained
    row = F.struct(*map(quoted, docs.columns))
    duplicates = _filter_by_membership(
        docs, join_key, canonical.filter("count > 1"), "left_semi"
    )
    deduplicated = duplicates.groupBy(join_key).agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    )
    return retained.union(deduplicated.select("row.*"))


def _filter_by_membership(
    docs: DataFrame, join_key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join ``docs`` to ``keys``, matching ``join_key`` to its ``mark`` column."""
    key_col = unique_column_name(docs, "mark")
    lookup = materialize_lookup(
        keys.select("mark"), "16 + octet_length(string(mark.id))"
    )
    return docs.join(lookup.toDF(key_col), join_key == F.col(key_col), how)


def _assign_duplicate_classes(
    rows: DataFrame, threshold: float, width: int, recall: float, count_links: bool
) -> DataFrame:
    """Replace ``text`` with ``component, class_id, n_links``, which are null for unmatched rows."""
    embedded = add_columns(
        rows, partial(_embed_kernel, width), ["text"], "node long, tokens binary"
    )
    embedded = materialize(embedded.drop("text"))
    by_text = embedded.filter("node IS NOT NULL").groupBy("node", "tokens")
    distinct_texts = materialize(
        by_text.agg(F.expr("min(id) AS holder"), F.expr("count(*) AS copies"))
    )

    edges = candidate_edges(distinct_texts.select("node", "tokens"), threshold, recall)
    groups = connected_components(edges).toDF("node", "group")
    candidates = materialize(groups.join(distinct_texts.drop("tokens"), "node"))
    members = candidates.drop("holder")
    shingles_df = _candidate_shingle_sets(candidates, rows, width)
    links = materialize(
        link_similar_members(members, shingles_df, threshold, count_links)
    )

    classes = materialize_lookup(
        _build_duplicate_classes(distinct_texts.drop("tokens"), links),
        "octet_length(string(class_id))",
    )
    non_blank = embedded.filter("node IS NOT NULL").join(classes, "node", "left")
    return union_all([non_blank, embedded.filter("node IS NULL")])


def _candidate_shingle_sets(
    candidates: DataFrame, rows: DataFrame, width: int
) -> DataFrame:
    """Compute ``node, shingles`` for each candidate from one representative document."""
    doc_ids = materialize_lookup(
        candidates.select("holder"), "octet_length(string(holder))"
    )
    texts = rows.join(doc_ids, F.expr("id <=> holder"), "left_semi").select("text")
    return map_chunks(
        texts, partial(_shingle_kernel, width), "node long, shingles array<long>"
    )


def _build_duplicate_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node, component, class_id, n_links`` for texts with an exact or near duplicate."""
    link_counts = links.groupBy("node").agg(F.expr("sum(links) AS links"))
    linked = materialize(
        connected_components(links).join(link_counts, "node").join(texts, "node")
    )
    class_ids = linked.groupBy("component").agg(F.expr("min(holder) AS class_id"))
    near_duplicates = join_aggregate(linked, class_ids, "component")
    exact_only = texts.filter("copies > 1").join(linked, "node", "left_anti")
    return near_duplicates.selectExpr(
        "node", "component", "class_id", "copies - 1 + links AS n_links"
    ).union(exact_only.selectExpr("node", "node AS component", "holder", "copies - 1"))


def _embed_kernel(width: int, column: pa.Array) -> Columns:
    batch = TextBatch(column)
    words = batch.word_hashes, batch.words.offsets
    node = pa.array(sequence_hashes(*words), mask=np.diff(batch.words.offsets) == 0)
    return {"node": node, "tokens": embed(*shingles(*words, width))}


def _shingle_kernel(width: int, column: pa.Array) -> Columns:
    batch = TextBatch(column)
    words = batch.word_hashes, batch.words.offsets
    return {
        "node": sequence_hashes(*words),
        "shingles": shingle_sets(*shingles(*words, width)),
    }
