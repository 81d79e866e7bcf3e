"""Clusters and link counts from the Chosen Path similarity join match an all-pairs comparison."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lectern.llm import chosen_path, jaccard, queries
from lectern.llm.components import connected_components
from lectern.llm.similarity_join import keep_one_per_class, find_similar_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_prose,
    similar_pairs,
    component_labels,
)
from tests.support import assert_same_rows, collect_row_metrics, read_table_rows
from tests.test_lost_executors import losing_shuffle_output


def brute_force_clusters(texts, threshold=0.8):
    pairs = similar_pairs(texts, threshold)
    link_counts = Counter(node for pair in pairs for node in pair)
    return [
        (n, cluster_id, link_counts[n])
        for n, cluster_id in enumerate(component_labels(len(texts), pairs))
    ]


def _make_near_duplicate_corpus():
    """Build pairs above and below the threshold, a chain of edits, and a large near-duplicate group."""
    rng = Random(4)
    texts = []
    for n in range(40):
        original = make_prose(rng, 94)
        texts += [original, replace_words(rng, original, 1 + n % 3)]
    texts.append(make_prose(rng, 120))
    for _ in range(25):
        texts.append(replace_words(rng, texts[-1], 1))
    frequent_text = make_prose(rng, 150)
    texts += [frequent_text] * 20 + [
        replace_words(rng, frequent_text, 1 + n % 4) for n in range(90)
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = _make_near_duplicate_corpus()
    assert_same_rows(
        find_similar_documents(make_documents(spark, texts)),
        brute_force_clusters(texts),
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_groups_exceeding_single_task_limit(spark, configure, count_links):
    configure(
        {"spark.lectern.singleTaskRows": "16", "spark.lectern.broadcastBytes": "-1"}
    )
    texts = _make_near_duplicate_corpus()
    result = find_similar_documents(
        make_documents(spark, texts), count_links=count_links
    )
    assert_same_rows(
        result, [row[: 2 + count_links] for row in brute_force_clusters(texts)]
    )


def test_lost_shuffle_output_does_not_change_results(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "6"})
    texts = _make_near_duplicate_corpus()
    with losing_shuffle_output(spark):
        result = find_similar_documents(make_documents(spark, texts)).collect()
    assert_same_rows(result, brute_force_clusters(texts))


def test_finds_pairs_among_templated_pages_with_deep_splits(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "LEAF_SETS", 8)
    monkeypatch.setattr(chosen_path, "MAX_DEPTH", 3)
    rng = Random(5)
    template = make_prose(rng, 80)
    texts = [f"{template} {make_prose(rng, 50)}" for _ in range(150)]
    texts += [replace_words(rng, text, 2) for text in texts[:50]]
    assert_same_rows(
        find_similar_documents(make_documents(spark, texts)),
        brute_force_clusters(texts),
    )


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 50)
    shingle_sets = spark.range(3000).selectExpr(
        "id AS node", "2L AS copies", "sequence(-30L, -1L) || array(id) AS shingles"
    )
    links = jaccard.link_similar_members(
        shingle_sets.selectExpr("0L AS group", "node"),
        shingle_sets,
        0.8,
        count_links=True,
    )
    assert_same_rows(links, [(node, 0, 2 * 2999) for node in range(3000)])


@pytest.mark.parametrize("count_links", [True, False])
def test_template_variants_match_brute_force(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    rng = Random(8)
    field_positions = [
        (10,),
        (10, 11),
        (10, 30),
        (10, 31),
        (0, 30),
        (30, 50),
        (10, 30, 50),
        (10, 30, 70),
    ]
    texts = []
    for template in (make_prose(rng, length).split() for length in (90, 110)):
        for n in range(60):
            replacements = {
                pos: f"entry{len(texts)}"
                for pos in field_positions[n % len(field_positions)]
            }
            texts.append(
                " ".join(
                    replacements.get(pos, word) for pos, word in enumerate(template)
                )
            )
    texts += texts[::7]
    result = find_similar_documents(
        make_documents(spark, texts), count_links=count_links
    )
    assert_same_rows(
        result, [row[: 2 + count_links] for row in brute_force_clusters(texts)]
    )


def test_equivalent_template_variants_are_compared_once(spark, monkeypatch):
    tile_inputs = []
    assign_tiles = jaccard._deal_to_tiles
    monkeypatch.setattr(
        jaccard,
        "_deal_to_tiles",
        lambda rows: tile_inputs.append(rows) or assign_tiles(rows),
    )
    unique_shingles_sql = "if(id = 0, array(), sequence(5 * id, 5 * id + 4))"
    shingle_sets = spark.range(5000).selectExpr(
        "id AS node",
        "1L AS copies",
        f"sequence(-36L, -1L) || {unique_shingles_sql} AS shingles",
    )
    links = jaccard.link_similar_members(
        shingle_sets.selectExpr("0L AS group", "node"),
        shingle_sets,
        0.8,
        count_links=True,
    )
    totals = links.groupBy("node").agg(F.sum("links"))
    assert_same_rows(totals, [(0, 4999), *((node, 1) for node in range(1, 5000))])
    assert [df.count() for df in tile_inputs] == [2]


def test_large_group_does_not_rejoin_shingles_of_other_groups(spark, moved):
    members = spark.range(6300).selectExpr(
        "id AS node", "if(id < 300, 0, id DIV 2) AS group", "1L AS copies"
    )
    shingle_sets = members.selectExpr(
        "node", "sequence(-30L, -1L) || array(node) AS shingles"
    )
    links = jaccard.link_similar_members(members, shingle_sets, 0.8, count_links=True)
    assert (moved + collect_row_metrics(links))["joined"] < 4 * 6300
    assert_same_rows(links.groupBy("links").count(), [(299, 300), (1, 6000)])


def test_higher_recall_requires_more_repetitions():
    repetitions = [
        chosen_path.required_repetitions(0.8, recall)
        for recall in (0.5, 0.9, 0.99, 0.999)
    ]
    assert (
        repetitions == sorted(set(repetitions))
        and chosen_path.required_repetitions(1.0, 0.999) == 1
    )


def test_connected_components_of_path_and_star_graphs(spark, configure):
    configure({"spark.lectern.singleTaskRows": "60"})
    edges = [(n, n + 1) for n in range(200) if n != 120] + [
        (300, n) for n in range(300, 400)
    ]
    components = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    component_stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        component_stats.drop("component"),
        [(0, 120, 121), (121, 200, 80), (300, 399, 100)],
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rng = Random(6)
    long_text = make_prose(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one\n",
        long_text,
        replace_words(rng, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    docs = make_documents(spark, texts).withColumns(
        {c: F.lit(1) for c in ("node", "id", "class_id")}
    )
    duplicate_key_docs = make_documents(
        spark, ["twice", "twice", "twice", "alone"], ids=[100, 100, None, None]
    )
    docs = docs.unionByName(duplicate_key_docs, allowMissingColumns=True)
    clusters = find_similar_documents(docs)
    expected = brute_force_clusters(texts) + [
        (100, 100, 2),
        (100, 100, 2),
        (None, 100, 2),
        (None, None, 0),
    ]
    assert_same_rows(clusters, expected)
    deduplicated = keep_one_per_class(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), {(cluster_id,) for _, cluster_id, _ in expected}
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_keys(spark):
    rng = Random(7)
    first, second, third, fourth = (make_prose(rng, 200) for _ in range(4))
    rows = [(1, first, "first")] * 3 + [(2, first, "first"), (None, first, "first")]
    rows += [(2, second, "second"), (3, None, "none"), (3, None, "none")]
    rows += [(4, third, "third"), (4, replace_words(rng, third, 1), "third")]
    rows += [(None, fourth, "fourth"), (None, replace_words(rng, fourth, 1), "fourth")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    docs = docs.withColumns(
        dict.fromkeys(("row", "digest", "a.b"), F.expr("map(1, 2)"))
    )
    deduplicated = keep_one_per_class(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_with_text = [(1, "first"), (2, "second"), (4, "third"), (None, "fourth")]
    assert_same_rows(
        deduplicated.select("doc_id", "mark"),
        [*expected_with_text, (3, "none"), (3, "none")],
    )


def test_handles_empty_input(spark):
    assert find_similar_documents(make_documents(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, small_site):
    texts = [row[1] for row in sorted(read_table_rows(small_site, "documents"))]
    assert_same_rows(
        queries.near_duplicate_classes(spark, small_site), brute_force_clusters(texts)
    )
