"""The factorisation machine matches a naive pairwise sum and learns non-linear interactions."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from lectern.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_junk_text,
    make_prose,
)
from tests.support import collect_rows, read_table_rows

LABELS = "doc_id long, quality int"


def test_linear_time_scoring_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 3)))
    features = np.array([4, 1, 7, 19, 0, 7, 2])
    values = rng.normal(size=7)
    expected = []
    for row in (range(0), range(1), range(1, 5), range(0), range(5, 7)):
        scaled_factors = [model.factors[features[i]] * values[i] for i in row]
        linear_term = sum(model.weights[features[i]] * values[i] for i in row)
        expected.append(
            0.3 + linear_term + sum(a @ b for a, b in combinations(scaled_factors, 2))
        )
    rows = SparseRows(features, values, np.array([0, 0, 1, 5, 5, 7]))
    assert model.logits(rows) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(1).integers(0, 2, (800, 2))
    rows = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(1600, np.float32), np.arange(0, 1601, 2)
    )
    labels = bits[:, 0] ^ bits[:, 1]
    model = fit_factorisation_machine(rows, labels, width=4, rank=2, epochs=3)
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_text_and_metadata_interaction_generalises_to_held_out_rows(spark):
    rng = Random(3)
    texts = [
        make_junk_text(rng, 0) if n % 2 else make_prose(rng, 80) for n in range(800)
    ]
    docs = make_documents(spark, texts).withColumn(
        "genre", F.expr("if(doc_id % 4 < 2, 'code', NULL)")
    )
    true_labels = {n: int((n % 2 == 1) == (n % 4 < 2)) for n in range(800)}
    labels = spark.createDataFrame([(n, true_labels[n]) for n in range(600)], LABELS)
    scored = score_quality(docs, fit_quality_model(docs, labels, metadata=["genre"]))
    held_out = collect_rows(scored.filter("doc_id >= 600"), "doc_id", "score")
    assert np.mean([round(score) == true_labels[n] for n, score in held_out]) > 0.97


def test_handles_edge_cases_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(Random(2), 200_000)]
    docs = make_documents(spark, texts, ids=[None, *range(len(texts) - 2), 3])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("Score", "categories", "label")}
    )
    labels = spark.createDataFrame(
        [(2, 0), (3, 1), (3, 0), (4, None), (None, 1)], LABELS
    )
    model = fit_quality_model(docs.filter("length(text) < 1000"), labels)
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "categories", "label", "score"]
    scores = [score for (score,) in collect_rows(scored, "score")]
    assert all(0 <= score <= 1 for score in scores) and len(scores) == len(texts)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) : -1]
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_scores_default_to_one_half_without_training_data(spark):
    docs = make_documents(spark, ["some words", None])
    model = fit_quality_model(docs.limit(0), spark.createDataFrame([(0, 1)], LABELS))
    assert collect_rows(score_quality(docs, model), "score") == [(0.5,), (0.5,)]


def test_scores_sample_corpus_without_label_leakage(spark, medium_site, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    scores = {
        row[0]: row[1:]
        for row in collect_rows(queries.quality_scores(spark, medium_site))
    }
    assert all(
        row[0] == is_held_out(n) and row[2] == (row[1] >= 0.3)
        for n, row in scores.items()
    )
    labels = {n: quality for n, quality, _ in read_table_rows(medium_site, "labels")}
    assert np.mean([scores[n][2] == labels[n] for n in labels if is_held_out(n)]) > 0.95

    docs = pq.read_table(f"{medium_site}/documents.parquet", columns=["doc_id", "text"])
    flipped_labels = {
        "doc_id": list(labels),
        "quality": [q ^ is_held_out(n) for n, q in labels.items()],
    }
    pq.write_table(docs.sort_by("text"), tmp_path / "documents.parquet")
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    assert {
        row[0]: row[1:] for row in collect_rows(queries.quality_scores(spark, tmp_path))
    } == scores
