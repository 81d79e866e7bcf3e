"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lectern.llm import tokenization
from lectern.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, replace_words, make_junk_text, make_prose
from tests.support import collect_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int"


def write_corpus(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_pipeline_end_to_end(spark, tmp_path):
    rng = Random(1)
    clean_texts = [make_prose(rng, rng.randint(80, 200)) for _ in range(200)]
    shared_passage = make_prose(rng, 60)
    texts = [
        f"{text}\n{shared_passage}" if n % 20 == 0 else text
        for n, text in enumerate(clean_texts)
    ]
    texts += [make_junk_text(rng, n) for n in range(60)] + [
        texts[1],
        replace_words(rng, texts[2], 1),
        "short",
    ]
    rows = [
        (n, text, "xx", "hot" if n % 10 else "rare", len(text))
        for n, text in enumerate(texts)
    ]
    write_corpus(spark, tmp_path, rows, [(n, int(n < 200)) for n in range(245)])

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = tokenization.decode(tokens, tokenization.load_model()).collect()
    assert Counter(row.source for row in decoded) == {"hot": 152, "rare": 20}
    assert len({row.doc_id for row in decoded}) == len(decoded)
    for row in decoded:
        assert row.text == (clean_texts[row.doc_id] if row.doc_id else texts[0])
        assert row.n_chars == len(row.text) and row.round_trip

    decoded.sort(key=lambda row: row.mixture_position)
    assert [row.mixture_position for row in decoded] == list(range(len(decoded)))
    cumulative_rare = accumulate(row.source == "rare" for row in decoded)
    assert all(
        abs(count - total * 3 / 22) < 8
        for total, count in enumerate(cumulative_rare, 1)
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    write_corpus(spark, tmp_path, [(n, "text", "xx", "a", 4) for n in range(8)], [])

    def run_with_filters(**conditions):
        stages = [
            (name, lambda spark, docs, folder, sql=sql: docs.filter(sql))
            for name, sql in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "output")])

    with pytest.raises(Exception, match="stopped midway"):
        run_with_filters(
            first="doc_id < 6", second="doc_id < 5 OR raise_error('stopped midway')"
        )
    run_with_filters(first="boolean(raise_error('run twice'))", second="doc_id < 5")
    assert capsys.readouterr().out.splitlines() == [
        "documents 8",
        "first 6",
        "second 5",
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, name, stage
):
    clean_text = make_prose(Random(2), 60_000)
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, clean_text, "xx", "a", 1),
        (20, clean_text, "xx", "a", 1),
        (None, clean_text, "xx", "a", 1),
    ]
    extra_columns = (
        "id",
        "others",
        "kept",
        "class_id",
        "n_removed_words",
        "position",
        "a.b",
    )
    docs = write_corpus(spark, tmp_path, rows, [(None, None)])
    docs = docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))
    result = materialize(stage(spark, docs, str(tmp_path)))
    assert result.dtypes == docs.dtypes or name == "tokenization"
    assert set(collect_rows(result, *(f"`{column}`" for column in extra_columns))) == {
        ("mine",) * len(extra_columns)
    }
    id_counts = Counter(
        collect_rows(result.filter("doc_id = 20 OR doc_id IS NULL"), "doc_id")
    )
    assert id_counts == (
        {(20,): 1} if name == "near_duplicates" else {(20,): 2, (None,): 1}
    )
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
