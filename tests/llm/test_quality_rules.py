"""Text statistics match a Python reference, and learned rules generalise to unseen documents."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from lectern.llm.quality_rules import apply_rules, learn_rules
from lectern.llm.statistics import compute_text_counts
from lectern.llm.texts import TextBatch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_junk_text,
    make_prose,
    windows,
    words,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

BASE_METRICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(counts):
    return counts[0] < 20 or 100 * counts[4] > 30 * counts[0]


_TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "b ", "é", "#", "\n", "\r", "\t", "\x00", "eight by ", "a b a b "]
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.lists(_TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(
        TextBatch(pa.array(["before", *texts], pa.string())[1:])
    )
    assert list(zip(*(counts[name] for name in BASE_METRICS))) == list(
        map(plain_counts, texts)
    )


def test_distinct_word_ratio_is_stable_across_text_lengths():
    texts = [make_prose(Random(0), count) for count in (250, 50_000)]
    segments = [words(texts[0])[start : start + 100] for start in (0, 100, 200)]
    counts = compute_text_counts(TextBatch(pa.array(texts)))
    assert counts["n_distinct_words"][0] == sum(
        len(set(segment)) for segment in segments
    )
    short_ratio, long_ratio = counts["n_distinct_words"] / counts["n_words"]
    assert abs(short_ratio - long_ratio) < 0.1


def test_learner_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    model = learn_decision_list(features[:3000], noisy_labels[:3000])
    predictions = np.logical_or.reduce(
        [rule.holds(features[3000:]) for rule in model.rules]
    )
    assert (predictions == true_labels[3000:]).mean() > 0.99
    assert len(model.rules) <= 3


def test_learns_no_rules_from_noise_or_single_class():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((2000, 4)), columns=list("abcd"))
    for labels in (rng.random(2000) < 0.15, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_decision_list(features, labels) == DecisionList()
    assert learn_decision_list(features * 0, rng.random(2000) < 0.5) == DecisionList()


def test_learned_rules_classify_unlabelled_documents(spark):
    rng = Random(1)
    texts = [
        make_prose(rng, rng.randint(25, 300)) if n % 4 else make_junk_text(rng, n)
        for n in range(600)
    ]
    docs = make_documents(spark, texts)
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 0),
        (301, None),
        (9999, 0),
    ]
    rules = learn_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    result = apply_rules(docs, rules)
    misclassified = [
        n for n, kept in collect_rows(result, "doc_id", "kept") if kept != (n % 4 > 0)
    ]
    assert len(misclassified) <= 3, str(rules)
    plan = get_executed_plan(result.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_reports_first_matching_rule(spark):
    length_rules = [Rule((Condition("n_words", True, count),)) for count in (40, 30)]
    docs = make_documents(
        spark, [make_prose(Random(0), count) for count in (30, 31, 41)]
    )
    result = collect_rows(
        apply_rules(docs, DecisionList(tuple(length_rules))), "rule", "kept"
    )
    assert result == [(None, True), ("n_words > 30", False), ("n_words > 40", False)]


def test_handles_edge_cases_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], make_prose(Random(2), 200_000)]
    docs = make_documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("KEPT", "n_words", "id", "a.b")}
    )
    rules = learn_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    result = apply_rules(docs, rules).select(*BASE_METRICS, "kept", "id", "`a.b`")
    expected = [
        (*counts, not fails_base_rules(counts), "mine", "mine")
        for counts in map(plain_counts, texts)
    ]
    assert_same_rows(result, expected)
    assert apply_rules(docs.limit(0), rules).isEmpty()


def test_rule_metrics_and_accuracy_on_sample_corpus(spark, medium_site):
    results = {
        row[0]: row[1:]
        for row in collect_rows(queries.rule_verdicts(spark, medium_site))
    }
    counts = {
        row[0]: plain_counts(row[1])
        for row in read_table_rows(medium_site, "documents")
    }
    assert {n: row[:6] for n, row in results.items()} == {
        n: (*c, fails_base_rules(c)) for n, c in counts.items()
    }
    labels = [
        row
        for row in read_table_rows(medium_site, "labels")
        if not fails_base_rules(counts[row[0]])
    ]
    assert np.mean([results[n][6] == quality for n, quality, _ in labels]) > 0.98
