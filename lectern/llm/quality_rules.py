"""Quality filtering with interpretable rules learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.decision_lists import DecisionList, learn_decision_list
from lectern.llm.sampling import sample_labelled_rows
from lectern.llm.statistics import ratio_columns, with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 20_000,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn a decision list that rejects documents whose ``label`` is 0 rather than 1.

    Executors compute statistics for at most ``max_training_rows`` labelled documents, and only the
    statistics are collected to the driver. Documents that already fail the base rule are excluded,
    as are null keys and labels. No rules are learned unless both classes are present.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sample = sample_labelled_rows(rows, labels.select(key, label), max_training_rows)
    features = _feature_columns()
    features_df = (
        with_statistics(sample).filter(f"NOT ({_BASE_FAILED})").withColumns(features)
    )
    train_pdf = features_df.select("id", "label", *features).toArrow().to_pandas()
    train_pdf = train_pdf.sort_values(list(train_pdf.columns))
    return learn_decision_list(
        train_pdf[list(features)], train_pdf["label"].to_numpy() == 0, min_precision
    )


def apply_rules(docs: DataFrame, rules: DecisionList, text: str = "text") -> DataFrame:
    """Add text statistics, ``base_failed``, ``rule`` and ``kept``, without a shuffle.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or more
    than 30% of their words in repeated phrases. ``rule`` is the first matching learned rule. A
    document is ``kept`` if neither applies. Each row is evaluated independently on its full text,
    so duplicate rows are preserved and empty input produces empty output.
    """
    rule_cols = {
        "base_failed": F.expr(_BASE_FAILED),
        "rule": rules.first_match(_feature_columns()),
    }
    evaluated = with_statistics(docs, text).withColumns(rule_cols)
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))


def _feature_columns() -> dict[str, Column]:
    return {"n_words": F.col("n_words")} | ratio_columns()
