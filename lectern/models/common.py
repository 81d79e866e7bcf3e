"""Shared feature engineering, training and evaluation helpers for the models.

User, speaker and talk IDs have too high a cardinality for one-hot encoding. They are target
encoded instead: per-key statistics are stored as tables and joined in, so only a few numeric
features reach Spark ML. A saved model is a folder with those tables and the fitted estimator.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordered import with_window_columns
from lectern.sources.files import Folder
from lectern.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Smoothing pseudo-count, which shrinks keys with few observations towards the global mean.
PRIOR_WEIGHT = 3


class BacktestResult(NamedTuple):
    """A model's holdout predictions and their evaluation metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def report_metrics(
    predictions: DataFrame, metrics: Mapping[str, float | None], model_dir: str
) -> BacktestResult:
    """Log the metrics and save them beside the model as ``metrics.json``."""
    logger.info("%s: %s", model_dir, metrics)
    Folder(predictions.sparkSession, model_dir).publish_text(
        "metrics.json", json.dumps(metrics)
    )
    return BacktestResult(predictions, dict(metrics))


def title_words(column: str = "title") -> Column:
    """Tokenize a text column into an array of distinct lower-case words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def aggregate_deviations(df: DataFrame, key: str, deviation_sql: str) -> DataFrame:
    """Return the row count (``seen``) and summed deviation from the mean (``surplus``) per key."""
    return df.groupBy(key).agg(
        F.expr("count(*) AS seen"), F.expr(f"sum({deviation_sql}) AS surplus")
    )


def with_effect(
    df: DataFrame, key_stats: DataFrame, output_col: str, own: str | None = None
) -> DataFrame:
    """Add the smoothed mean deviation of each row's key, or 0 for an unseen key.

    For rows that contributed to ``key_stats``, pass the row's own deviation as ``own``. It is
    excluded (leave-one-out encoding) to prevent target leakage.
    """
    effect_sql = f"surplus / (seen + {PRIOR_WEIGHT})"
    if own is not None:
        effect_sql = f"(surplus - ({own})) / (seen - 1 + {PRIOR_WEIGHT})"
    joined = df.join(key_stats, key_stats.columns[0], "left")
    return joined.selectExpr(*df.columns, f"coalesce({effect_sql}, 0D) AS {output_col}")


def mean_of(df: DataFrame, value_sql: str, default: float) -> float:
    """Return the mean of a SQL expression, or ``default`` if there are no rows."""
    mean = df.selectExpr(f"avg({value_sql})").first()[0]
    return default if mean is None else mean


def with_features(
    df: DataFrame, features: Mapping[str, str], *vector_cols: str
) -> DataFrame:
    """Assemble the ``features`` vector from named SQL expressions and existing vector columns."""
    features_df = df.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in features.items())
    )
    return VectorAssembler(
        inputCols=[*features, *vector_cols], outputCol="features"
    ).transform(features_df)


def with_smoothing_examples(examples: DataFrame) -> DataFrame:
    """Materialize ``features, label`` with one extra zero-vector example for each label, 0 and 1.

    Like Laplace smoothing, this keeps the fit defined when training data is empty or single-class.
    """
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    smoothing_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        array_to_vector(F.expr(f"array_repeat(0D, {num_features})")).alias("features"),
        F.expr("double(id) AS label"),
    )
    return materialize(
        examples.select("features", "label").unionByName(smoothing_examples)
    )


def fit_classifier(examples: DataFrame, model_dir: str, penalty: float) -> None:
    """Fit a logistic regression with an L2 ``penalty`` and save it in the model folder."""
    estimator = LogisticRegression(regParam=penalty, standardization=False, tol=1e-5)
    estimator.fit(with_smoothing_examples(examples)).save(f"{model_dir}/estimator")


def with_probability(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved classifier's ``probability`` of label 1."""
    scored = LogisticRegressionModel.load(f"{model_dir}/estimator").transform(df)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def area_under_roc(predictions: DataFrame, is_positive: str) -> float | None:
    """Compute the exact ROC AUC of the ``probability`` column.

    This is the chance that a positive row scores higher than a negative one, with ties counting
    half. Returns ``None`` unless both classes are present.
    """
    counts_by_score = predictions.groupBy("probability").agg(
        F.expr(f"double(count_if({is_positive})) AS positives"),
        F.expr(f"double(count_if(NOT ({is_positive}))) AS negatives"),
    )
    cumulative_counts = with_window_columns(
        counts_by_score, [], ["probability"], totals={"beaten": "negatives"}
    )
    u_statistic_sql = "sum(positives * (beaten - negatives / 2))"
    return cumulative_counts.selectExpr(
        f"try_divide({u_statistic_sql}, sum(positives) * sum(negatives))"
    ).first()[0]
