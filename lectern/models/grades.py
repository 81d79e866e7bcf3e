"""Predict the grade that a user would give a talk.

The prediction is the global mean plus three additive effects: speaker bias, user bias and talk
bias. Each is fitted on the residuals of the previous ones, and is 0 for an unseen key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.models.common import (
    BacktestResult,
    mean_of,
    report_metrics,
    aggregate_deviations,
    with_effect,
)
from lectern.schema import GRADE_IN_RANGE, HIGHEST_GRADE, LOWEST_GRADE
from lectern.sources.files import Folder
from lectern.sources.scratch import materialize, materialize_with_metrics, write_table

EFFECTS = ("speaker", "user_id", "talk_id")

# Hash-based 20% holdout of the user-talk pairs, deterministic across runs and machines.
HELD_OUT = "crc32(encode(user_id || '|' || talk_id, 'UTF-8')) % 5 = 0"


def graded_pairs(ratings: DataFrame) -> DataFrame:
    """Return the mean valid grade per user and talk as ``user_id, talk_id, actual``."""
    valid_ratings = ratings.filter(
        f"user_id IS NOT NULL AND talk_id IS NOT NULL AND {GRADE_IN_RANGE}"
    )
    return valid_ratings.groupBy("user_id", "talk_id").agg(
        F.expr("avg(grade) AS actual")
    )


def _with_baseline_prediction(
    global_mean: float, pairs: DataFrame, talks: DataFrame
) -> DataFrame:
    with_speaker = pairs.join(talks.select("talk_id", "speaker"), "talk_id", "left")
    return with_speaker.withColumn("predicted", F.lit(global_mean))


def _apply_effect(pairs: DataFrame, key_stats: DataFrame) -> DataFrame:
    adjusted = with_effect(pairs, key_stats, "effect")
    return adjusted.withColumn("predicted", F.expr("predicted + effect")).drop("effect")


def train(pairs: DataFrame, talks: DataFrame, model_dir: str) -> float:
    """Fit on ``graded_pairs`` output, save the model to a new folder and return the global mean."""
    global_mean = mean_of(pairs, "actual", (LOWEST_GRADE + HIGHEST_GRADE) / 2)
    fitted = _with_baseline_prediction(global_mean, pairs, talks)
    for key in EFFECTS:
        key_stats = write_table(
            aggregate_deviations(fitted, key, "actual - predicted"),
            f"{model_dir}/{key}",
        )
        fitted = _apply_effect(fitted, key_stats)
    Folder(pairs.sparkSession, model_dir).publish_text("mean.txt", repr(global_mean))
    return global_mean


def predict(pairs: DataFrame, talks: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` grade to rows with a ``user_id`` and a ``talk_id``."""
    spark = pairs.sparkSession
    scored = _with_baseline_prediction(
        float(Folder(spark, model_dir).read_text("mean.txt")), pairs, talks
    )
    for key in EFFECTS:
        scored = _apply_effect(scored, spark.read.parquet(f"{model_dir}/{key}"))
    clamped_sql = (
        f"greatest({LOWEST_GRADE}D, least({HIGHEST_GRADE}D, predicted)) AS predicted"
    )
    return scored.selectExpr(*pairs.columns, clamped_sql)


def backtest(ratings: DataFrame, talks: DataFrame, model_dir: str) -> BacktestResult:
    """Train, predict the holdout pairs and report RMSE against a global-mean baseline."""
    pairs = materialize(graded_pairs(ratings))
    global_mean = train(pairs.filter(f"NOT ({HELD_OUT})"), talks, model_dir)
    predictions, metrics = materialize_with_metrics(
        predict(pairs.filter(HELD_OUT), talks, model_dir),
        rmse="sqrt(avg(pow(actual - predicted, 2)))",
        baseline_rmse=f"sqrt(avg(pow(actual - {global_mean}D, 2)))",
    )
    return report_metrics(predictions, metrics, model_dir)
