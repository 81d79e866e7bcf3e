"""Predict the acceptance probability of proposals to rank the review queue.

Uses logistic regression on the title words, the speaker's acceptance history and the lead time
between submission and the start of the talk.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.models import common
from lectern.schema import STATUSES
from lectern.sources.scratch import materialize, write_table

TITLE_BUCKETS = 4096

FEATURES = {
    "speaker_record": "4 * standing",
    "log_notice_days": "log1p(greatest(datediff(start_ts, register_ts), 0))",
    "log_title_length": "log1p(length(title))",
    "exclaims": "contains(title, '!')",
}

IS_DECIDED = "status <> 'proposed'"


def all_proposals(talks: DataFrame) -> DataFrame:
    """Return talks submitted as proposals, identified by a null room and event id."""
    return talks.filter(f"room IS NULL AND event_id IS NULL AND status IN {STATUSES}")


def _with_features(proposals: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="wording", numFeatures=TITLE_BUCKETS, binary=True
    )
    hashed = hashing_tf.transform(proposals.withColumn("words", common.title_words()))
    return common.with_features(hashed, FEATURES, "wording")


def train(decided_proposals: DataFrame, model_dir: str) -> None:
    """Train on accepted and rejected proposals and save the model to a new directory."""
    examples = decided_proposals.selectExpr("*", "double(status = 'accepted') AS label")
    deviation = f"label - {common.mean_of(examples, 'label', 0.5)}D"
    speaker_stats = write_table(
        common.aggregate_deviations(examples, "speaker", deviation),
        f"{model_dir}/speakers",
    )
    examples = common.with_effect(examples, speaker_stats, "standing", own=deviation)
    common.fit_classifier(_with_features(examples), model_dir, penalty=0.01)


def predict(proposals: DataFrame, model_dir: str) -> DataFrame:
    """Add the acceptance ``probability`` from the saved model. ``status`` is ignored."""
    speaker_stats = proposals.sparkSession.read.parquet(f"{model_dir}/speakers")
    features = _with_features(common.with_effect(proposals, speaker_stats, "standing"))
    return common.with_probability(features, model_dir).select(
        *proposals.columns, "probability"
    )


def backtest(
    talks: DataFrame, start: TimestampLike, model_dir: str
) -> common.BacktestResult:
    """Train on decided proposals submitted before ``start`` and score the remaining proposals."""
    proposals = all_proposals(talks)
    is_training = F.expr(IS_DECIDED) & (F.col("register_ts") < timestamp_literal(start))
    train(proposals.filter(is_training), model_dir)
    scored = predict(proposals.filter(~is_training), model_dir)
    predictions = materialize(scored.select("talk_id", "status", "probability"))
    auc = common.area_under_roc(predictions.filter(IS_DECIDED), "status = 'accepted'")
    return common.report_metrics(predictions, {"auc": auc}, model_dir)
