"""Forecast each talk's audience size for room assignment.

Audience sizes are skewed, so a linear regression is fitted on the log scale. The back-transformed
prediction estimates the median rather than the mean, which keeps the absolute error low. A
per-speaker effect, estimated from the residuals, is added to the prediction.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.models import common
from lectern.operators.joins import join_aggregate
from lectern.reports.measures import accepted, audience_sizes, count_registrants
from lectern.sources.scratch import materialize, materialize_with_metrics

FEATURES = {
    "in_event": "event_id IS NOT NULL",
    "has_room": "room IS NOT NULL",
    "log_registered": "log1p(coalesce(registered, 0))",
    "log_rivals": "ln(coalesce(event_talks, 1))",
    "day_of_event": "least(greatest(coalesce(datediff(start_ts, begin_ts), 0), 0), 7)",
    "hours_from_noon": "abs(hour(start_ts) - 12)",
}

# Caps the log prediction so the forecast stays finite when the model extrapolates.
_MAX_LOG_AUDIENCE = 25


def build_talk_context(
    talks: DataFrame, conf_events: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Join accepted talks with the event attributes available before the talk."""
    accepted_talks = accepted(talks).select(
        "talk_id", "speaker", "start_ts", "room", "event_id"
    )
    event_stats = (
        accepted_talks.groupBy("event_id")
        .agg(F.expr("count(*) AS event_talks"))
        .join(count_registrants(registrations), "event_id", "left")
        .join(conf_events.select("event_id", "begin_ts"), "event_id", "left")
    )
    return join_aggregate(accepted_talks, event_stats, "event_id", "left")


def train(training_data: DataFrame, model_dir: str) -> None:
    """Train on ``build_talk_context`` rows with ``actual`` audiences and save to a new directory."""
    examples = common.with_features(
        training_data.selectExpr("*", "log1p(actual) AS label"), FEATURES
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    model = estimator.fit(common.with_smoothing_examples(examples))
    speaker_stats = common.aggregate_deviations(
        model.transform(examples), "speaker", "label - prediction"
    )
    speaker_stats.write.parquet(f"{model_dir}/speakers")
    model.save(f"{model_dir}/estimator")


def predict(talk_context: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` audience size to ``build_talk_context`` rows."""
    model = LinearRegressionModel.load(f"{model_dir}/estimator")
    speaker_stats = talk_context.sparkSession.read.parquet(f"{model_dir}/speakers")
    features = common.with_features(
        common.with_effect(talk_context, speaker_stats, "draw"), FEATURES
    )
    scored = model.transform(features)
    audience_expr = f"expm1(least(greatest(prediction + draw, 0), {_MAX_LOG_AUDIENCE})) AS predicted"
    return scored.selectExpr(*talk_context.columns, audience_expr)


def backtest(
    talks: DataFrame,
    conf_events: DataFrame,
    registrations: DataFrame,
    attendance: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    model_dir: str,
) -> common.BacktestResult:
    """Train on talks before ``start`` and forecast those in ``[start, end)``.

    The mean absolute error is compared with a baseline that always predicts the training median.
    """
    talk_context = build_talk_context(talks, conf_events, registrations).filter(
        F.col("start_ts") < timestamp_literal(end)
    )
    with_attendance = talk_context.join(audience_sizes(attendance), "talk_id", "left")
    labeled_talks = materialize(
        with_attendance.selectExpr(
            *talk_context.columns, "coalesce(attendees, 0) AS actual"
        )
    )
    is_training = F.col("start_ts") < timestamp_literal(start)
    training_data = labeled_talks.filter(is_training)
    train(training_data, model_dir)
    median = training_data.selectExpr(
        "coalesce(approx_percentile(actual, 0.5), 0)"
    ).first()[0]
    predictions, metrics = materialize_with_metrics(
        predict(labeled_talks.filter(~is_training), model_dir).select(
            "talk_id", "actual", "predicted"
        ),
        mae="avg(abs(actual - predicted))",
        baseline_mae=f"avg(abs(actual - {median}D))",
    )
    return common.report_metrics(predictions, metrics, model_dir)
