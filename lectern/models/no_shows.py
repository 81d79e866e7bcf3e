"""Predict which registered users will attend none of their event's talks.

The model is a logistic regression on the user's no-show history and the size and duration of
the event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.models import common
from lectern.operators.joins import join_aggregate
from lectern.reports.measures import accepted, distinct_registrations
from lectern.sources.scratch import materialize, write_table

FEATURES = {
    "stays_away": "habit",
    "log_talks": "ln(talks)",
    "few_talks": "1 / talks",
    "log_days": "log1p(abs(datediff(end_ts, begin_ts)))",
}


def build_bookings(
    registrations: DataFrame, conf_events: DataFrame, talks: DataFrame
) -> DataFrame:
    """Return one row per registered user and event, for events that have accepted talks."""
    talk_counts = accepted(talks).groupBy("event_id").agg(F.expr("count(*) AS talks"))
    return join_aggregate(
        distinct_registrations(registrations),
        conf_events.join(talk_counts, "event_id"),
        "event_id",
    )


def with_outcome(
    bookings: DataFrame, talks: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Add the ``no_show`` label: the user checked in at none of the event's accepted talks."""
    check_ins = attendance.join(accepted(talks), "talk_id")
    attendees = check_ins.selectExpr("user_id", "event_id", "true AS came").distinct()
    labelled = bookings.join(attendees, ["user_id", "event_id"], "left")
    return labelled.selectExpr(*bookings.columns, "came IS NULL AS no_show")


def train(labelled_bookings: DataFrame, model_dir: str) -> None:
    """Fit the model on labelled bookings and save it to a new folder."""
    examples = labelled_bookings.selectExpr("*", "double(no_show) AS label")
    deviation_sql = f"label - {common.mean_of(examples, 'label', 0.5)}D"
    user_stats = write_table(
        common.aggregate_deviations(examples, "user_id", deviation_sql),
        f"{model_dir}/people",
    )
    examples = common.with_effect(examples, user_stats, "habit", own=deviation_sql)
    common.fit_classifier(
        common.with_features(examples, FEATURES), model_dir, penalty=0.001
    )


def predict(bookings: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's no-show ``probability`` to the output of ``build_bookings``."""
    encoded = common.with_effect(
        bookings, bookings.sparkSession.read.parquet(f"{model_dir}/people"), "habit"
    )
    scored = common.with_probability(common.with_features(encoded, FEATURES), model_dir)
    return scored.select(*bookings.columns, "probability")


def backtest(
    registrations: DataFrame,
    conf_events: DataFrame,
    talks: DataFrame,
    attendance: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    model_dir: str,
) -> common.BacktestResult:
    """Train on events ending before ``start`` and evaluate on those ending in ``[start, end)``."""
    bookings = build_bookings(
        registrations,
        conf_events.filter(F.col("end_ts") < timestamp_literal(end)),
        talks,
    )
    labelled_bookings = materialize(with_outcome(bookings, talks, attendance))
    is_training = F.col("end_ts") < timestamp_literal(start)
    train(labelled_bookings.filter(is_training), model_dir)
    scored = predict(labelled_bookings.filter(~is_training), model_dir)
    predictions = materialize(
        scored.select("user_id", "event_id", "no_show", "probability")
    )
    return common.report_metrics(
        predictions, {"auc": common.area_under_roc(predictions, "no_show")}, model_dir
    )
