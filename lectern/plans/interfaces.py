"""Plans that expose reports to external consumers as JSON replies and through SQL."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from lectern.concurrency import concurrently
from lectern.functions.times import timestamp_literal
from lectern.jobs.replies import write_json_lines, write_reply
from lectern.operators.joins import union_all
from lectern.operators.ordered import with_row_number
from lectern.plans.settings import RANKING_LIMIT, SAMPLE_SETTINGS, Settings
from lectern.plans.stores import build_updated_store
from lectern.reports import rankings, sql_api
from lectern.reports.cards import CARD
from lectern.sources.exports import Export
from lectern.sources.scratch import (
    freeing_scratch,
    materialize,
    new_folder,
    scratch_scope,
)

_ORDERED_CALLS = {
    "user_plan": "user_plan(:person, :now)",
    "day_plan": "day_plan(:day)",
    "best_talks_all": "best_talks(:start, :end, true)",
    "best_talks_attendees": "best_talks(:start, :end, false)",
    "most_popular_talks": "most_popular_talks(:start, :end)",
    "friends_talks": "friends_talks(:person, :start, :end)",
    "abandoned_talks": "abandoned_talks",
    "recently_added_talks": "recently_added_talks",
}
_ROW_COUNTS = _ORDERED_CALLS | {
    "friends_of": "friends_of(:person)",
    "attended_talks": "attended_talks(:person)",
    "friends_events": "friends_events(:person, :event)",
    "rejected_talks": "rejected_talks",
}
_VALUES = {
    "registered_count": "registered_count(event_id)",
    "absentee_count": "absentee_count(event_id, :talk)",
}

# Scalar functions are applied to a row. With only constants, Spark would plan a nested-loop join.
_EVENT_ROW = (
    "(SELECT DISTINCT event_id FROM lectern_registrations WHERE event_id = :event)"
)


def results_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write skipped talks as JSON Lines and the top-ranked ones as a reply; read the lines back."""
    export = Export(spark, data_dir)
    output_dir = new_folder(spark, "abandoned_talks")
    with scratch_scope(spark):
        talks = materialize(
            rankings.skipped_talks(
                export.talks, export.registrations, export.attendance
            )
        )
        write_json_lines(talks.selectExpr(*CARD, "number"), f"{output_dir}/rows")
        write_reply(
            rankings.rank_by_score(talks, "number", RANKING_LIMIT),
            f"{output_dir}/reply",
        )
    schema = (
        "talk string, start_timestamp string, title string, room string, number bigint"
    )
    lines = spark.read.text(f"{output_dir}/rows")
    return lines.selectExpr(
        f"inline(array(from_json(value, '{schema}')))", "value AS json"
    )


def sql_functions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Register the SQL functions and views, and return the row count or scalar value of each."""
    sql_api.publish(Export(spark, data_dir))
    params = _arguments(settings) | {"event": settings.event, "talk": settings.talk}
    queries = [
        f"SELECT '{name}', count(*) FROM {relation}"
        for name, relation in _ROW_COUNTS.items()
    ]
    queries += [
        f"SELECT '{name}', coalesce(max({expression}), 0) FROM {_EVENT_ROW}"
        for name, expression in _VALUES.items()
    ]
    return spark.sql(" UNION ALL ".join(queries), args=params).toDF(
        "call_name", "result"
    )


@freeing_scratch
def sql_ordered_results(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Query a live store's schedules and rankings through SQL, numbering rows in result order."""
    params = _arguments(settings)
    sql_api.publish(build_updated_store(Export(spark, data_dir), settings).tables())

    def run_query(name: str) -> DataFrame:
        columns = "talk, start_timestamp, title, room, monotonically_increasing_id() AS arrival"
        query = f"SELECT '{name}' AS call_name, {columns} FROM {_ORDERED_CALLS[name]}"
        return materialize(spark.sql(query, args=params))

    results = concurrently(
        spark, {name: partial(run_query, name) for name in _ORDERED_CALLS}
    )
    numbered = with_row_number(union_all(results.values()), ["call_name"], ["arrival"])
    return numbered.select(
        "call_name", "pos", "talk", "start_timestamp", "title", "room"
    )


def _arguments(settings: Settings) -> dict[str, Column | str]:
    start, end = settings.period
    timestamps = {
        "start": start,
        "end": end,
        "now": settings.as_of,
        "day": settings.day,
    }
    return {"person": settings.person} | {
        name: timestamp_literal(ts) for name, ts in timestamps.items()
    }
