"""Build one JSON reply per log line, with its status and, for a successful read, its rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.answers import listings, rankings
from lectern.answers.history import History
from lectern.commands.protocol import READ_COMMANDS, sql_list
from lectern.concurrency import concurrently
from lectern.functions.json_text import json_array, json_object, json_reply
from lectern.operators.joins import union_all
from lectern.sources.scratch import materialize

AnswerBuilder = Callable[[History], DataFrame]

ANSWER_BUILDERS: dict[str, AnswerBuilder] = {
    "user_plan": listings.answer_user_plan,
    "day_plan": listings.answer_day_plan,
    "best_talks": rankings.answer_best_talks,
    "most_popular_talks": rankings.answer_most_popular_talks,
    "attended_talks": listings.answer_attended_talks,
    "abandoned_talks": rankings.answer_abandoned_talks,
    "recently_added_talks": listings.answer_recently_added_talks,
    "rejected_talks": listings.answer_review_lists,
    "proposals": listings.answer_review_lists,
    "friends_talks": listings.answer_friends_talks,
    "friends_events": listings.answer_friends_events,
}

# Answer columns used to group or sort rows, which are excluded from the reply payload.
_INTERNAL_COLUMNS = ("seq", "pos", "command", "avg_grade", "attendees")


def build_command_replies(history: History) -> DataFrame:
    """Return ``seq, status, row_count, reply`` in log order.

    Each read reflects exactly the writes that precede it. A reply is a single value, so the final
    step aggregates all rows of an answer in one task. For very large answers, use the functions
    in ``ANSWER_BUILDERS``, which return individual rows.
    """
    has_data = f"status = 'OK' AND command IN {sql_list(READ_COMMANDS)} AS has_data"
    null_item = ("0L AS pos", "string(NULL) AS item")
    statuses = history.replay.outcomes.selectExpr("seq", "status", has_data, *null_item)
    reply_rows = union_all([statuses, *_build_all_reply_items(history)])
    aggregated = (
        reply_rows.repartitionByRange("seq")
        .groupBy("seq")
        .agg(
            F.expr("max(status) AS status"),
            F.expr("if(max(has_data), count(item), NULL) AS row_count"),
            json_array("item", "pos").alias("data"),
        )
    )
    reply = json_reply(F.col("status"), F.expr("if(row_count IS NULL, NULL, data)"))
    return (
        aggregated.withColumn("reply", reply).drop("data").sortWithinPartitions("seq")
    )


def _build_all_reply_items(history: History) -> list[DataFrame]:
    """Build reply items concurrently for each read command type present in the log."""
    replay = history.replay
    builders = (
        builder
        for command, builder in ANSWER_BUILDERS.items()
        if replay.contains(command)
    )
    tasks = {
        builder.__name__: partial(_items, builder, history) for builder in builders
    }
    return list(concurrently(replay.calls.sparkSession, tasks).values())


def _items(answer: AnswerBuilder, history: History) -> DataFrame:
    """Serialize each answer row as a JSON object, returning ``seq, pos, item``."""
    df = answer(history)
    payload_columns = [name for name in df.columns if name not in _INTERNAL_COLUMNS]
    position = F.expr("pos" if "pos" in df.columns else "0L AS pos")
    return materialize(
        df.select("seq", position, json_object(payload_columns).alias("item"))
    )
