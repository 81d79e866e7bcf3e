"""Approximations from fixed-size sketches, for metrics too costly to compute exactly each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.commands.decode import extract_known_arguments
from lectern.functions.times import TimestampLike, timestamp_literal, format_month
from lectern.operators.ordered import first_rows
from lectern.reports.measures import accepted, audience_sizes

# 2**14 HyperLogLog buckets give a standard error of about 0.8%; small sketches stay sparse.
HLL_PRECISION = 14

# A quantile's rank error is at most 1/10,000 of the number of talks.
QUANTILE_ACCURACY = 10_000


def _people_sketch() -> Column:
    """Build an HLL sketch of logins, hashed first because the sketch ignores empty strings."""
    return F.expr(f"hll_sketch_agg(xxhash64(user_id), {HLL_PRECISION})")


def audience_sketches(attendance: DataFrame, talks: DataFrame) -> DataFrame:
    """Return ``event_id, month, check_ins, sketch`` for accepted talks, per event and month.

    Results from separate batches of check-ins can be unioned and passed to ``audience_reach``.
    """
    accepted_talks = accepted(talks).select(
        "talk_id", "event_id", format_month("start_ts").alias("month")
    )
    return (
        attendance.filter("user_id IS NOT NULL")
        .join(accepted_talks, "talk_id")
        .groupBy("event_id", "month")
        .agg(F.expr("count(*) AS check_ins"), _people_sketch().alias("sketch"))
    )


def audience_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct attendees per event, per month and overall."""
    levels_expr = "stack(3, 'event', event_id, 'month', month, 'all', 'all') AS (level, group_key)"
    return (
        sketches.selectExpr(levels_expr, "check_ins", "sketch")
        .filter("group_key IS NOT NULL")
        .groupBy("level", "group_key")
        .agg(
            F.expr("sum(check_ins) AS check_ins"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
        )
    )


def most_popular_talks(
    attendance: DataFrame, talks: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the all-time top accepted talks by approximate distinct attendee count."""
    attendee_counts = (
        attendance.filter("user_id IS NOT NULL")
        .groupBy("talk_id")
        .agg(F.hll_sketch_estimate(_people_sketch()).alias("attendees"))
    )
    accepted_talk_counts = attendee_counts.join(
        accepted(talks).select("talk_id"), "talk_id"
    )
    top_talks = first_rows(
        accepted_talk_counts, [], [F.desc("attendees"), "talk_id"], limit
    )
    return top_talks.select("pos", "talk_id", "attendees")


def audience_quantiles(
    talks: DataFrame, attendance: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    """Compute approximate p50, p90 and p99 audience sizes and the exact maximum.

    Covers accepted talks that start before ``cutoff``, per month and overall (``all``).
    """
    past_talks = accepted(talks).filter(F.col("start_ts") < timestamp_literal(cutoff))
    attendee_counts = past_talks.join(
        audience_sizes(attendance), "talk_id", "left"
    ).select(
        F.explode(F.array(format_month("start_ts"), F.lit("all"))).alias("month"),
        F.expr("coalesce(attendees, 0) AS audience"),
    )
    return (
        attendee_counts.groupBy("month")
        .agg(
            F.expr("count(*) AS talks"),
            F.expr(
                f"percentile_approx(audience, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
            ),
            F.expr("max(audience) AS max_audience"),
        )
        .selectExpr(
            "month",
            "talks",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_audience",
        )
    )


def hot_keys(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the most frequent logins, talks and events in well-formed log lines, in one pass.

    Every value with at least ``min_share`` of the occurrences of its kind is returned, and none
    below half that threshold. The frequent-items sketch is sized to keep its error under a
    quarter of ``min_share``.
    """
    keys_expr = """stack(3, 'login', coalesce(args.login, args.login1),
                           'talk', args.talk,
                           'event', coalesce(args.eventname, args.event)) AS (kind, key_value)"""
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(32 / min_share)
    return (
        extract_known_arguments(log.select("line"))
        .selectExpr(keys_expr)
        .filter("key_value IS NOT NULL")
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k(key_value, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS total"),
        )
        .selectExpr("kind", "inline(top) AS (key_value, mentions)", "total")
        .filter(f"mentions >= {0.75 * min_share}D * total")
    )
