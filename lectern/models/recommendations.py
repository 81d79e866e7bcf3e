"""Recommend talks to participants.

A user has an *affinity* for the events they registered for, and for the speakers who are their
friends or whose talks they attended or liked. From historical talks the model learns the
attendance rate of each kind of affinity and each speaker's popularity (``appeal``). A talk's score
is its appeal times the attendance rate of the user's strongest affinity for it, which approximates
the probability that they will attend.

Within one affinity, talks rank by appeal alone. A user's top N talks are therefore among the top N
of each of their affinities, so the exact result needs no cross join of users and talks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal, starts_between
from lectern.graph.friendships import friends_of
from lectern.models import common
from lectern.operators.joins import (
    join_bounded_output,
    join_many_to_many,
    join_aggregate,
    union_all,
)
from lectern.operators.ordered import first_rows
from lectern.operators.partitions import task_count_for
from lectern.reports import measures
from lectern.reports.cards import SPEAKER_CARD
from lectern.schema import GRADE_IN_RANGE
from lectern.sources.exports import Site
from lectern.sources.scratch import materialize, write_table

# Minimum mean grade at which a user is considered to like a speaker.
LIKED_GRADE = 7

# How much one grade point above average adds to the logarithm of a speaker's appeal.
SCORE_PER_GRADE = 0.05

# Prior attendance rates, assumed for a kind of affinity with no historical observations.
DEFAULT_VISIT_RATE = "if(kind = 'participant', 0.001D, 0.1D)"

_ANCHOR = ["channel", "anchor"]
_TALK_ANCHORS = (
    "stack(3, 'event', event_id, 'speaker', speaker, 'site', '') AS (channel, anchor)"
)


@dataclass(frozen=True)
class TrainingData:
    """Training inputs for a period: earlier talks with their attendance, and user affinities.

    ``ties`` holds the affinities as ``login, channel, anchor, kind, visits``, where ``visits``
    counts the matching earlier talks that the user attended. Every participant has a site-wide
    affinity.
    """

    earlier_talks: DataFrame
    ties: DataFrame

    @classmethod
    def before(cls, site: Site, start: TimestampLike) -> TrainingData:
        past_talks = measures.accepted(site.talks).filter(
            F.col("start_ts") < timestamp_literal(start)
        )
        past_talks = past_talks.select("talk_id", "event_id", "speaker")
        all_interactions = measures.experiences(
            site.attendance, site.ratings.filter(GRADE_IN_RANGE)
        )
        interactions = materialize(
            join_bounded_output(
                materialize(all_interactions), past_talks, ["talk_id"]
            ).selectExpr(
                *past_talks.columns,
                "user_id AS login",
                "int(came) AS visits",
                "try_divide(points, grades) AS grade",
            )
        )
        talk_stats = interactions.groupBy("talk_id").agg(
            F.expr("sum(visits) AS audience"), F.expr("avg(grade) AS grade")
        )
        talks = past_talks.join(talk_stats, "talk_id", "left").fillna(0, ["audience"])
        return cls(
            materialize(talks), materialize(_build_affinities(site, interactions))
        )


def _build_affinities(site: Site, interactions: DataFrame) -> DataFrame:
    participants = site.users.filter("role = 'usr'").select("login")
    signals = union_all(
        [
            participants.selectExpr("login", "'site' AS channel", "'' AS anchor"),
            site.registrations.selectExpr(
                "user_id AS login",
                "'event' AS channel",
                "event_id AS anchor",
                "true AS declared",
            ),
            friends_of(site.friendships).selectExpr(
                "login", "'speaker' AS channel", "friend AS anchor", "true AS declared"
            ),
            interactions.selectExpr("login", _TALK_ANCHORS, "visits", "grade"),
        ]
    )
    kind_sql = f"""CASE WHEN channel = 'site' THEN 'participant'
                    WHEN max(declared) THEN if(channel = 'event', 'registered', 'friend')
                    WHEN channel = 'speaker' AND sum(visits) > 0
                        THEN if(avg(grade) >= {LIKED_GRADE}, 'liked', 'heard') END"""
    affinities = signals.groupBy("login", *_ANCHOR).agg(
        F.expr(f"{kind_sql} AS kind"), F.expr("coalesce(sum(visits), 0) AS visits")
    )
    return affinities.filter("kind IS NOT NULL").join(participants, "login")


def train(training_data: TrainingData, model_dir: str) -> None:
    """Save the attendance rate per kind of affinity and the speaker statistics to a new folder."""
    talks = training_data.earlier_talks
    talk_counts = (
        talks.selectExpr(_TALK_ANCHORS)
        .groupBy(*_ANCHOR)
        .agg(F.expr("count(*) AS talks"))
    )
    # Exclude the visit that created an affinity: it is not evidence of repeat attendance.
    initial_visit_sql = "int(kind IN ('liked', 'heard'))"
    trials_sql = (
        f"sum(people * double(talks - {initial_visit_sql})) + 1 / {DEFAULT_VISIT_RATE}"
    )
    rate_sql = (
        f"(sum(visits - people * {initial_visit_sql}) + 1) / ({trials_sql}) AS rate"
    )
    affinity_stats = training_data.ties.groupBy(*_ANCHOR, "kind").agg(
        F.expr("count(*) AS people"), F.expr("sum(visits) AS visits")
    )
    rates = (
        affinity_stats.join(talk_counts, _ANCHOR).groupBy("kind").agg(F.expr(rate_sql))
    )
    rates.write.parquet(f"{model_dir}/rates")

    keyed_talks = talks.selectExpr("*", "struct(event_id) AS venue")
    event_means = keyed_talks.groupBy("venue").agg(
        F.expr("avg(log1p(audience)) AS usual_audience"),
        F.expr("avg(grade) AS usual_grade"),
    )
    grade_adjustment_sql = f"{SCORE_PER_GRADE}D * coalesce(grade - usual_grade, 0)"
    deviation_sql = f"log1p(audience) - usual_audience + {grade_adjustment_sql}"
    speaker_stats = common.aggregate_deviations(
        join_aggregate(keyed_talks, event_means, "venue"), "speaker", deviation_sql
    )
    speaker_stats.write.parquet(f"{model_dir}/speakers")


def recommend(
    affinities: DataFrame, candidates: DataFrame, model_dir: str, limit: int
) -> DataFrame:
    """Return each participant's top ``limit`` candidate talks by model score; all if 0 or less."""
    spark = affinities.sparkSession
    encoded_talks = common.with_effect(
        candidates.select("talk_id", "event_id", "speaker"),
        spark.read.parquet(f"{model_dir}/speakers"),
        "merit",
    )
    # Round to six decimals so that floating-point summation order cannot break ties between talks.
    appeal_sql = "double(CAST(exp(merit) AS decimal(18, 6))) AS appeal"
    talks_by_anchor = encoded_talks.selectExpr(
        "talk_id", _TALK_ANCHORS, appeal_sql
    ).filter("anchor IS NOT NULL")
    weighted_affinities = affinities.join(
        spark.read.parquet(f"{model_dir}/rates"), "kind", "left"
    )
    if limit > 0:
        top_per_anchor = first_rows(
            talks_by_anchor, _ANCHOR, [F.desc("appeal"), "talk_id"], limit
        ).drop("pos")
        user_candidates = join_bounded_output(
            weighted_affinities, top_per_anchor, _ANCHOR, matches=limit
        )
        # Scoring and ranking share one shuffle. A user has at most three rows per candidate.
        user_candidates = user_candidates.repartition(
            task_count_for(spark, affinities.count() * limit), "login"
        )
    else:
        user_candidates = join_many_to_many(
            talks_by_anchor, weighted_affinities, _ANCHOR
        )
    score = F.expr(f"max(coalesce(rate, {DEFAULT_VISIT_RATE}) * appeal) AS score")
    scored = user_candidates.groupBy("login", "talk_id").agg(score)
    top_per_user = first_rows(scored, ["login"], [F.desc("score"), "talk_id"], limit)
    enriched = join_bounded_output(materialize(top_per_user), candidates, ["talk_id"])
    return enriched.selectExpr("login", "pos", *SPEAKER_CARD, "score")


def backtest(
    site: Site, start: TimestampLike, end: TimestampLike, limit: int, model_dir: str
) -> common.BacktestResult:
    """Train on earlier talks, then write recommendations for the accepted talks of a period.

    ``hit_rate`` is the fraction of participants who attended a talk recommended to them, among
    those who attended any talk in the period.
    """
    training_data = TrainingData.before(site, start)
    train(training_data, model_dir)
    candidates = measures.accepted(site.talks).filter(starts_between(start, end))
    recommendations = write_table(
        recommend(training_data.ties, candidates, model_dir, limit),
        f"{model_dir}/recommendations",
    )
    attendance = measures.filter_by_talks(site.attendance, candidates).selectExpr(
        "user_id AS login", "talk_id AS talk"
    )
    # Force a sort-merge join: the recommendations compress so well that Spark would underestimate
    # their size and broadcast them.
    joined = attendance.join(recommendations.hint("merge"), ["login", "talk"], "left")
    hits = joined.groupBy("login").agg(F.count("pos"))
    hits = hits.join(site.users.filter("role = 'usr'"), "login", "left_semi")
    hit_rate = hits.toDF("login", "hits").selectExpr("avg(int(hits > 0))").first()[0]
    return common.report_metrics(recommendations, {"hit_rate": hit_rate}, model_dir)
