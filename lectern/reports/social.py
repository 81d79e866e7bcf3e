"""Social reports: friend activity, friend suggestions and audience overlap between talks.

``friendships`` is a table ``(user1, user2)`` that holds each pair once, in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, starts_between
from lectern.graph.friendships import friends_of
from lectern.operators.joins import join_many_to_many
from lectern.operators.overlap import common_members, top_overlaps
from lectern.reports.cards import SPEAKER_CARD
from lectern.reports.measures import accepted, filter_if_given, visits
from lectern.reports.schedules import earliest_per_login
from lectern.sources.scratch import materialize


def friends_talks(
    friendships: DataFrame,
    talks: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    limit: int = 0,
    login: str | None = None,
) -> DataFrame:
    """Return the accepted talks given by friends in a period, for all users or one ``login``."""
    friends = friends_of(friendships, login).selectExpr("login", "friend AS speaker")
    talks_in_period = accepted(talks).filter(starts_between(start, end))
    talk_details = talks_in_period.select(
        "speaker", "talk_id", "start_ts", "title", "room"
    )
    ranked = earliest_per_login(materialize(friends), talk_details, "speaker", limit)
    return ranked.selectExpr("login", "pos", *SPEAKER_CARD)


def friends_events(
    friendships: DataFrame,
    registrations: DataFrame,
    login: str | None = None,
    event: str | None = None,
) -> DataFrame:
    """Return one row per user and friend's registration, optionally filtered by login or event."""
    registrants = filter_if_given(
        registrations.filter("event_id IS NOT NULL"), "event_id", event
    ).selectExpr("user_id AS friend", "event_id AS event")
    friends = friends_of(friendships, login).select("login", "friend")
    return join_many_to_many(friends, registrants, ["friend"]).selectExpr(
        "login", "event", "friend AS friendlogin"
    )


def friend_suggestions(
    friendships: DataFrame, limit: int = 5, min_common: int = 2
) -> DataFrame:
    """Suggest new friends for each user, ranked by number of mutual friends."""
    friends = materialize(friends_of(friendships.filter("user1 <> user2")))
    suggestions = top_overlaps(
        friends.selectExpr("login AS owner", "friend AS member"),
        min_common,
        limit,
        excluded=friends.selectExpr("login AS owner", "friend AS other"),
    )
    return suggestions.selectExpr(
        "owner AS login", "pos", "other AS candidate", "shared AS common_friends"
    )


def _audiences(talks: DataFrame, attendance: DataFrame) -> DataFrame:
    return materialize(
        visits(attendance).join(accepted(talks).select("talk_id"), "talk_id")
    )


def similar_talks(
    talks: DataFrame, attendance: DataFrame, limit: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return the most similar talks for each accepted talk, by Jaccard similarity of audiences."""
    audiences = _audiences(talks, attendance).selectExpr(
        "talk_id AS owner", "user_id AS member"
    )
    similar = top_overlaps(audiences, min_shared, limit, jaccard=True)
    return similar.selectExpr(
        "owner AS talk_id",
        "pos",
        "other AS other_talk",
        "shared",
        "score AS similarity",
    )


def attendance_with_friends(
    talks: DataFrame, attendance: DataFrame, friendships: DataFrame
) -> DataFrame:
    """Count the attendees, attendees with a friend present, and friend pairs per accepted talk."""
    audiences = _audiences(talks, attendance)
    pairs = friendships.filter("user1 <> user2").selectExpr(
        "user1 AS owner", "user2 AS other"
    )
    co_attendance = common_members(
        pairs, audiences.selectExpr("user_id AS owner", "talk_id AS member")
    )
    friend_counts = (
        co_attendance.selectExpr(
            "member AS talk_id", "explode(array(owner, other)) AS user_id"
        )
        .groupBy("talk_id")
        .agg(
            F.expr("count(DISTINCT user_id) AS with_friend"),
            F.expr("count(*) DIV 2 AS friend_pairs"),
        )
    )
    attendee_counts = audiences.groupBy("talk_id").agg(F.expr("count(*) AS attendees"))
    talk_ids = accepted(talks).select("talk_id")
    return (
        talk_ids.join(attendee_counts, "talk_id", "left")
        .join(friend_counts, "talk_id", "left")
        .fillna(0)
    )
