"""Answers to the read commands that list talks or friends.

Each function returns the result rows for all requests of one command type, labelled with the
request's ``seq`` and, for ordered results, with ``pos``. An empty answer produces no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.answers.history import History
from lectern.operators.as_of import JoinInputs, as_of_join, as_of_top, resolve_links
from lectern.operators.joins import join_aggregate
from lectern.reports.cards import CARD, REVIEW_CARD, SPEAKER_CARD

_VERSION_COLUMNS = ("talk_id", "from_seq", "to_seq")
_START_TIME_ORDER = ["start_ts", "talk_id"]
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def answer_user_plan(history: History) -> DataFrame:
    """Return upcoming talks in a user's registered events, as of the request's ingest time."""
    requests = history.requests("user_plan").selectExpr(
        "seq",
        "login AS user_id",
        "row_limit",
        "ingest_ts AS range_start",
        f"{_MAX_TIMESTAMP} AS range_end",
    )
    keys = ["user_id", "event_id"]
    registrations = join_aggregate(
        history.registrations, requests.select("user_id").distinct(), "user_id"
    )
    deltas = registrations.groupBy(*keys, "from_seq").agg(F.expr("count(*) AS copies"))
    registration_versions = history.running_versions(deltas, keys, ["copies"])
    accepted_talks = history.accepted.select(*_VERSION_COLUMNS, "event_id", "start_ts")
    *join_inputs, copies = resolve_links(
        requests, registration_versions, accepted_talks, *keys
    )
    plan = as_of_top(*join_inputs, _START_TIME_ORDER, "start_ts", copies)
    return history.with_card(
        plan.selectExpr("seq", "pos", "user_id AS login", "talk_id"), CARD
    )


def answer_day_plan(history: History) -> DataFrame:
    """Return the accepted talks on a calendar day, ordered by room and then start time."""
    day = "CAST(start_ts AS date) AS day"
    requests = history.requests("day_plan").selectExpr("seq", day, "0 AS row_limit")
    accepted_talks = history.accepted.selectExpr(
        *_VERSION_COLUMNS, day, "room", "start_ts"
    )
    plan = as_of_top(
        requests, accepted_talks, ["day"], ["room IS NULL", "room", *_START_TIME_ORDER]
    )
    return history.with_card(plan.select("seq", "pos", "talk_id"), CARD)


def answer_attended_talks(history: History) -> DataFrame:
    """Return the caller's check-ins at talks that are accepted as of the request."""
    requests = history.requests("attended_talks").selectExpr("seq", "login AS user_id")
    check_ins = as_of_join(requests, history.attendance, ["user_id"]).select(
        "seq", "talk_id"
    )
    attended = as_of_join(
        check_ins, history.accepted.select(*_VERSION_COLUMNS), ["talk_id"]
    )
    return history.with_card(attended.select("seq", "talk_id"), CARD)


def answer_recently_added_talks(history: History) -> DataFrame:
    """Return the talks and proposals that are not rejected, most recently added first."""
    requests = history.requests("recently_added_talks").selectExpr(
        "seq", "row_limit", "false AS rejected"
    )
    talks = history.periods.selectExpr(
        *_VERSION_COLUMNS,
        "register_ts",
        "created_seq",
        "status = 'rejected' AS rejected",
    )
    newest_first = [
        f"{_MAX_TIMESTAMP} - register_ts",
        "created_seq IS NULL",
        "-created_seq",
        "talk_id",
    ]
    recent = as_of_top(requests, talks, ["rejected"], newest_first)
    return history.with_card(recent.select("seq", "pos", "talk_id"), SPEAKER_CARD)


def answer_review_lists(history: History) -> DataFrame:
    """Return open proposals or rejected talks. Organizers see all; participants see their own."""
    requests = history.requests("proposals", "rejected_talks").selectExpr(
        "seq",
        "command",
        "if(command = 'proposals', 'proposed', 'rejected') AS status",
        "caller_role AS viewer_role",
        "if(caller_role = 'org', '', login) AS viewer",
    )
    viewers = "stack(2, 'org', '', 'usr', speaker) AS (viewer_role, viewer)"
    talks = history.periods.filter("status <> 'accepted'").selectExpr(
        *_VERSION_COLUMNS, "status", viewers
    )
    visible = as_of_join(requests, talks, ["status", "viewer_role", "viewer"])
    return history.with_card(visible.select("seq", "command", "talk_id"), REVIEW_CARD)


def _route_via_friends(
    history: History, requests: DataFrame, versions: DataFrame
) -> JoinInputs:
    friends = history.friends.withColumn("copies", F.lit(1))
    return resolve_links(requests, friends, versions, "login", "friend")


def answer_friends_talks(history: History) -> DataFrame:
    """Return accepted talks given by the caller's friends in a time range, earliest first."""
    requests = history.requests("friends_talks").selectExpr(
        "seq", "login", "row_limit", "start_ts AS range_start", "end_ts AS range_end"
    )
    accepted_talks = history.accepted.selectExpr(
        *_VERSION_COLUMNS, "speaker AS friend", "start_ts"
    )
    probes, versions, join_keys, _ = _route_via_friends(
        history, requests, accepted_talks
    )
    talks = as_of_top(probes, versions, join_keys, _START_TIME_ORDER, "start_ts")
    return history.with_card(talks.select("seq", "pos", "talk_id"), SPEAKER_CARD)


def answer_friends_events(history: History) -> DataFrame:
    """Return the registrations of the caller's friends for an event."""
    requests = history.requests("friends_events").select("seq", "login", "event_id")
    registrations = history.registrations.withColumnRenamed("user_id", "friend")
    probes, versions, join_keys, _ = _route_via_friends(
        history, requests, registrations
    )
    matched = as_of_join(probes, versions, [*join_keys, "event_id"])
    return matched.selectExpr(
        "seq", "login", "event_id AS event", "friend AS friendlogin"
    )
