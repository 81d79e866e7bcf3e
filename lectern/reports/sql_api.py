"""Spark SQL functions and views that expose the reports.

After ``publish(site)`` a session can run, for example::

    SELECT * FROM user_plan('ann', TIMESTAMP_NTZ '2025-10-01') LIMIT 10
    SELECT * FROM best_talks(DATE '2025-01-01', DATE '2025-06-30', false) LIMIT 100
    SELECT registered_count('Spring Meetup')

Schedules and rankings use the service's sort order, including tie-breakers, so a plain ``LIMIT``
returns their top rows. As with any sorted relation, a downstream join or aggregation does not
preserve that order. All function bodies are plain SQL that the optimizer inlines, so arguments are
pushed down to the scans as filters.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lectern.reports import measures
from lectern.reports.cards import CARD, REVIEW_CARD, SPEAKER_CARD
from lectern.reports.rankings import skipped_talks
from lectern.reports.review import newest_first
from lectern.sources.exports import Site

_PERIOD_PARAMS = "period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ"
_IN_PERIOD = "start_timestamp BETWEEN period_start AND period_end"
_CARD = "talk, start_timestamp, title, room"
_FRIENDS = """SELECT if(user1 = person, user2, user1) AS friend
              FROM lectern_friendships WHERE person IN (user1, user2)"""
_PERIOD_SEMI_JOIN = f"""LEFT SEMI JOIN (SELECT talk FROM lectern_programme WHERE {_IN_PERIOD})
                 ON talk = talk_id"""
_BY_START = "ORDER BY start_timestamp, talk"

TABLE_FUNCTIONS = {
    "friends_of(person STRING)": _FRIENDS,
    "user_plan(person STRING, as_of TIMESTAMP_NTZ)": f"""
        SELECT user_id AS login, {_CARD}
        FROM lectern_programme JOIN lectern_registrations USING (event_id)
        WHERE user_id = person AND start_timestamp >= as_of {_BY_START}""",
    "day_plan(on_day TIMESTAMP_NTZ)": f"""
        SELECT {_CARD} FROM lectern_programme WHERE date(start_timestamp) = date(on_day)
        ORDER BY room NULLS LAST, start_timestamp, talk""",
    f"best_talks({_PERIOD_PARAMS}, all_grades BOOLEAN)": f"""
        SELECT {_CARD}, avg_grade
        FROM lectern_programme JOIN (
            SELECT talk_id, avg(grade) AS avg_grade
            FROM lectern_ratings {_PERIOD_SEMI_JOIN}
            LEFT JOIN lectern_organizers USING (user_id)
            LEFT JOIN (
                SELECT DISTINCT talk_id, user_id, true AS came
                FROM lectern_attendance {_PERIOD_SEMI_JOIN} WHERE NOT all_grades
            ) USING (talk_id, user_id)
            WHERE all_grades OR organizes OR came GROUP BY talk_id
        ) ON talk = talk_id
        WHERE {_IN_PERIOD} ORDER BY avg_grade DESC NULLS FIRST, talk""",
    f"most_popular_talks({_PERIOD_PARAMS})": f"""
        SELECT {_CARD}, attendees
        FROM lectern_programme JOIN (
            SELECT talk_id, count(DISTINCT user_id) AS attendees
            FROM lectern_attendance {_PERIOD_SEMI_JOIN} GROUP BY talk_id
        ) ON talk = talk_id
        WHERE {_IN_PERIOD} ORDER BY attendees DESC, talk""",
    "attended_talks(person STRING)": f"""
        SELECT {_CARD}
        FROM lectern_programme JOIN lectern_attendance ON talk = talk_id
        WHERE user_id = person""",
    f"friends_talks(person STRING, {_PERIOD_PARAMS})": f"""
        SELECT talk, speakerlogin, start_timestamp, title, room
        FROM lectern_programme JOIN ({_FRIENDS}) ON speakerlogin = friend
        WHERE {_IN_PERIOD} {_BY_START}""",
    "friends_events(person STRING, event_name STRING)": f"""
        SELECT person AS login, event_id AS event, friend AS friendlogin
        FROM ({_FRIENDS}) JOIN lectern_registrations ON friend = user_id
        WHERE event_id = event_name""",
}

SCALAR_FUNCTIONS = {
    "registered_count(event_name STRING)": """
        SELECT count(*) FROM lectern_sign_ups WHERE event_id = event_name""",
    "absentee_count(event_name STRING, talk_name STRING)": """
        registered_count(event_name) - (
            SELECT count(DISTINCT user_id)
            FROM lectern_sign_ups JOIN lectern_attendance USING (user_id)
            WHERE event_id = event_name AND talk_id = talk_name)""",
}


def publish(site: Site) -> None:
    """Register session-scoped SQL functions and temporary views over a site's tables.

    The public views are ``abandoned_talks``, ``recently_added_talks`` and ``rejected_talks``. Views
    named ``lectern_...`` are internal to the functions. No view exposes a password.
    """
    talks, attendance = site.talks, site.attendance
    organizers = site.users.filter("role = 'org'")
    skipped = skipped_talks(talks, site.registrations, attendance).sort(
        F.desc("number"), "talk_id"
    )
    recent_talks = talks.filter("status <> 'rejected'").sort(*newest_first(talks))
    views = {
        "abandoned_talks": skipped.selectExpr(*CARD, "number"),
        "recently_added_talks": recent_talks.selectExpr(*SPEAKER_CARD, "register_ts"),
        "rejected_talks": talks.filter("status = 'rejected'").selectExpr(*REVIEW_CARD),
        "lectern_programme": measures.accepted(talks).selectExpr(
            *SPEAKER_CARD, "event_id"
        ),
        "lectern_registrations": site.registrations,
        "lectern_sign_ups": measures.distinct_registrations(site.registrations),
        "lectern_attendance": attendance,
        "lectern_ratings": site.ratings,
        "lectern_organizers": organizers.selectExpr(
            "login AS user_id", "true AS organizes"
        ),
        "lectern_friendships": site.friendships,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = talks.sparkSession
    for signature, query in TABLE_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {query}"
        )
    for signature, expr in SCALAR_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS BIGINT RETURN ({expr})"
        )
