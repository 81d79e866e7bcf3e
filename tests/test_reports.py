"""Tests for single-key, unlimited, SQL and approximate reports."""

from collections import Counter
from datetime import date

import pytest

from lectern.graph.friendships import friends_of
from lectern.plans import log, reports, sql
from lectern.plans.settings import SAMPLE_SETTINGS
from lectern.reports import quality, review, schedules, social, sql_api, turnout
from lectern.reports.rankings import best_talks_attendees
from lectern.sources.exports import Export
from tests import made_up
from tests.line_by_line import decode
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
    read_table_rows,
)

PERSON, EVENT = "it's", ""


@pytest.fixture(scope="module")
def site(spark, odd_site):
    return Export(spark, odd_site)


def query_without_limit(export_dir, plan_name, **filters) -> list[tuple]:
    """Run a plan's SQL without its limit and return the rows whose columns match ``filters``."""
    result = run_sql(
        export_dir, sql.statements()[plan_name].partition("QUALIFY pos")[0]
    )
    filters_by_index = {
        result.columns.index(column): value for column, value in filters.items()
    }
    return [
        row
        for row in result.fetchall()
        if all(row[i] == v for i, v in filters_by_index.items())
    ]


def test_reports_filter_by_day_event_or_talk(site):
    day_plan_df = schedules.day_plan(site.talks, "2025-03-30 23:59")
    assert_same_rows(
        day_plan_df, query_without_limit(site.folder, "day_plan", day=date(2025, 3, 30))
    )
    friends_events_df = social.friends_events(
        site.friendships, site.registrations, event=EVENT
    )
    assert_same_rows(
        friends_events_df,
        query_without_limit(site.folder, "friends_events", event=EVENT),
    )
    registered_df = turnout.registered_count(
        site.conf_events, site.registrations, EVENT
    )
    assert_same_rows(
        registered_df, query_without_limit(site.folder, "registered_count", event=EVENT)
    )
    absentees_df = turnout.absentee_count(
        site.talks, site.registrations, site.attendance, "t1"
    )
    assert_same_rows(
        absentees_df, query_without_limit(site.folder, "absentee_count", talk="t1")
    )


def test_key_filter_is_pushed_down_to_scan(site, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    attended_df = schedules.attended_talks(site.attendance, site.talks, "ann")
    assert "EqualTo(user_id,ann)" in get_executed_plan(attended_df)


def test_rejected_talks_are_filtered_by_viewer_role(site):
    login_by_role = {
        role: login for login, _, role in read_table_rows(site.folder, "users")
    }
    speaker = query_without_limit(site.folder, "rejected_talks", viewer_role="usr")[0][
        1
    ]
    expected = {
        login_by_role["org"]: query_without_limit(
            site.folder, "rejected_talks", viewer_role="org"
        ),
        speaker: query_without_limit(site.folder, "rejected_talks", viewer=speaker),
        login_by_role["ORG"]: [],
        "ghost": [],
    }
    for viewer, rows in expected.items():
        assert_same_rows(review.rejected_talks(site.talks, site.users, viewer), rows)


def test_nulls_in_required_columns_are_violations(spark):
    users_df = made_up.make_dataframe(
        spark, "users", [("ann", None, "admin"), (None, "", None)]
    )
    expected = [("pssw", "ann", None), ("role", "ann", "admin"), ("login", None, None)]
    violations_df = quality.domain_violations({"users": users_df})
    assert_same_rows(
        violations_df.select("column_name", "login", "bad_value"), expected
    )


def _find_attendance_scan_ancestors(node, ancestors=()):
    """Yield the ancestor node names, nearest first, of each attendance scan in a logical plan."""
    if node.nodeName() == "LogicalRelation" and node.schema().toDDL().count(",") == 1:
        yield ancestors
    for i in range(node.children().size()):
        yield from _find_attendance_scan_ancestors(
            node.children().apply(i), (node.nodeName(), *ancestors)
        )


def test_attendance_is_filtered_by_period_before_aggregation(spark, site):
    sql_api.publish(site)
    date_range = "DATE '2025-01-01', DATE '2025-01-02'"
    rankings = [
        reports.most_popular_talks(spark, site.folder),
        spark.sql(f"SELECT * FROM most_popular_talks({date_range})"),
        spark.sql(f"SELECT * FROM best_talks({date_range}, false)"),
        best_talks_attendees(
            site.talks,
            site.ratings,
            site.attendance,
            site.users,
            *SAMPLE_SETTINGS.period,
            5,
        ),
    ]
    for ranking_df in rankings:
        (ancestors,) = _find_attendance_scan_ancestors(
            ranking_df._jdf.queryExecution().optimizedPlan()
        )
        assert ancestors.index("Join") < ancestors.index("Aggregate")
        assert "NestedLoop" not in get_executed_plan(ranking_df)


_TALK_ATTENDANCE_SQL = """(SELECT *, strftime(start_ts, '%Y-%m') AS month
              FROM talks LEFT JOIN attendance USING (talk_id) WHERE status = 'accepted')"""


@pytest.mark.parametrize("folder", ["medium_site", "odd_site"])
def test_approx_audience_reach(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {}
    for level, key in (("event", "event_id"), ("month", "month"), ("all", "'all'")):
        query = f"SELECT {key}, count(user_id), count(DISTINCT user_id) FROM {_TALK_ATTENDANCE_SQL} GROUP BY 1"
        for group, check_ins, distinct_users in run_sql(folder, query).fetchall():
            if group is not None and check_ins:
                exact[level, group, check_ins] = distinct_users
    actual = {
        row[:3]: row[3]
        for row in collect_rows(reports.approx_audience_reach(spark, folder))
    }
    assert actual == pytest.approx(exact, rel=0.03)


def test_approx_most_popular_talks(spark, medium_site):
    query = f"SELECT talk_id, count(DISTINCT user_id) FROM {_TALK_ATTENDANCE_SQL} GROUP BY 1"
    exact = dict(run_sql(medium_site, query).fetchall())
    actual = sorted(collect_rows(reports.approx_most_popular_talks(spark, medium_site)))
    by_estimate = sorted(actual, key=lambda row: (-row[2], row[1]))
    assert [pos for pos, _, _ in by_estimate] == [*range(1, 101)]
    top_counts = {talk: exact.pop(talk) for _, talk, _ in actual}
    assert {talk: estimate for _, talk, estimate in actual} == pytest.approx(
        top_counts, rel=0.03
    )
    assert max(exact.values()) <= 1.06 * min(top_counts.values())


def test_approx_audience_quantiles(spark, medium_site):
    query = f"""SELECT month, count(DISTINCT user_id) FROM {_TALK_ATTENDANCE_SQL}
                 WHERE start_ts < '2025-10-01' GROUP BY month, talk_id"""
    audience_sizes = run_sql(medium_site, query).fetchall()
    actual = collect_rows(reports.approx_audience_quantiles(spark, medium_site))
    assert sorted(row[0] for row in actual) == sorted({"all", *dict(audience_sizes)})
    for month, talk_count, *quantiles, max_size in actual:
        sizes = sorted(
            size for talk_month, size in audience_sizes if month in (talk_month, "all")
        )
        assert (talk_count, max_size) == (len(sizes), sizes[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in [
                v
                for rank, v in enumerate(sizes, 1)
                if abs(rank - q * talk_count) <= talk_count / 100 + 1
            ]


def test_approx_hot_keys(spark, medium_site):
    fields_by_kind = {
        "login": ("login", "login1"),
        "talk": ("talk",),
        "event": ("eventname", "event"),
    }
    counts = {kind: Counter() for kind in fields_by_kind}
    for _, _, line in read_table_rows(medium_site, "command_log"):
        _, arguments = decode(line) or (None, {})
        for kind, fields in fields_by_kind.items():
            counts[kind].update(
                [arguments[f] for f in fields if arguments.get(f) is not None][:1]
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(log.approx_hot_keys(spark, medium_site))
    }
    for kind, key_counts in counts.items():
        assert all(
            (kind, key) in actual
            for key, n in key_counts.items()
            if n >= key_counts.total() / 200
        )
    for (kind, key), (estimate, total) in actual.items():
        assert total == counts[kind].total()
        assert abs(estimate - counts[kind][key]) <= total / 400 <= counts[kind][key]
