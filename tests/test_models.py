"""Test that models beat their baselines on holdout data, with no leakage into training."""

import json
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lectern.models import acceptance, audience, grades, no_shows, recommendations
from lectern.models.segments import participant_segments
from lectern.plans import forecasts
from lectern.plans.settings import SAMPLE_SETTINGS
from lectern.sources.exports import STATE_TABLES, Export
from tests import made_up
from tests.made_up import BASE_DATE
from tests.support import collect_rows, run_sql

EXPORT_TIME = SAMPLE_SETTINGS.as_of
FORECAST_END = SAMPLE_SETTINGS.forecast_end
TRAINING_END = SAMPLE_SETTINGS.training_end
RECOMMENDATION_PERIOD = SAMPLE_SETTINGS.training_end, SAMPLE_SETTINGS.recommendation_end


@pytest.fixture(scope="module")
def site(spark, medium_site):
    return Export(spark, medium_site)


def _compute_auc(labelled_scores):
    positives = np.array([score for label, score in labelled_scores if label])[:, None]
    negatives = np.array([score for label, score in labelled_scores if not label])
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def _assert_same_scores(left, right, *columns):
    left_scores, right_scores = (
        {row[:-1]: row[-1] for row in collect_rows(result.predictions, *columns)}
        for result in (left, right)
    )
    assert left_scores == pytest.approx(right_scores, rel=1e-6)


def test_grade_model_beats_baseline_without_leakage(site, tmp_path):
    result = grades.backtest(site.ratings, site.talks, tmp_path / "model")
    query = """SELECT user_id || '|' || talk_id AS pair, avg(grade) FROM ratings
               WHERE pair IS NOT NULL AND grade BETWEEN 0 AND 10 GROUP BY user_id, talk_id"""
    mean_grades = dict(run_sql(site.folder, query).fetchall())
    holdout = {
        pair: mean_grades.pop(pair)
        for pair in list(mean_grades)
        if zlib.crc32(pair.encode()) % 5 == 0
    }
    rows = collect_rows(result.predictions)
    assert {
        f"{user}|{talk}": actual for user, talk, actual, _ in rows
    } == pytest.approx(holdout)
    actual, predicted = np.array([row[2:] for row in rows]).T
    estimates = {
        "rmse": predicted,
        "baseline_rmse": np.mean(list(mean_grades.values())),
    }
    errors = {
        name: np.sqrt(np.mean((actual - estimate) ** 2))
        for name, estimate in estimates.items()
    }
    assert json.loads(
        (tmp_path / "model" / "metrics.json").read_text()
    ) == pytest.approx(errors)
    assert errors["rmse"] <= 0.8 * errors["baseline_rmse"]

    flipped_ratings = site.ratings.withColumn(
        "grade", F.expr(f"if({grades.HELD_OUT}, 10 - grade, grade)")
    )
    flipped_result = grades.backtest(flipped_ratings, site.talks, tmp_path / "blind")
    _assert_same_scores(result, flipped_result, "user_id", "talk_id", "predicted")


def test_no_show_model_meets_min_auc_without_leakage(site, tmp_path):
    def run_backtest(attendance, name):
        inputs = (site.registrations, site.conf_events, site.talks, attendance)
        return no_shows.backtest(*inputs, TRAINING_END, EXPORT_TIME, tmp_path / name)

    result = run_backtest(site.attendance, "model")
    labels_query = """
        SELECT r.user_id, event_id, count(a.user_id) = 0
        FROM registrations r JOIN conf_events USING (event_id) JOIN talks t USING (event_id)
        LEFT JOIN attendance a ON a.user_id = r.user_id AND a.talk_id = t.talk_id
        WHERE status = 'accepted' AND r.user_id IS NOT NULL
          AND end_ts >= '2025-05-01' AND end_ts < '2025-10-01'
        GROUP BY ALL"""
    predictions = collect_rows(result.predictions)
    assert sorted(row[:3] for row in predictions) == sorted(
        run_sql(site.folder, labels_query).fetchall()
    )
    assert result.metrics["auc"] == pytest.approx(
        _compute_auc([row[2:] for row in predictions])
    )
    assert result.metrics["auc"] >= 0.68

    training_talks = site.talks.join(
        site.conf_events.filter(f"end_ts < '{TRAINING_END}'"), "event_id"
    )
    no_holdout_result = run_backtest(
        site.attendance.join(training_talks, "talk_id", "left_semi"), "blind"
    )
    _assert_same_scores(result, no_holdout_result, "user_id", "event_id", "probability")


def _filter_before_training_end(df, site):
    return df.join(
        site.talks.filter(f"start_ts < '{TRAINING_END}'"), "talk_id", "left_semi"
    )


def test_audience_model_beats_baseline_without_leakage(site, tmp_path):
    def run_backtest(attendance, name):
        inputs = (site.talks, site.conf_events, site.registrations, attendance)
        return audience.backtest(*inputs, TRAINING_END, FORECAST_END, tmp_path / name)

    result = run_backtest(site.attendance, "model")
    actual, predicted = np.array(
        collect_rows(result.predictions, "actual", "predicted")
    ).T
    assert result.metrics["mae"] == pytest.approx(np.abs(actual - predicted).mean())
    assert (
        result.metrics["mae"] <= 0.8 * result.metrics["baseline_mae"]
        and predicted.min() >= 0
    )
    no_holdout_result = run_backtest(
        _filter_before_training_end(site.attendance, site), "blind"
    )
    _assert_same_scores(result, no_holdout_result, "talk_id", "predicted")


def test_acceptance_model_meets_min_auc_without_leakage(spark, large_site, tmp_path):
    talks = Export(spark, large_site).talks
    result = acceptance.backtest(talks, TRAINING_END, tmp_path / "model")
    labelled_scores = collect_rows(
        result.predictions.filter("status <> 'proposed'"), "status", "probability"
    )
    assert result.metrics["auc"] == pytest.approx(
        _compute_auc([(s == "accepted", p) for s, p in labelled_scores])
    )
    assert result.metrics["auc"] >= 0.7

    flip_status_expr = (
        "decode(status, 'accepted', 'rejected', 'rejected', 'accepted', status)"
    )
    flipped_talks = talks.withColumn(
        "status",
        F.expr(f"if(register_ts < '{TRAINING_END}', status, {flip_status_expr})"),
    )
    flipped_result = acceptance.backtest(
        flipped_talks, TRAINING_END, tmp_path / "blind"
    )
    _assert_same_scores(result, flipped_result, "talk_id", "probability")


def test_recommendations_meet_min_hit_rate_without_leakage(site, tmp_path):
    tables = site.tables()
    result = recommendations.backtest(
        tables, *RECOMMENDATION_PERIOD, 5, tmp_path / "model"
    )
    top_by_user = defaultdict(list)
    predictions = collect_rows(result.predictions, "login", "pos", "talk", "score")
    for login, _, talk, score in sorted(predictions):
        top_by_user[login].append((-score, talk))
    assert top_by_user.keys() == {
        login for login, _, role in collect_rows(site.users) if role == "usr"
    }
    assert all(
        len(dict(map(reversed, top))) == 5 and top == sorted(top)
        for top in top_by_user.values()
    )
    attendance_query = """SELECT user_id, list(talk_id) FROM attendance JOIN talks USING (talk_id)
                WHERE status = 'accepted' AND start_ts BETWEEN '2025-05-01' AND '2025-08-31'
                GROUP BY user_id"""
    attended_by_user = {
        login: talks
        for login, talks in run_sql(site.folder, attendance_query).fetchall()
        if login in top_by_user
    }
    hits = [
        any(talk in talks for _, talk in top_by_user[login])
        for login, talks in attended_by_user.items()
    ]
    assert result.metrics["hit_rate"] == pytest.approx(np.mean(hits))
    assert np.mean(hits) >= 0.55

    training_tables = {
        name: _filter_before_training_end(getattr(site, name), site)
        for name in ("attendance", "ratings")
    }
    no_holdout_result = recommendations.backtest(
        replace(tables, **training_tables),
        *RECOMMENDATION_PERIOD,
        5,
        tmp_path / "blind",
    )
    _assert_same_scores(result, no_holdout_result, "login", "pos", "talk", "score")


@pytest.mark.parametrize("size", [4, 51, 700])
def test_segments_cluster_users_by_topic(spark, size):
    topics = {
        "db": "indexes and joins",
        "bio": "cells and seeds",
        "art": "murals and posters",
    }
    talks = [
        (f"{topic}{n}", f"{title} {n}", BASE_DATE, 1, "s", None, BASE_DATE, "accepted")
        for topic, title in topics.items()
        for n in range(size)
    ]
    attendees = [
        (f"{topic}-{n}", topic, n) for topic in topics for n in range(max(size // 2, 8))
    ]
    attendance = [
        (login, f"{topic}{(3 * n + k) % size}")
        for login, topic, n in attendees
        for k in range(3)
    ]
    users = [(login, "", "usr") for login, _, _ in attendees] + [
        ("idle", "", "usr"),
        ("desk", "", "org"),
    ]
    tables = {
        "users": users,
        "talks": talks,
        "attendance": attendance,
        "ratings": [("db-0", "art1", 0)],
    }
    segments_df = participant_segments(
        *(made_up.make_dataframe(spark, *table) for table in tables.items()), segments=3
    )
    groups = Counter(
        (row.login.partition("-")[0], row.segment, row.keywords)
        for row in segments_df.collect()
    )
    assert groups.pop(("idle", 0, "")) == 1
    assert sorted(segment for _, segment, _ in groups) == [1, 2, 3]
    assert all(topics[topic].split()[0] in keywords for topic, _, keywords in groups)


def test_segments_separate_low_and_high_raters(spark, tmp_path):
    talks = [
        (str(n), f"topic {n}", BASE_DATE, 1, "s", None, BASE_DATE, "accepted")
        for n in range(5)
    ]
    grades = {
        f"{group}-{n}": min_grade + n % 3
        for group, min_grade in (("a", 0), ("b", 8))
        for n in range(9)
    }
    tables = {
        "users": [(login, "", "usr") for login in grades],
        "talks": talks,
        "attendance": [(login, talk[0]) for login in grades for talk in talks],
        "ratings": [
            (login, talk[0], grades[login]) for login in grades for talk in talks
        ],
    }
    input_dfs = [made_up.make_dataframe(spark, *table) for table in tables.items()]
    segments_df = participant_segments(
        *input_dfs, segments=2, folder=tmp_path / "model"
    )
    groups = {
        (login[0], segment)
        for login, segment in collect_rows(segments_df, "login", "segment")
    }
    assert sorted(segment for _, segment in groups) == [1, 2]
    assert (
        json.loads((tmp_path / "model" / "metrics.json").read_text())["silhouette"]
        > 0.9
    )
    assert len(PipelineModel.load(str(tmp_path / "model" / "estimator")).stages) == 4


@pytest.mark.parametrize(
    "talks", [[], [("t", "", BASE_DATE, 1, "s", None, BASE_DATE, "accepted")]]
)
def test_segments_without_usable_titles(spark, talks):
    tables = {
        "users": [("ann", "", "usr")],
        "talks": talks,
        "attendance": [("ann", "t")],
    }
    input_dfs = [
        made_up.make_dataframe(spark, *table)
        for table in (tables | {"ratings": []}).items()
    ]
    assert collect_rows(participant_segments(*input_dfs), "login", "segment") == [
        ("ann", len(talks))
    ]


@pytest.mark.parametrize(
    "plan",
    [
        forecasts.recommended_talks,
        forecasts.predict_no_shows,
        forecasts.forecast_talk_audience,
        forecasts.predict_proposal_acceptance,
    ],
)
def test_models_return_scores_on_cold_start(spark, tmp_path, plan):
    june = BASE_DATE.replace(month=6)
    tables = dict.fromkeys(STATE_TABLES, []) | {
        "users": [("ann", "", "usr")],
        "conf_events": [("e", june, june)],
        "talks": [
            ("t", "", june, None, "new", "e", june, "accepted"),
            ("p", "", june, None, "new", None, june, "proposed"),
        ],
        "registrations": [("ann", "e")],
    }
    (row,) = collect_rows(plan(spark, made_up.write_export(tmp_path, tables)))
    assert 0 <= row[-1] <= 1
