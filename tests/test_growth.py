"""Test that hot keys are spread across tasks and large tables are not shuffled unnecessarily.

All users, passwords and talks here are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

from lectern.answers.history import History
from lectern.commands.replay import Replay
from lectern.graph.friendships import build_graph_tables
from lectern.jobs import loading
from lectern.models import recommendations, segments
from lectern.operators.partitions import task_rows
from lectern.reports import measures, quality, rankings, schedules
from lectern.sources.exports import Export, STATE_TABLES
from lectern.sources.store import Store
from lectern.streaming import boards, commands
from lectern.streaming.batches import read_file_stream, run_available_now
from tests import made_up
from tests.made_up import BASE_DATE
from tests.support import assert_same_rows, collect_row_metrics

PEOPLE = [f"person{n}" for n in range(600)]
JUNE = BASE_DATE.replace(month=6)


@pytest.fixture
def small_tasks(configure):
    configure(
        {
            "spark.lectern.taskRows": "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def _make_talk_row(talk_id, start_ts=JUNE, title=""):
    return talk_id, title, start_ts, 1, PEOPLE[0], "fair", BASE_DATE, "accepted"


def _make_export(spark, folder, **tables):
    tables = (
        dict.fromkeys(STATE_TABLES, [])
        | {"users": [(p, "", "usr") for p in PEOPLE]}
        | tables
    )
    return Export(spark, made_up.write_export(folder, tables))


def _largest_partition_fraction(frame) -> float:
    sizes = [
        size for _, size in frame.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_recommendations_spread_hot_talk_across_tasks(spark, tmp_path, small_tasks):
    site = _make_export(
        spark, tmp_path, talks=[_make_talk_row("hit")], attendance=[(PEOPLE[1], "hit")]
    )
    result = recommendations.backtest(site, JUNE, JUNE, 2, tmp_path / "model")
    assert_same_rows(
        result.predictions.select("login", "talk"), [(p, "hit") for p in PEOPLE]
    )
    assert result.metrics == {"hit_rate": 1}
    rows_per_file = result.predictions.groupBy(F.input_file_name()).count().collect()
    assert max(size for _, size in rows_per_file) < len(PEOPLE) / 2


@pytest.mark.parametrize(
    ("outside", "inside"), [("10MB", "1m"), ("256k", "256k"), ("-1", "-1")]
)
def test_command_stream_caps_broadcast_threshold(
    spark, tmp_path, monkeypatch, configure, outside, inside
):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    thresholds = []
    configure({config_key: outside})

    def record_thresholds(store, batch, **_):
        thresholds.extend(
            session.conf.get(config_key)
            for session in (store.spark, batch.sparkSession)
        )

    monkeypatch.setattr(commands, "ingest_and_reply", record_thresholds)
    made_up.write_file(
        tmp_path / "in" / "1.parquet", "command_log", made_up.make_log_rows(["{}"])
    )
    paths = (tmp_path / name for name in ("in", "store", "checkpoint"))
    run_available_now(
        commands.stream_ingest(spark, *paths, made_up.SECRET, tmp_path / "replies")
    )
    assert thresholds == [inside, inside] and spark.conf.get(config_key) == outside


def test_user_plan_sorts_large_event_across_tasks(spark, monkeypatch, small_tasks):
    captured_dfs = []
    first_rows = schedules.first_rows
    monkeypatch.setattr(
        schedules,
        "first_rows",
        lambda *args: captured_dfs.append(args[0]) or first_rows(*args),
    )
    talks = made_up.make_dataframe(
        spark, "talks", [_make_talk_row(talk_id) for talk_id in "abcd"]
    )
    registrations = made_up.make_dataframe(
        spark, "registrations", [(p, "fair") for p in PEOPLE]
    )
    plan_df = schedules.user_plan(registrations, talks, JUNE, 2).select(
        "login", "pos", "talk"
    )
    assert_same_rows(
        plan_df, [(p, *entry) for p in PEOPLE for entry in enumerate("ab", 1)]
    )
    assert _largest_partition_fraction(captured_dfs[-1]) < 0.5
    assert schedules.user_plan(registrations, talks, JUNE, 10**9).count() == 4 * len(
        PEOPLE
    )


def test_segments_do_not_shuffle_every_user_word_pair(spark, tmp_path, moved):
    talks = [
        _make_talk_row(talk_id, title=" ".join(f"{talk_id}{n}" for n in range(40)))
        for talk_id in "ab"
    ]
    attendance = [(p, "ab"[n % 2]) for n, p in enumerate(PEOPLE)]
    site = _make_export(spark, tmp_path, talks=talks, attendance=attendance)
    segments_df = segments.participant_segments(
        site.users, site.talks, site.attendance, site.ratings, 2
    )
    assert_same_rows(segments_df.groupBy("segment").count(), [(1, 300), (2, 300)])
    assert moved["shuffled"] < 10 * len(attendance)


def test_hot_talk_attendance_is_counted_across_tasks(spark, monkeypatch, small_tasks):
    captured_dfs = []
    audience_sizes = measures.audience_sizes
    monkeypatch.setattr(
        measures,
        "audience_sizes",
        lambda df: captured_dfs.append(df) or audience_sizes(df),
    )
    talks = made_up.make_dataframe(
        spark, "talks", [_make_talk_row("hit"), _make_talk_row("unseen")]
    )
    attendance = [(p, "hit") for p in PEOPLE] * 2 + [
        (None, "unseen"),
        ("ann", None),
        ("ann", "gone"),
    ]
    top_df = rankings.most_popular_talks(
        talks, made_up.make_dataframe(spark, "attendance", attendance), JUNE, JUNE
    )
    assert_same_rows(
        top_df.select("talk", "attendees"), [("hit", len(PEOPLE)), ("unseen", 0)]
    )
    assert _largest_partition_fraction(*captured_dfs) < 0.5


def test_resumed_session_materializes_shared_joins(spark, odd_site, configure):
    configure({"spark.lectern.singleTaskRows": "150"})
    log_df = made_up.make_dataframe(
        spark, "command_log", made_up.generate_random_log(seed=8, length=200)
    )
    history = History(Replay(log_df, made_up.SECRET, Export(spark, odd_site).tables()))
    for shared_df in (history.periods, history.counter_changes("turnout_totals")):
        assert not shared_df.isEmpty() and not collect_row_metrics(shared_df)


def test_hot_talk_ratings_are_aggregated_across_tasks(
    spark, tmp_path, monkeypatch, small_tasks
):
    captured_dfs = []
    experiences = measures.experiences
    monkeypatch.setattr(
        measures,
        "experiences",
        lambda *args: captured_dfs.extend(args) or experiences(*args),
    )
    attendance = [(p, "hit") for p in PEOPLE[:400]]
    ratings = [(p, "hit", 8 if n < 400 else 0) for n, p in enumerate(PEOPLE)]
    site = _make_export(
        spark,
        tmp_path,
        talks=[_make_talk_row("hit")],
        attendance=attendance,
        ratings=ratings,
    )
    tables = site.talks, site.ratings, site.attendance, site.users
    top_df = rankings.best_talks_attendees(*tables, JUNE, JUNE)
    assert_same_rows(top_df.select("talk", "avg_grade"), [("hit", 8.0)])
    assert max(map(_largest_partition_fraction, captured_dfs)) < 0.5


@pytest.mark.parametrize("attended", [1, 8])
def test_trusted_experiences_bounds_partition_size(
    spark, tmp_path, small_tasks, attended
):
    unique_attendance = [(p, str(n)) for p in PEOPLE for n in range(attended)]
    organizer_ratings = [("desk", str(n), 7) for n in range(500)]
    ratings = [(PEOPLE[0], "0", grade) for grade in (4, 4, None)]
    ratings += [(PEOPLE[0], "missed", 1), (None, "0", 1), *organizer_ratings]
    attendance = [*unique_attendance, unique_attendance[0], (None, "0")]
    site = _make_export(
        spark,
        tmp_path,
        users=[("desk", "", "org")],
        attendance=attendance,
        ratings=ratings,
    )
    trusted_df = measures.trusted_experiences(site.ratings, site.attendance, site.users)
    expected = [(*unique_attendance[0], True, True, 2, 8)]
    expected += [(*row, True, False, 0, None) for row in unique_attendance[1:]]
    expected += [
        (login, talk, False, True, 1, grade) for login, talk, grade in organizer_ratings
    ]
    assert_same_rows(trusted_df, expected)
    assert _largest_partition_fraction(trusted_df) * len(expected) < 1.5 * task_rows(
        spark
    )
    assert collect_row_metrics(trusted_df)["shuffled"] <= len(attendance) + len(ratings)


def test_replay_materializes_caller_lookup(spark):
    log_df = made_up.make_dataframe(
        spark, "command_log", made_up.generate_random_log(seed=8, length=200)
    )
    authorized_df = Replay(log_df, made_up.SECRET).admitted("organizer", "user")
    assert not authorized_df.isEmpty() and not collect_row_metrics(authorized_df)


def test_large_attendance_batches_are_aggregated_once(
    spark, tmp_path, configure, moved
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.lectern.broadcastBytes": "0",
        }
    )
    talks = made_up.make_dataframe(
        spark, "talks", [_make_talk_row("a"), _make_talk_row("b")]
    )
    batches_by_table = {
        "registrations": [
            [(p, "fair") for p in group] for group in (PEOPLE[:20], PEOPLE[10:50])
        ],
        "attendance": [
            [(p, "a") for p in PEOPLE[5:]],
            [(p, t) for p in PEOPLE[8:] for t in "ab"],
        ],
    }
    output_paths = tmp_path / "store", tmp_path / "checkpoint"
    for n in range(2):
        for table, batches in batches_by_table.items():
            made_up.write_file(tmp_path / table / f"{n}.parquet", table, batches[n])
        streams = (
            read_file_stream(spark, table, tmp_path / table)
            for table in batches_by_table
        )
        run_available_now(boards.stream_absentee_count(*streams, talks, *output_paths))
    counts_df = Store(spark, output_paths[0]).read("absentees")
    assert_same_rows(counts_df, [("a", "fair", 50, 45, 5), ("b", "fair", 50, 42, 8)])
    assert moved["shuffled"] < 3 * sum(map(len, batches_by_table["attendance"]))


def test_pending_requests_table_needs_at_most_one_shuffle(spark, small_tasks):
    pending_pairs = [(p, "star") for p in PEOPLE] + [("b", "a"), ("b", "a"), ("c", "c")]
    pending_pairs += [(None, "d"), ("e", None), (None, None), (None, None)]
    mutual_pairs = [("f", "g"), ("g", "f"), ("f", "g"), ("h", "h"), ("h", "h")]
    requests = [(seq, *pair) for seq, pair in enumerate(pending_pairs + mutual_pairs)]
    pending_df = build_graph_tables(
        made_up.make_dataframe(spark, "friend_requests", requests)
    )["pending_requests"]
    assert collect_row_metrics(pending_df)["shuffled"] <= len(requests)
    assert_same_rows(pending_df, pending_pairs)


def test_load_deduplicates_rows_with_same_position(spark, tmp_path):
    users = made_up.make_dataframe(spark, "users", [("ann", "", "usr")] * 3).withColumn(
        "place", F.lit(1)
    )
    summary_df = loading.validate_and_load({"users": users}, tmp_path / "store").read(
        "load_summary"
    )
    assert_same_rows(
        summary_df, [("users", "loaded", 1), ("users", "duplicate_key", 2)]
    )


def test_load_validates_foreign_keys_without_shuffling_rows(
    spark, tmp_path, small_tasks, moved
):
    talks = [_make_talk_row(str(n)) for n in range(20)]
    valid_rows = [(p, talk[0]) for p in PEOPLE for talk in talks] + [(None, None)]
    orphan_rows = [("stranger", "0"), (PEOPLE[0], "gone")]
    tables = {
        "conf_events": [("fair", JUNE, JUNE)],
        "talks": talks,
        "attendance": valid_rows + orphan_rows,
    }
    store = loading.load_export(
        spark, _make_export(spark, tmp_path, **tables).folder, tmp_path / "store"
    )
    assert_same_rows(store.tables().attendance, valid_rows)
    assert moved["shuffled"] < len(valid_rows)


def test_replay_materializes_foreign_key_lookups(spark):
    log_df = made_up.make_dataframe(
        spark, "command_log", made_up.generate_random_log(seed=8, length=700)
    )
    replay = Replay(log_df, made_up.SECRET)
    for df in (replay.attendance, replay.registrations, replay.friend_requests):
        assert not df.isEmpty() and not collect_row_metrics(df)


@pytest.mark.parametrize(("broadcast_bytes", "stay"), [("1000", True), ("0", False)])
def test_validation_avoids_shuffle_when_missing_keys_fit_in_broadcast(
    spark, tmp_path, small_tasks, configure, broadcast_bytes, stay
):
    configure({"spark.lectern.broadcastBytes": broadcast_bytes})
    expected = [
        *[(PEOPLE[0], "a", 5, "loaded"), ("stranger", "a", 5, "missing_parent")] * 2,
        (None, None, None, "loaded"),
        (None, "gone", 5, "missing_parent"),
        ("stranger", "a", 11, "bad_value"),
    ]
    site = _make_export(
        spark,
        tmp_path,
        talks=[_make_talk_row("a")],
        ratings=[row[:3] for row in expected],
    )
    validated_df = quality.with_load_outcome(
        "ratings", site.ratings, site.exported_tables()
    )
    assert (collect_row_metrics(validated_df)["shuffled"] == 0) == stay
    assert_same_rows(validated_df, expected)


@pytest.mark.parametrize(("broadcast_bytes", "copies"), [("1000", 0), ("0", 1)])
def test_load_materializes_rows_only_when_validation_shuffles(
    spark, tmp_path, small_tasks, configure, scratch_sizes, broadcast_bytes, copies
):
    configure({"spark.lectern.broadcastBytes": broadcast_bytes})
    valid_rows = [(p, "a") for p in PEOPLE] * 2 + [(None, None)]
    orphan_rows = [("stranger", "a"), ("stranger", "a"), (PEOPLE[0], "early")]
    talks = [_make_talk_row("a"), _make_talk_row("early", BASE_DATE)]
    tables = {
        "conf_events": [("fair", JUNE, JUNE)],
        "talks": talks,
        "attendance": valid_rows + orphan_rows,
    }
    store = loading.load_export(
        spark, _make_export(spark, tmp_path, **tables).folder, tmp_path / "store"
    )
    assert_same_rows(store.tables().attendance, valid_rows)
    assert_same_rows(
        store.read("load_summary")
        .filter("table_name = 'attendance'")
        .drop("table_name"),
        [("loaded", len(valid_rows)), ("missing_parent", len(orphan_rows))],
    )
    assert store.read("refused_rows").filter(
        "table_name = 'attendance'"
    ).count() == len(orphan_rows)
    assert sum(size >= len(valid_rows) for size in scratch_sizes) == copies


def test_load_shuffles_logins_once_for_all_foreign_keys(
    spark, tmp_path, small_tasks, moved
):
    valid_login = PEOPLE[0]
    tables = {
        "conf_events": [("fair", JUNE, JUNE)],
        "talks": [_make_talk_row("a")],
        "registrations": [(valid_login, "fair"), ("stranger", "fair")],
        "attendance": [(valid_login, "a"), ("a", "a")],
        "ratings": [(valid_login, "a", 5)],
        "friend_requests": [
            (1, valid_login, PEOPLE[1]),
            (2, valid_login, "stranger"),
            (3, "ghost", valid_login),
        ],
    }
    store = loading.load_export(
        spark, _make_export(spark, tmp_path, **tables).folder, tmp_path / "store"
    )
    assert_same_rows(
        store.read("load_summary").filter("outcome = 'missing_parent'").drop("outcome"),
        [("registrations", 1), ("attendance", 1), ("friend_requests", 2)],
    )
    # Checking for duplicate logins takes one additional shuffle.
    assert moved["shuffled"] < 3 * len(PEOPLE)
