"""Tests that streaming matches batch results across micro-batch boundaries, stops and restarts."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lectern.plans import sql
from lectern.sources.exports import Export
from lectern.sources.store import Store
from lectern.streaming import boards
from lectern.streaming.batches import read_file_stream, run_available_now
from lectern.streaming.commands import stream_command_traffic, stream_ingest
from lectern.streaming.friendships import stream_friendships
from tests import made_up
from tests.line_by_line import COMMANDS, convert, decode
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


class StreamingHarness:
    """Writes rows to source files and restarts a streaming job after each batch of input."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.targets = (str(folder / "store"), str(folder / "checkpoint"))
        self._files = 0

    def deliver(self, table, rows):
        self._files += 1
        rows = random.Random(self._files).sample(rows, len(rows))
        made_up.write_file(self.folder / table / f"{self._files}.parquet", table, rows)

    def stream(self, table):
        return read_file_stream(self.spark, table, self.folder / table)

    @property
    def store(self):
        return Store(self.spark, self.targets[0])

    def crash(self, job, after_commit):
        """Inject a failure just before or just after the job commits the pending micro-batch."""
        original_commit = Store.commit

        def failing_commit(*args, **kwargs):
            if after_commit:
                original_commit(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        with self.monkeypatch.context() as patch:
            patch.setattr(Store, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_available_now(job())

    def feed(self, job, **tables):
        """Run the job over the tables in three batches and return the store.

        The second batch fails after the store commit but before the checkpoint commit.
        """
        for i in range(3):
            for table, rows in tables.items():
                self.deliver(table, rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3])
            if i == 1:
                self.crash(job, after_commit=True)
            else:
                run_available_now(job())
        run_available_now(job())
        return self.store


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamingHarness(spark, tmp_path, monkeypatch)


def test_friendships_are_emitted_exactly_once_in_originating_batch(rig, odd_site):
    requests = sorted(read_table_rows(odd_site, "friend_requests"))
    store = rig.feed(
        lambda: stream_friendships(rig.stream("friend_requests"), *rig.targets),
        friend_requests=requests,
    )
    expected = run_sql(odd_site, sql.statements()["mutual_friendships"]).fetchall()
    assert any(user1 == user2 for user1, user2, _ in expected)
    assert_same_rows(store.read("friendships"), expected)
    first_batch = [row for row in expected if row[2] < requests[len(requests) // 3][0]]
    assert_same_rows(Store(rig.spark, store.folder, 1).read("friendships"), first_batch)


def test_command_traffic(rig):
    log = made_up.generate_random_log(seed=2, length=600)
    counts = defaultdict(Counter)
    for _, timestamp, line in log:
        name, arguments = decode(line) or ("(malformed)", None)
        required_fields = COMMANDS[name].required if name in COMMANDS else ()
        label = name if name in COMMANDS or arguments is None else "(unknown)"
        is_invalid = any(
            convert(key, arguments.get(key)) is None for key in required_fields
        )
        counts[timestamp.replace(minute=0, second=0, microsecond=0), label].update(
            lines=1, bad=int(is_invalid)
        )
    store = rig.feed(
        lambda: stream_command_traffic(rig.stream("new_commands"), *rig.targets),
        new_commands=log[:10] + log + log[190:260],
    )
    assert_same_rows(
        store.read("traffic"),
        [(*key, n["lines"], n["bad"]) for key, n in counts.items()],
    )


def test_most_popular_talks(spark, rig, odd_site):
    talks_df = Export(spark, odd_site).talks
    store = rig.feed(
        lambda: boards.stream_most_popular_talks(
            rig.stream("attendance"), talks_df, *rig.targets
        ),
        attendance=read_table_rows(odd_site, "attendance"),
    )
    leaderboard_sql = """
        WITH sizes AS (
            SELECT start_ts::DATE AS day, talk_id, count(DISTINCT user_id) AS n
            FROM talks JOIN attendance USING (talk_id) WHERE status = 'accepted' GROUP BY ALL)
        SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, talk_id) AS pos, talk_id, n
        FROM sizes WHERE n > 0 QUALIFY pos <= 10"""
    assert_same_rows(store.read("board"), run_sql(odd_site, leaderboard_sql).fetchall())


def test_ledger_compaction_preserves_data_skipping_by_day(
    spark, rig, monkeypatch, as_if_large
):
    monkeypatch.setattr("lectern.sources.store.PARTS_PER_GENERATION", 3)
    start_times = [made_up.BASE_DATE + timedelta(days=n) for n in range(40)]
    talk_rows = [
        (str(n), "", start, 1, "s", None, start, "accepted")
        for n, start in enumerate(start_times)
    ]
    talks_df = made_up.make_dataframe(spark, "talks", talk_rows)
    for user_id in "abc":
        rig.deliver("attendance", [(user_id, str(n)) for n in range(40)])
    attendance_stream = read_file_stream(
        spark, "attendance", rig.folder / "attendance", files_per_batch=1
    )
    run_available_now(
        boards.stream_most_popular_talks(attendance_stream, talks_df, *rig.targets)
    )
    days_per_file = [
        pq.read_table(file)["day_number"]
        for file in rig.store.read("ledger").inputFiles()
    ]
    assert len(days_per_file) == 4 and all(
        len(days.unique()) <= 12 for days in days_per_file
    )
    assert set(collect_rows(rig.store.read("board"), "attendees")) == {(3,)}


def test_best_talks(spark, rig, odd_site):
    site = Export(spark, odd_site)
    store = rig.feed(
        lambda: boards.stream_best_talks(
            rig.stream("ratings"),
            rig.stream("attendance"),
            site.talks,
            site.users,
            *rig.targets,
        ),
        ratings=read_table_rows(odd_site, "ratings"),
        attendance=read_table_rows(odd_site, "attendance"),
    )
    scores_sql = """
        WITH grades AS (
            SELECT talk_id, grade, user_id IN (SELECT login FROM users WHERE role = 'org')
                OR user_id IN (SELECT user_id FROM attendance WHERE talk_id = r.talk_id) AS counts
            FROM ratings r JOIN talks USING (talk_id)
            WHERE status = 'accepted' AND grade IS NOT NULL)
        SELECT talk_id, count(*), avg(grade), count(*) FILTER (counts), avg(grade) FILTER (counts)
        FROM grades GROUP BY talk_id"""
    assert_same_rows(store.read("scores"), run_sql(odd_site, scores_sql).fetchall())


def test_absentee_count(spark, rig, odd_site):
    talks_df = Export(spark, odd_site).talks
    store = rig.feed(
        lambda: boards.stream_absentee_count(
            rig.stream("registrations"),
            rig.stream("attendance"),
            talks_df,
            *rig.targets,
        ),
        registrations=read_table_rows(odd_site, "registrations"),
        attendance=read_table_rows(odd_site, "attendance"),
    )
    counts_sql = f"""
        SELECT talk, event, count(DISTINCT user_id), count(DISTINCT user_id) - absent, absent
        FROM ({sql.statements()["absentee_count"]}) JOIN talks ON talk = talk_id
        LEFT JOIN registrations r ON r.event_id = event
        WHERE status = 'accepted' AND event IS NOT NULL
        GROUP BY talk, event, absent"""
    assert_same_rows(store.read("absentees"), run_sql(odd_site, counts_sql).fetchall())
