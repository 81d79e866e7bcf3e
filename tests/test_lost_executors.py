"""Test that results stay correct when simulated executor loss repeatedly drops shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from lectern.plans import sql
from lectern.plans.catalog import standard_plans
from tests.line_by_line import ReferenceSite
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per new job, and assert that a stage was retried."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def drop_shuffle_output():
        while not stop_event.wait(0.002):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.update(new_jobs)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    stages = (
        tracker.getStageInfo(s)
        for job in affected_jobs
        for s in tracker.getJobInfo(job).stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)


@pytest.fixture(autouse=True)
def more_tasks_than_cores(as_if_large, configure):
    """Use more partitions than cores so that queued tasks hit shuffle fetch failures."""
    configure({"spark.sql.shuffle.partitions": "12"})


@pytest.mark.parametrize("name", ["day_plan", "best_talks_attendees", "similar_talks"])
def test_reports_recover_from_lost_shuffle_output(spark, small_site, name):
    with losing_shuffle_output(spark):
        rows = collect_rows(standard_plans()[name](spark, small_site))
    assert_same_rows(rows, run_sql(small_site, sql.statements()[name]).fetchall())


def test_answers_recover_from_lost_shuffle_output(spark, small_site):
    with losing_shuffle_output(spark):
        rows = collect_rows(standard_plans()["answer_best_talks"](spark, small_site))
    answers = (
        ReferenceSite()
        .run(read_table_rows(small_site, "command_log"))
        .answers["best_talks"]
    )
    assert_same_rows(
        rows, [(seq, *row) for seq, answer in answers.items() for row in answer]
    )
