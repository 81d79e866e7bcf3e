from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from threading import Lock
from urllib.parse import urlparse

import pytest
from pyarrow.dataset import dataset

from lectern.session import start_session
from lectern.sources import scratch
from tests import made_up
from tests.support import collect_row_metrics


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "2g",
        # Hadoop spawns a process for every local file it writes; vfork reduces that overhead.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.buffer.pageSize": "1m",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("lectern-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the code paths for large datasets."""
    configure(
        {
            "spark.lectern.singleTaskRows": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def scratch_sizes(monkeypatch):
    """Record the row count of each intermediate table written during a test."""
    row_counts, write_table = [], scratch.write_table

    def write_and_count(df, path):
        table = write_table(df, path)
        row_counts.append(dataset(urlparse(path).path).count_rows())
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    return row_counts


@pytest.fixture
def moved(monkeypatch):
    """Sum ``collect_row_metrics`` over all intermediate tables written during a test."""
    totals = Counter()
    write_table = scratch.write_table
    lock = Lock()

    def write_and_record_metrics(df, path):
        table = write_table(df, path)
        with lock:
            totals.update(collect_row_metrics(df))
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_record_metrics)
    return totals


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample exports")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_site() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_site() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return made_up.write_export(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=1)
    )
