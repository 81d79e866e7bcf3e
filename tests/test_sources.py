"""Tests for raw log files, versioned stores and scratch tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lectern.schema import COLUMNS
from lectern.sources import scratch
from lectern.sources import store as store_module
from lectern.sources.store import Amendment, Store
from tests.support import assert_same_rows, collect_rows


def test_missing_store_returns_eight_empty_tables(spark, tmp_path):
    tables = Store(spark, tmp_path / "nothing").tables().by_name()
    assert len(tables) == 8
    for name, df in tables.items():
        assert dict(df.dtypes) == COLUMNS[name] and df.isEmpty()


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    initial_store = Store(spark, tmp_path).commit(
        {"a": spark.range(2), "b": spark.range(1)}, mark=1
    )
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('stopped midway')) AS id"
    )
    with pytest.raises(Exception, match="stopped midway"):
        initial_store.commit({"a": spark.range(5), "b": failing_df}, mark=2)
    current_store = Store(spark, tmp_path)
    assert (
        current_store.version,
        current_store.marks,
        current_store.read("a").count(),
    ) == (1, {"mark": 1}, 2)
    assert len(current_store.unused_parts()) == 2


def test_commit_on_stale_version_is_rejected(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    stale_store.commit(writer="first")
    with pytest.raises(FileExistsError):
        stale_store.commit(writer="second")
    assert Store(spark, tmp_path).marks == {"writer": "first"}


def test_appended_parts_are_compacted_and_old_versions_stay_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_GENERATION", 3)
    for n in range(10):
        store = Store(spark, tmp_path).commit(
            append={"numbers": spark.range(n, n + 1, 1, 1)}
        )
    assert sorted(collect_rows(store.read("numbers"))) == [(n,) for n in range(10)]
    assert len(store.read("numbers").inputFiles()) == 2
    assert Store(spark, tmp_path, version=5).read("numbers").count() == 5


def test_upserts_and_deletes_are_merged_on_read_until_compaction(spark, tmp_path):
    def commit_amendment(store, keys, value, is_delete=False):
        changes_df = spark.createDataFrame(
            [(key, value) for key in keys], "key long, value string"
        )
        return store.commit(amend={"table": Amendment(changes_df, ["key"], is_delete)})

    store = commit_amendment(Store(spark, tmp_path), [None, 1, *range(30)], "first")
    store = commit_amendment(
        commit_amendment(store, [None, 1, 2], "second"), [2, 2, 99], "third"
    )
    store = commit_amendment(store, [3], None, is_delete=True)
    upserted = [
        (None, "second"),
        (1, "second"),
        (2, "third"),
        (2, "third"),
        (99, "third"),
    ]
    assert_same_rows(
        store.read("table"), upserted + [(n, "first") for n in (0, *range(4, 30))]
    )
    assert store.unused_parts() == []

    store = commit_amendment(store, [0, *range(4, 30)], None, is_delete=True)
    assert_same_rows(store.read("table"), upserted)
    assert len(store.unused_parts()) == 5


def test_scratch_cleanup_preserves_job_result(spark):
    scratch_dirs = []

    @scratch.freeing_scratch
    def job(spark):
        scratch_dirs.append(_get_source_dir(df := scratch.materialize(spark.range(3))))
        return df

    assert job(spark).count() == 3 and not scratch_dirs[0].exists()


def _get_source_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_dir = _get_source_dir(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        inner_dir = _get_source_dir(scratch.materialize(spark.range(1)))
        output_dir = _get_source_dir(
            scratch.write_table(spark.range(1), scratch.new_folder(spark, "kept"))
        )
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and output_dir.exists() and not inner_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "output"
        )
