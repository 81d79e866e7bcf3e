"""Test the file-based batch jobs: outputs, reruns and redaction of sensitive data."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from lectern.graph.friendships import friends_of
from lectern.jobs import loading
from lectern.plans import interfaces, sql, stores
from lectern.sources.exports import STATE_TABLES, Export
from lectern.sources.store import Store
from tests import made_up
from tests.line_by_line import ReferenceSite, to_reply_value
from tests.made_up import BASE_DATE, SECRET
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    collect_rows,
    run_sql,
    read_table_rows,
)


def _expected_friend_changes(old_site, new_site):
    def count_added_rows(table, before, after):
        return (
            Counter(after.tables()[table]) - Counter(before.tables()[table])
        ).items()

    return [
        *(
            ("friendship_added", *pair, n)
            for pair, n in count_added_rows("friendships", old_site, new_site)
        ),
        *(
            ("pending_added", *pair, n)
            for pair, n in count_added_rows("pending_requests", old_site, new_site)
        ),
        *(
            ("pending_removed", *pair, n)
            for pair, n in count_added_rows("pending_requests", new_site, old_site)
        ),
    ]


def test_applies_new_commands_to_sample_site(spark, small_site):
    reference = ReferenceSite(
        {name: read_table_rows(small_site, name) for name in STATE_TABLES}
    )
    reference.run(read_table_rows(small_site, "new_commands"))
    combined_df = stores.apply_new_commands(spark, small_site)
    assert "pssw" not in combined_df.columns
    expected_counts = [(name, len(rows)) for name, rows in reference.tables().items()]
    assert_same_rows(combined_df.groupBy("table_name").count(), expected_counts)


def test_load_keeps_first_valid_row_per_key(spark, tmp_path):
    later_date = BASE_DATE + timedelta(days=9)

    def make_talk_row(title, start_ts):
        return "t", title, start_ts, 1, "ann", "e", BASE_DATE, "accepted"

    tables = dict.fromkeys(STATE_TABLES, []) | {
        "users": [("ann", "0", "admin"), ("ann", "2", "usr"), ("ann", "1", "org")] * 2,
        "conf_events": [("e", BASE_DATE, BASE_DATE), ("e", BASE_DATE, later_date)],
        "talks": [
            make_talk_row("outside", later_date),
            make_talk_row("wins", BASE_DATE),
            make_talk_row("later", BASE_DATE),
        ],
        "attendance": [("ann", "t")] * 2,
    }
    store = loading.load_export(
        spark, made_up.write_export(tmp_path, tables), tmp_path / "store"
    )
    deduplicated = {
        "users": [("ann", "2", "usr")],
        "talks": [make_talk_row("wins", BASE_DATE)],
    }
    deduplicated["conf_events"] = tables["conf_events"][:1]
    assert_same_tables(store.tables(), ReferenceSite(tables | deduplicated).tables())
    duplicate_counts_df = (
        store.read("load_summary").filter("outcome = 'duplicate_key'").drop("outcome")
    )
    assert_same_rows(
        duplicate_counts_df, [("users", 3), ("conf_events", 1), ("talks", 1)]
    )


def test_reloading_loaded_tables_rejects_no_rows(spark, odd_site, tmp_path):
    exported = Export(spark, odd_site).exported_tables()
    exported["users"] = exported["users"].union(
        made_up.make_dataframe(spark, "users", [("x", None, "usr")])
    )
    first_store = loading.validate_and_load(exported, tmp_path / "first")
    rejected_rows = collect_rows(
        first_store.read("refused_rows").filter("table_name = 'users'"),
        "outcome",
        "row",
    )
    assert ("bad_value", '{"login":"x","role":"usr"}') in rejected_rows
    assert not any("pssw" in row for _, row in rejected_rows)
    loaded = {
        name: Store(spark, tmp_path / "first").read(name) for name in STATE_TABLES
    }
    second_store = loading.validate_and_load(loaded, tmp_path / "second")
    assert_same_rows(
        second_store.read("load_summary"),
        first_store.read("load_summary").filter("outcome = 'loaded'"),
    )


def test_json_export_preserves_results(spark, odd_site):
    unlimited_query = sql.statements()["abandoned_talks"].replace(
        "QUALIFY pos <= 100", "ORDER BY pos"
    )
    ranking = run_sql(odd_site, unlimited_query)
    columns = ranking.columns[1:]
    records = [
        {name: to_reply_value(name, value) for name, value in zip(columns, row[1:])}
        for row in ranking.fetchall()
    ]
    exported_df = interfaces.results_to_json(spark, odd_site)
    actual = [
        (*row[:-1], list(json.loads(row[-1]).items()))
        for row in collect_rows(exported_df)
    ]
    assert_same_rows(
        actual, [(*record.values(), list(record.items())) for record in records]
    )
    output_dir = Path(exported_df.inputFiles()[0].removeprefix("file://")).parents[1]
    (reply_file,) = (output_dir / "reply").glob("part-*")
    assert json.loads(reply_file.read_bytes()) == {
        "status": "OK",
        "data": records[:100],
    }
