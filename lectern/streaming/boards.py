"""Streaming per-talk metrics over out-of-order check-ins, registrations and grades.

A row's effect on a metric depends on the same user's earlier rows: a check-in counts once, and a
grade counts as an attendee's only after the check-in. The matching row may arrive arbitrarily
late, so state cannot expire, and a stream-stream join would keep the whole input on the
executors. These jobs instead append processed rows to a *ledger* table in their store.

Each micro-batch is aggregated, its keys are looked up in the ledger, and the resulting deltas are
added to per-talk counters. Ledger rows carry the day of their talk or event, so a batch reads only
the affected days. Only changed counters and leaderboard rows are written, in the same commit as
the ledger. ``talks`` and ``users`` are static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lectern.functions.conditions import isin_sql
from lectern.operators.joins import broadcast_bytes, join_aggregate, union_all
from lectern.operators.ordered import first_rows
from lectern.reports.measures import accepted
from lectern.sources.scratch import materialize, materialize_with_metrics
from lectern.sources.store import Amendment, Store
from lectern.sources.totals import added_up
from lectern.streaming.batches import build_store_writer

_DAY = "unix_date(CAST(start_ts AS date))"
_ATTENDANCE_KEYS = ["talk_id", "user_id"]
_REGISTRATION_KEYS = ["event_id", "user_id"]


def _union_with_ledger(store: Store, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Union ``batch`` (``is_new`` true) with the ledger rows for its keys (``is_new`` false).

    If the batch is too large to broadcast, all ledger rows for its days are included. A semi join
    would shuffle both sides before the aggregation, after which unmatched rows are dropped anyway.
    """
    key_bytes = f"coalesce(sum(32 + octet_length({' || '.join(keys)})), 0)"
    batch, metrics = materialize_with_metrics(
        batch, days="collect_set(day_number)", bytes=key_bytes
    )
    flagged_batch = batch.selectExpr("*", "true AS is_new")
    if not store.has("ledger"):
        return flagged_batch
    ledger = store.read("ledger").filter(isin_sql("day_number", metrics["days"]))
    if metrics["bytes"] <= broadcast_bytes(store.spark):
        ledger = ledger.join(F.broadcast(batch), keys, "left_semi")
    return flagged_batch.unionByName(ledger.selectExpr("*", "false AS is_new"))


def _distinct_new_rows(combined: DataFrame) -> DataFrame:
    """Return the distinct batch rows that are not yet in the ledger."""
    grouped = combined.groupBy(*combined.drop("is_new").columns)
    return materialize(grouped.agg(F.expr("min(is_new) AS is_new")).filter("is_new"))


def _commit_metrics(
    store: Store, df: DataFrame, amendments: dict[str, Amendment], marks: dict
) -> None:
    """Commit the metric ``amendments`` and append the new rows of ``df`` to the ledger."""
    entries = df.filter("is_new").drop("is_new").sortWithinPartitions("day_number")
    sort_columns = "day_number", "user_id", "talk_id"
    store.commit(
        append={"ledger": entries}, amend=amendments, sort_by=sort_columns, **marks
    )


def stream_most_popular_talks(
    attendance: DataFrame,
    talks: DataFrame,
    store_folder: str,
    checkpoint_folder: str,
    limit: int = 10,
) -> DataStreamWriter:
    """Maintain the ``board`` table: each day's top accepted talks by distinct attendee count."""
    schedule = accepted(talks).selectExpr("talk_id", f"{_DAY} AS day_number")

    def commit(store: Store, batch: DataFrame, **marks: str) -> None:
        check_ins = _distinct_new_rows(
            _union_with_ledger(
                store, batch.distinct().join(schedule, "talk_id"), _ATTENDANCE_KEYS
            )
        )
        deltas = check_ins.selectExpr(
            "date_from_unix_date(day_number) AS day", "talk_id", "1L AS attendees"
        )
        attendee_counts = added_up(store, "audiences", deltas, ["day", "talk_id"])
        # Counts never decrease, so only the previous top N and updated talks can be in the top N.
        candidates = attendee_counts.rows
        if store.has("board"):
            previous_top = store.read_keys(
                "board", candidates.select("day").distinct()
            ).drop("pos")
            candidates = candidates.unionByName(
                previous_top.join(candidates, "talk_id", "left_anti")
            )
        top = first_rows(candidates, ["day"], [F.desc("attendees"), "talk_id"], limit)
        board = Amendment(top.select("day", "pos", "talk_id", "attendees"), ["day"])
        _commit_metrics(
            store, check_ins, {"audiences": attendee_counts, "board": board}, marks
        )

    return build_store_writer(
        attendance.dropna(), store_folder, checkpoint_folder, commit
    )


def stream_best_talks(
    ratings: DataFrame,
    attendance: DataFrame,
    talks: DataFrame,
    users: DataFrame,
    store_folder: str,
    checkpoint_folder: str,
) -> DataStreamWriter:
    """Maintain the ``scores`` table: average grades overall and from attendees and organizers."""
    schedule = accepted(talks).selectExpr("talk_id", f"{_DAY} AS day_number")
    organizers = users.filter("role = 'org'").selectExpr(
        "login AS user_id", "true AS organizes"
    )

    def commit(store: Store, batch: DataFrame, **marks: str) -> None:
        interactions = batch.groupBy(*_ATTENDANCE_KEYS).agg(
            F.expr("max(grade IS NULL) AS came"),
            F.expr("count(grade) AS grades"),
            F.expr("sum(grade) AS points"),
        )
        combined = _union_with_ledger(
            store, interactions.join(schedule, "talk_id"), _ATTENDANCE_KEYS
        )
        totals = added_up(
            store, "totals", _grade_deltas(combined, organizers), ["talk_id"]
        )
        scores = totals.rows.selectExpr(
            "talk_id",
            "grades",
            "points / grades AS avg_grade",
            "attendee_grades",
            "try_divide(attendee_points, attendee_grades) AS attendee_avg",
        )
        _commit_metrics(
            store,
            combined,
            {"totals": totals, "scores": Amendment(scores, totals.keys)},
            marks,
        )

    input_stream = union_all([ratings.filter("grade IS NOT NULL"), attendance.dropna()])
    return build_store_writer(input_stream, store_folder, checkpoint_folder, commit)


def _grade_deltas(combined: DataFrame, organizers: DataFrame) -> DataFrame:
    """Compute counter deltas per user and talk: the current contribution minus the previous one."""
    states = combined.groupBy(*_ATTENDANCE_KEYS).agg(
        F.expr("max(is_new) AS has_news"),
        F.expr("max(came) AS came"),
        F.expr("max(came AND NOT is_new) AS came_before"),
        F.expr("sum(grades) AS grades"),
        F.expr("sum(points) AS points"),
        F.expr("sum(if(is_new, 0, grades)) AS grades_before"),
        F.expr("sum(if(is_new, 0, points)) AS points_before"),
    )
    delta_exprs = []
    for name in ("grades", "points"):
        current = f"if(organizes OR came, {name}, 0)"
        previous = f"if(organizes OR came_before, {name}_before, 0)"
        delta_exprs += [
            f"{name} - {name}_before AS {name}",
            f"{current} - {previous} AS attendee_{name}",
        ]
    graded = states.filter("has_news AND grades > 0").join(
        organizers, "user_id", "left"
    )
    return graded.selectExpr("talk_id", *delta_exprs)


def stream_absentee_count(
    registrations: DataFrame,
    attendance: DataFrame,
    talks: DataFrame,
    store_folder: str,
    checkpoint_folder: str,
) -> DataStreamWriter:
    """Maintain the ``absentees`` table: registered, present and absent counts per accepted talk."""
    schedule = accepted(talks).filter("event_id IS NOT NULL")
    talk_events = schedule.select("talk_id", "event_id")
    event_start_days = schedule.groupBy("event_id").agg(
        F.expr(f"min({_DAY}) AS day_number")
    )
    talk_event_days = join_aggregate(talk_events, event_start_days, "event_id")

    def commit(store: Store, batch: DataFrame, **marks: str) -> None:
        # Rows with a null talk_id are registrations; check-ins get their event_id from the talk.
        check_ins = batch.select(*_ATTENDANCE_KEYS).join(talk_event_days, "talk_id")
        batch_registrations = join_aggregate(
            batch.filter("talk_id IS NULL"), event_start_days, "event_id"
        )
        changes = _turnout_changes(
            _union_with_ledger(
                store, batch_registrations.unionByName(check_ins), _REGISTRATION_KEYS
            )
        )
        new_registration_counts = (
            changes.filter("talk_id IS NULL").groupBy("event_id").count()
        )
        # Use a left join on the first batch to initialize a row for every talk.
        registration_deltas = join_aggregate(
            talk_events,
            new_registration_counts,
            "event_id",
            "inner" if store.version else "left",
        )
        registered_check_ins = changes.filter("talk_id IS NOT NULL AND signed_up")
        deltas = registration_deltas.selectExpr(
            *talk_events.columns,
            "count AS registered",
            "0L AS present",
            "count AS absent",
        ).union(
            registered_check_ins.selectExpr(*talk_events.columns, "0L", "1L", "-1L")
        )
        absentees = added_up(store, "absentees", deltas, talk_events.columns)
        _commit_metrics(
            store, changes.drop("signed_up"), {"absentees": absentees}, marks
        )

    input_stream = union_all([registrations.dropna(), attendance.dropna()])
    return build_store_writer(input_stream, store_folder, checkpoint_folder, commit)


def _turnout_changes(combined: DataFrame) -> DataFrame:
    """Return new registrations and check-ins, plus earlier check-ins of newly registered users.

    Rows are deduplicated, and ``signed_up`` flags whether the user is registered. This takes a
    single aggregation, and each user's collected sets are bounded by the event's number of talks.
    """
    user_states = combined.groupBy(*_REGISTRATION_KEYS, "day_number").agg(
        F.expr("min(is_new) FILTER (WHERE talk_id IS NULL) AS new_sign_up"),
        F.expr("collect_set(talk_id) FILTER (WHERE is_new) AS arrived"),
        F.expr("collect_set(talk_id) FILTER (WHERE NOT is_new) AS earlier"),
    )
    entries = user_states.selectExpr(
        *_REGISTRATION_KEYS,
        "day_number",
        "new_sign_up IS NOT NULL AS signed_up",
        """inline(array(
            (true AS is_new, array_except(arrived, earlier) AS talks),
            (true AS is_new, if(new_sign_up, array(string(NULL)), NULL) AS talks),
            (false AS is_new, if(new_sign_up, earlier, NULL) AS talks)))""",
    )
    return materialize(
        entries.selectExpr("* EXCEPT (talks)", "explode(talks) AS talk_id")
    )
