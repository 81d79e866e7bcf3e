"""Audit reports for a replayed log. None of the outputs expose credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.commands import protocol, talks
from lectern.commands.outcomes import CREATES_KEY, KEY_EXISTED, STATUS
from lectern.commands.replay import Replay
from lectern.functions.times import seconds_between
from lectern.operators.joins import join_aggregate, union_all
from lectern.operators.ordered import with_window_columns


def authorized_commands(replay: Replay) -> DataFrame:
    """Return, for each known command, whether its caller had the required role at that point."""
    known_calls = replay.calls.filter(protocol.IS_KNOWN)
    return known_calls.selectExpr("seq", "command", "caller", "authorized AS passed")


def organizers(replay: Replay) -> DataFrame:
    """Return the new organizer accounts with the number of participants each has ``enrolled``."""
    enrolment_counts = replay.new_users.groupBy(F.expr("created_by AS login")).count()
    with_counts = replay.new_users.filter("role = 'org'").join(
        enrolment_counts, "login", "left"
    )
    return with_counts.selectExpr(
        "login", "created_seq", "coalesce(count, 0) AS enrolled"
    )


def talk_command_cases(replay: Replay) -> DataFrame:
    """Return the case (see ``lectern.commands.talks``) and status of each admitted talk command."""
    return replay.talk_cases.selectExpr(
        "seq", "command", "talk_id", "talk_case", f"{STATUS} AS status"
    )


def talk_decisions(replay: Replay, status: str) -> DataFrame:
    """Return the commands that set an existing talk to ``status``, flagging final decisions."""
    decisions = talks.filter_decisions(replay.talk_cases)
    last_seqs = decisions.groupBy("talk_id").agg(F.expr("max(seq) AS last_seq"))
    matching = join_aggregate(
        decisions.filter(F.col("new_status") == status), last_seqs, "talk_id"
    )
    return matching.selectExpr(
        "seq", "command", "talk_id", "login AS decided_by", "seq = last_seq AS is_final"
    )


def talk_status_history(replay: Replay) -> DataFrame:
    """Return one row per talk and contiguous status period (SCD Type 2).

    The current period has a null ``to_seq``.
    """
    status_updates = replay.talk_cases.filter("new_status IS NOT NULL").selectExpr(
        "talk_id",
        "new_status AS status",
        "seq AS from_seq",
        "ingest_ts AS from_ts",
        "login AS changed_by",
    )
    with_previous = with_window_columns(
        status_updates, ["talk_id"], ["from_seq"], previous={"before": "status"}
    )
    periods = with_window_columns(
        with_previous.filter("NOT status <=> before"),
        ["talk_id"],
        ["from_seq"],
        totals={"version": "1"},
        following={"to_seq": "from_seq"},
    )
    return periods.select(
        "talk_id", "version", "status", "from_seq", "to_seq", "from_ts", "changed_by"
    )


def duplicate_keys(replay: Replay) -> DataFrame:
    """Return commands that failed because their login, event name or talk id already existed."""
    is_duplicate = f"{CREATES_KEY} AND created_seq < seq"
    duplicates_by_table = {
        "users": replay.user_calls.filter(is_duplicate),
        "conf_events": replay.event_calls.filter(is_duplicate),
        "talks": replay.talk_cases.filter("talk_case = 'b'").withColumnRenamed(
            "talk_id", "key"
        ),
    }
    return union_all(
        calls.selectExpr(
            "seq",
            "command",
            f"'{table}' AS table_name",
            "key AS key_value",
            "created_seq AS first_seq",
        )
        for table, calls in duplicates_by_table.items()
    )


def dangling_commands(replay: Replay) -> DataFrame:
    """Return commands that referenced a missing user, event or talk, with any later creation seq."""
    cases = replay.talk_cases
    lookups = [
        (replay.audience_calls, "talk", "key", "created_seq"),
        (replay.event_calls, "eventname", "key", "created_seq"),
        (replay.user_calls, "login2", "key", "created_seq"),
        (cases.filter("talk_case = 'f'"), "eventname", "event_id", "event_seq"),
        (
            cases.filter("talk_case IN ('a', 'e')"),
            "speakerlogin",
            "other_login",
            "speaker_seq",
        ),
    ]
    references = union_all(
        calls.selectExpr(
            "seq",
            "command",
            f"'{argument}' AS argument",
            f"{key_column} AS missing_key",
            f"{created_seq_column} AS created_seq",
        )
        for calls, argument, key_column, created_seq_column in lookups
    )
    return references.filter(f"NOT {CREATES_KEY} AND NOT {KEY_EXISTED}")


def proposal_decision_times(replay: Replay) -> DataFrame:
    """Return each proposal's first decision, who made it and the wait time.

    Wait time is measured between ingest timestamps, so late-arriving lines can make it negative.
    """
    proposals = replay.talk_cases.filter("talk_case = 'h'").selectExpr(
        "talk_id", "login AS speaker", "ingest_ts AS proposed_ts"
    )
    decisions = (
        talks.filter_decisions(replay.talk_cases)
        .groupBy("talk_id")
        .agg(
            F.expr(
                "min_by(struct(talk_case, new_status, login, ingest_ts), seq) AS first"
            ),
            F.expr("max_by(new_status, seq) AS last_status"),
        )
    )
    decision_expr = (
        "if(first.talk_case = 'i', 'accepted_by_reproposal', first.new_status)"
    )
    return proposals.join(decisions, "talk_id", "left").select(
        "talk_id",
        "speaker",
        "proposed_ts",
        F.expr(f"coalesce({decision_expr}, 'pending') AS decision"),
        F.expr("first.login AS decided_by"),
        seconds_between("proposed_ts", "first.ingest_ts")
        .cast("double")
        .alias("wait_seconds"),
        F.expr("coalesce(last_status, 'proposed') AS final_status"),
    )


def failed_login_bursts(
    replay: Replay, max_gap: int = 600, min_failures: int = 5
) -> DataFrame:
    """Sessionize each login's unauthorized commands into bursts with gaps up to ``max_gap`` seconds.

    Bursts suggest password guessing or broken clients. They are based on ingest time, not log
    order, and an intervening successful command does not end a burst.
    """
    # Failures in one ``max_gap``-second bucket always belong to the same burst, so pre-aggregate.
    seconds_since_midnight = (
        "hour(ingest_ts) * 3600 + minute(ingest_ts) * 60 + second(ingest_ts)"
    )
    time_bucket = F.expr(
        f"struct(date(ingest_ts), ({seconds_since_midnight}) DIV {max_gap}) AS slot"
    )
    failures = (
        replay.calls.filter("caller IS NOT NULL AND NOT authorized")
        .groupBy("caller", time_bucket)
        .agg(
            *_time_range_aggs("ingest_ts", "ingest_ts"), F.expr("count(*) AS failures")
        )
        .drop("slot")
    )
    with_gaps = with_window_columns(
        failures, ["caller"], ["first_ts"], previous={"before": "last_ts"}
    )
    with_gaps = with_gaps.withColumn("gap", seconds_between("before", "first_ts"))
    bursts = with_window_columns(
        with_gaps,
        ["caller"],
        ["first_ts"],
        totals={"run": f"if(gap <= {max_gap}, 0, 1)"},
    )
    return (
        bursts.groupBy("caller", "run")
        .agg(
            *_time_range_aggs("first_ts", "last_ts"),
            F.expr("sum(failures) AS failures"),
        )
        .filter(f"failures >= {min_failures}")
        .drop("run")
    )


def _time_range_aggs(start_column: str, end_column: str) -> tuple[Column, Column]:
    return F.expr(f"min({start_column}) AS first_ts"), F.expr(
        f"max({end_column}) AS last_ts"
    )
