"""The life of a talk, as set operations over its ``talk``, ``proposal`` and ``reject`` commands.

=========  ====================  ==============================  ==========================
command    event argument        the talk id is new              the talk id is known
=========  ====================  ==============================  ==========================
talk       known, start inside   a: entered as accepted          b: fails, duplicate id
talk       known, start outside  c: fails                        d: only the grade is kept
talk       empty                 e: entered as accepted          g: becomes accepted
talk       unknown               f: fails                        g: becomes accepted
proposal                         h: entered as proposed          i: becomes accepted
reject                           k: does nothing                 j: becomes rejected
=========  ====================  ==============================  ==========================

A talk is created by the earliest command that would succeed as a, e or h if its id were new.
That command fixes every column but the status, and makes the id known to all later commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import hide_partitioning, join_nullable_key
from lectern.operators.ordered import first_row_per_key
from lectern.schema import GRADE_IN_RANGE
from lectern.sources.scratch import materialize

TALK_COMMANDS = ("talk", "proposal", "reject")

_CASE_IF_NEW = """CASE WHEN command = 'proposal' THEN 'h'
                       WHEN command = 'reject' THEN 'k'
                       WHEN event_id IS NULL THEN 'e'
                       WHEN NOT coalesce(event_seq < seq, false) THEN 'f'
                       WHEN start_ts BETWEEN event_begin AND event_end THEN 'a'
                       ELSE 'c' END"""

_CASE_IF_EXISTS = """CASE case_if_new WHEN 'a' THEN 'b' WHEN 'c' THEN 'd' WHEN 'h' THEN 'i'
                                     WHEN 'k' THEN 'j' ELSE 'g' END"""

_NEW_STATUS = """CASE WHEN error IS NOT NULL THEN NULL
                      WHEN talk_case IN ('a', 'e', 'g', 'i') THEN 'accepted'
                      WHEN talk_case = 'h' THEN 'proposed'
                      WHEN talk_case = 'j' THEN 'rejected' END"""


def _error_sql(case: str) -> str:
    """Why a command in the given case fails; null if it succeeds."""
    return f"""CASE WHEN {case} = 'b' THEN 'duplicate_key'
                    WHEN {case} = 'c' THEN 'outside_event'
                    WHEN {case} = 'f' THEN 'unknown_event'
                    WHEN {case} IN ('a', 'e') AND NOT coalesce(speaker_seq < seq, false)
                        THEN 'unknown_user'
                    WHEN NOT {GRADE_IN_RANGE} THEN 'grade_out_of_range' END"""


def build_talk_attempts(
    calls: DataFrame, events: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``case_if_new``, and when the named event and speaker were created, if ever."""
    windows = events.selectExpr(
        "event_id",
        "begin_ts AS event_begin",
        "end_ts AS event_end",
        "created_seq AS event_seq",
    )
    speakers = accounts.selectExpr("login AS other_login", "created_seq AS speaker_seq")
    placed = join_nullable_key(calls, windows, "event_id", spread="seq")
    return join_nullable_key(placed, speakers, "other_login", spread="seq").selectExpr(
        "seq",
        "ingest_ts",
        "command",
        "login",
        "talk_id",
        "title",
        "start_ts",
        "room",
        "grade",
        "other_login",
        "speaker_seq",
        "event_id",
        "event_seq",
        f"{_CASE_IF_NEW} AS case_if_new",
    )


def entered_talks(attempts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The ``stored`` talks and the new ones, each with the status it had before any decision."""
    would_create = (
        f"case_if_new IN ('a', 'e', 'h') AND {_error_sql('case_if_new')} IS NULL"
    )
    entries = attempts.filter(would_create).selectExpr(
        "talk_id",
        "title",
        "start_ts",
        "room",
        "coalesce(other_login, login) AS speaker",
        "event_id",
        "ingest_ts AS register_ts",
        "if(command = 'talk', 'accepted', 'proposed') AS status",
        "seq AS created_seq",
    )
    if stored is not None:
        entries = entries.unionByName(stored)
    return first_row_per_key(entries, "talk_id", "created_seq")


def classify_attempts(attempts: DataFrame, entered: DataFrame) -> DataFrame:
    """Add ``talk_case``, the ``error`` of a failed command and the ``new_status`` it sets."""
    talk_case = f"if(created_seq < seq, {_CASE_IF_EXISTS}, case_if_new)"
    dated = attempts.join(entered.select("talk_id", "created_seq"), "talk_id", "left")
    return (
        hide_partitioning(dated, "talk_id")
        .withColumn("talk_case", F.expr(talk_case))
        .withColumn("error", F.expr(_error_sql("talk_case")))
        .withColumn("new_status", F.expr(_NEW_STATUS))
    )


def filter_decisions(cases: DataFrame) -> DataFrame:
    """The successful commands that accept or reject a talk that already exists."""
    return cases.filter("created_seq < seq AND new_status IS NOT NULL")


def with_final_status(talks: DataFrame, cases: DataFrame) -> DataFrame:
    """Set each talk's ``status`` by its last decision, keeping the former as ``old_status``."""
    accepted = F.expr("max_by(new_status = 'accepted', seq) AS accepted")
    # With its size known, a small batch of decisions causes no shuffle of all stored talks.
    last = materialize(filter_decisions(cases).groupBy("talk_id").agg(accepted))
    status = "CASE accepted WHEN true THEN 'accepted' WHEN false THEN 'rejected' ELSE status END"
    decided = talks.join(last, "talk_id", "left")
    updated = decided.withColumns(
        {"status": F.expr(status), "old_status": F.col("status")}
    )
    return updated.drop("accepted")
