"""The outcome of each log line. Reasons name a rule or an argument and never include a value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lectern.commands import protocol
from lectern.commands.decode import INVALID_ARGUMENTS_SQL
from lectern.operators.joins import union_all
from lectern.schema import GRADE_IN_RANGE

# Predicates for a call that has been joined to the ``created_seq`` of the key it references.
CREATES_KEY = "command IN ('organizer', 'user', 'event')"
KEY_EXISTED = "coalesce(created_seq < seq, false)"

STATUS = """CASE WHEN error IS NULL THEN 'OK'
                 WHEN error = 'unknown_command' THEN 'NOT IMPLEMENTED'
                 ELSE 'ERROR' END"""

_REJECTION_REASON = f"""CASE WHEN command IS NULL THEN 'malformed_line'
                    WHEN NOT {protocol.IS_KNOWN} THEN 'unknown_command'
                    WHEN NOT usable THEN 'bad_arguments: ' || array_join({INVALID_ARGUMENTS_SQL}, ', ')
                    WHEN NOT authorized THEN 'not_authorized' END"""


def build_line_outcomes(
    calls: DataFrame, calls_by_entity: Mapping[str, DataFrame], talk_cases: DataFrame
) -> DataFrame:
    """Return ``seq, command, status, reason`` for every row in ``calls``.

    Every valid, authorized write must appear in ``talk_cases`` or in ``calls_by_entity``, under
    the entity type it references.
    """
    is_admitted_write = f"command IN {protocol.sql_list(protocol.WRITE_COMMANDS)} AND usable AND authorized"
    other_calls = calls.filter(f"NOT ({is_admitted_write})")
    note_sql = "if(talk_case = 'i', 'accepted_by_reproposal', NULL) AS note"
    outcomes = [
        other_calls.selectExpr("seq", "command", f"{_REJECTION_REASON} AS error"),
        talk_cases.selectExpr("seq", "command", "error", note_sql),
    ]
    for entity, entity_calls in calls_by_entity.items():
        error_sql = f"""CASE WHEN {CREATES_KEY} THEN if({KEY_EXISTED}, 'duplicate_key', NULL)
                         WHEN NOT {KEY_EXISTED} THEN 'unknown_{entity}'
                         WHEN NOT {GRADE_IN_RANGE} THEN 'grade_out_of_range' END"""
        outcomes.append(
            entity_calls.selectExpr("seq", "command", f"{error_sql} AS error")
        )
    return union_all(outcomes).selectExpr(
        "seq", "command", f"{STATUS} AS status", "coalesce(error, note) AS reason"
    )
