"""Replay a command log using joins instead of a sequential loop.

Each command must see exactly the effects of the commands before it. No command deletes a user,
event or talk, or changes a key, password or event window. A point-in-time existence check is
therefore an equi-join on the key plus ``created_seq < seq``, and a whole log can be applied in a
fixed number of steps: accounts, authorization, events, talks, then the tables that reference them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.commands import talks
from lectern.commands.accounts import authorize, build_accounts
from lectern.commands.decode import parse_commands
from lectern.commands.outcomes import build_line_outcomes
from lectern.commands.protocol import sql_list
from lectern.concurrency import locked_cached_property
from lectern.graph import friendships
from lectern.operators.ordered import first_row_per_key
from lectern.schema import BEFORE_LOG, COLUMNS, GRADE_IN_RANGE, Tables
from lectern.sources.scratch import materialize, materialize_with_metrics

_RATING_COLUMNS = ("seq", "command", "login AS user_id", "talk_id", "grade")


class Replay:
    """Applies ``log`` (``seq, ingest_ts, line``) to the ``prior`` tables, or to an empty state.

    ``seq`` must be unique and is the only ordering key. ``secret`` is the value an ``organizer``
    command must supply. Each step is evaluated lazily and runs only once.
    """

    def __init__(self, log: DataFrame, secret: str, prior: Tables | None = None):
        self._log = log
        self._secret = secret
        self.prior = prior

    @locked_cached_property
    def _parsed(self) -> tuple[DataFrame, dict]:
        """The parsed log, clustered by command for downstream data skipping, and its metrics."""
        secret_matches = F.col("secret").eqNullSafe(self._secret)
        parsed = (
            parse_commands(self._log)
            .withColumn("knows_secret", secret_matches)
            .drop("secret")
        )
        valid_commands_sql = "collect_set(if(usable, command, NULL))"
        return materialize_with_metrics(
            parsed.sortWithinPartitions("command"),
            kinds=valid_commands_sql,
            lines="count(*)",
        )

    @property
    def _commands(self) -> DataFrame:
        return self._parsed[0]

    @property
    def length(self) -> int:
        """The number of lines in the log."""
        return self._parsed[1]["lines"]

    def contains(self, *commands: str) -> bool:
        """Return whether the log contains any of these commands with valid arguments."""
        return any(command in self._parsed[1]["kinds"] for command in commands)

    def _stored(
        self, table: str, key: str, *reference_columns: str
    ) -> DataFrame | None:
        """Return only the prior rows the log references, to reduce shuffle for small batches."""
        if self.prior is None:
            return None
        referenced_keys = self._commands.selectExpr(
            f"explode(array({', '.join(reference_columns)})) AS {key}"
        )
        prior_rows = getattr(self.prior, table).join(
            referenced_keys.dropna().distinct(), key, "left_semi"
        )
        return prior_rows.withColumn("created_seq", F.lit(BEFORE_LOG))

    @locked_cached_property
    def accounts(self) -> DataFrame:
        """New accounts and prior accounts referenced by the log, with ``created_seq``."""
        prior_accounts = self._stored("users", "login", "login", "other_login")
        return materialize(build_accounts(self._commands, prior_accounts))

    @locked_cached_property
    def calls(self) -> DataFrame:
        """Every line with its typed arguments, ``usable`` and ``authorized``; no credentials."""
        return materialize(
            authorize(self._commands, self.accounts).sortWithinPartitions("command")
        )

    def admitted(self, *commands: str) -> DataFrame:
        """Return calls to the given commands that have valid arguments and an authorized caller."""
        return self.calls.filter(
            f"command IN {sql_list(commands)} AND usable AND authorized"
        )

    @locked_cached_property
    def events(self) -> DataFrame:
        """New events and prior events referenced by the log, with ``created_seq``."""
        candidates = self.admitted("event").selectExpr(
            "event_id", "start_ts AS begin_ts", "end_ts", "seq AS created_seq"
        )
        if self.prior is not None:
            candidates = candidates.unionByName(
                self._stored("conf_events", "event_id", "event_id")
            )
        return materialize(first_row_per_key(candidates, "event_id", "created_seq"))

    @locked_cached_property
    def _talk_attempts(self) -> DataFrame:
        calls = self.admitted(*talks.TALK_COMMANDS)
        return materialize(talks.build_talk_attempts(calls, self.events, self.accounts))

    @locked_cached_property
    def entered_talks(self) -> DataFrame:
        """New talks and prior talks referenced by the log, before any status updates."""
        prior_talks = self._stored("talks", "talk_id", "talk_id")
        return materialize(talks.entered_talks(self._talk_attempts, prior_talks))

    @locked_cached_property
    def talk_cases(self) -> DataFrame:
        """Each admitted ``talk``, ``proposal`` and ``reject`` call with its case and effect."""
        return talks.classify_attempts(self._talk_attempts, self.entered_talks)

    @locked_cached_property
    def user_calls(self) -> DataFrame:
        """Admitted account creations and friend requests, with ``key`` and its ``created_seq``."""
        calls = self.admitted("organizer", "user", "friends")
        return _with_created_seq(calls, "other_login", self.accounts, "login")

    @locked_cached_property
    def event_calls(self) -> DataFrame:
        """Admitted event creations and registrations, with ``key`` and its ``created_seq``."""
        calls = self.admitted("event", "register_user_for_event")
        return _with_created_seq(calls, "event_id", self.events, "event_id")

    @locked_cached_property
    def audience_calls(self) -> DataFrame:
        """Admitted attendance and evaluation calls, with ``key`` and its ``created_seq``."""
        calls = self.admitted("attendance", "evaluation")
        return _with_created_seq(calls, "talk_id", self.entered_talks, "talk_id")

    @locked_cached_property
    def new_users(self) -> DataFrame:
        return _filter_new_rows(self.accounts)

    @locked_cached_property
    def new_events(self) -> DataFrame:
        return _filter_new_rows(self.events)

    @locked_cached_property
    def new_proposals(self) -> DataFrame:
        return _filter_new_rows(self.entered_talks).filter("status = 'proposed'")

    @locked_cached_property
    def initial_ratings(self) -> DataFrame:
        """The organizer's grade from every successful ``talk``, even if the talk is unchanged."""
        return self.talk_cases.filter("command = 'talk' AND error IS NULL").selectExpr(
            *_RATING_COLUMNS
        )

    @locked_cached_property
    def ratings(self) -> DataFrame:
        """Participants' valid grades for talks that existed at call time, plus initial ratings."""
        evaluations = _filter_effective_calls(self.audience_calls, "evaluation").filter(
            GRADE_IN_RANGE
        )
        return evaluations.selectExpr(*_RATING_COLUMNS).unionByName(
            self.initial_ratings
        )

    @locked_cached_property
    def registrations(self) -> DataFrame:
        """Registrations for events that existed at call time."""
        calls = _filter_effective_calls(self.event_calls, "register_user_for_event")
        return calls.selectExpr("seq", "login AS user_id", "event_id")

    @locked_cached_property
    def attendance(self) -> DataFrame:
        """Attendance records for talks that existed at call time, regardless of status."""
        calls = _filter_effective_calls(self.audience_calls, "attendance")
        return calls.selectExpr("seq", "login AS user_id", "talk_id")

    @locked_cached_property
    def friend_requests(self) -> DataFrame:
        """Friend requests to accounts that existed at call time."""
        calls = _filter_effective_calls(self.user_calls, "friends")
        return calls.selectExpr("seq", "login AS sender", "other_login AS receiver")

    @locked_cached_property
    def friend_graph(self) -> friendships.MergedRequests:
        """The friendships completed by the log, and all requests still pending after it."""
        if self.prior is not None:
            return friendships.merge_requests(
                self.friend_requests,
                self.prior.friendships,
                self.prior.pending_requests,
            )
        requests = materialize(self.friend_requests)
        pending = friendships.pending_requests(requests).drop("seq")
        return friendships.MergedRequests(
            friendships.mutual_friendships(requests), pending, pending
        )

    @locked_cached_property
    def undecided_talks(self) -> DataFrame:
        """All prior and new talks, before the log's status updates are applied."""
        new_talks = _filter_new_rows(self.entered_talks)
        return (
            new_talks if self.prior is None else self.prior.talks.unionByName(new_talks)
        )

    @locked_cached_property
    def talks(self) -> DataFrame:
        """All prior and new talks, with their final status after the log is applied."""
        updated_talks = talks.with_final_status(self.undecided_talks, self.talk_cases)
        return updated_talks.select(*COLUMNS["talks"])

    def tables(self) -> Tables:
        """Return all eight tables after the log is applied."""
        append_tables = {
            name: builder(self) for name, builder in APPEND_BUILDERS.items()
        }
        if self.prior is not None:
            append_tables = {
                name: getattr(self.prior, name).unionByName(append_tables[name])
                for name in append_tables
            }
        return Tables(
            **append_tables,
            **{name: builder(self) for name, builder in OVERWRITE_BUILDERS.items()},
        )

    def judge_lines(self) -> DataFrame:
        """One row per line: ``OK``, ``ERROR`` or ``NOT IMPLEMENTED``, and why it failed.

        Anyone can accept a talk by proposing its id again. Such a line succeeds, and is flagged
        with the reason ``accepted_by_reproposal``.
        """
        calls_by_entity = {
            "user": self.user_calls,
            "event": self.event_calls,
            "talk": self.audience_calls,
        }
        return build_line_outcomes(self.calls, calls_by_entity, self.talk_cases)

    @locked_cached_property
    def outcomes(self) -> DataFrame:
        """The result of ``judge_lines``, materialized once for reuse."""
        return materialize(self.judge_lines())


TableBuilder = Callable[[Replay], DataFrame]

# Builders for the rows that a log adds to the six append-only tables.
APPEND_BUILDERS: dict[str, TableBuilder] = {
    "users": lambda replay: replay.new_users.drop("created_seq", "created_by"),
    "conf_events": lambda replay: replay.new_events.drop("created_seq"),
    "ratings": lambda replay: replay.ratings.drop("seq", "command"),
    "registrations": lambda replay: replay.registrations.drop("seq"),
    "attendance": lambda replay: replay.attendance.drop("seq"),
    "friendships": lambda replay: replay.friend_graph.new_friendships.drop(
        "completed_seq"
    ),
}

# Builders for the full contents of the two tables whose rows can be updated or deleted.
OVERWRITE_BUILDERS: dict[str, TableBuilder] = {
    "talks": lambda replay: replay.talks,
    "pending_requests": lambda replay: replay.friend_graph.all_pending,
}


def _with_created_seq(
    calls: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Join each call to its parent's ``created_seq``. Reused by tables, outcomes and answers."""
    parent_lookup = parents.selectExpr(f"{parent_key} AS key", "created_seq")
    keyed_calls = calls.selectExpr(
        "seq", "command", "login", "grade", f"{foreign_key} AS key"
    )
    return materialize(keyed_calls.join(parent_lookup, "key", "left")).withColumn(
        foreign_key, F.col("key")
    )


def _filter_effective_calls(calls: DataFrame, command: str) -> DataFrame:
    return calls.filter(f"command = '{command}' AND created_seq < seq")


def _filter_new_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"created_seq > {BEFORE_LOG}")
