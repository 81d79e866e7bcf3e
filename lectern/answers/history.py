"""Versioned views of a replay's tables, where each row has a validity interval in the log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.answers.counters import COUNTERS, FactTables
from lectern.commands.replay import Replay
from lectern.commands.talks import filter_decisions
from lectern.concurrency import locked_cached_property
from lectern.graph.friendships import friends_of
from lectern.operators.as_of import END_OF_LOG
from lectern.operators.joins import materialize_lookup, union_all
from lectern.operators.ordered import single_task_rows, with_window_columns
from lectern.reports.cards import with_card
from lectern.schema import BEFORE_LOG
from lectern.sources.scratch import materialize

# One log line can add a grade, end an accepted period and start the next, each in two rankings.
_CHANGES_PER_LINE = 6


class History:
    """A replay's tables, including prior rows, versioned for ``lectern.operators.as_of``.

    Rows in ``ratings``, ``registrations``, ``attendance`` and ``friends`` are valid from their
    ``from_seq`` to the end of the log. Data shared by several answers is materialized on first use.
    ``totals`` holds any persisted ``COUNTERS`` totals for the prior tables.
    """

    def __init__(self, replay: Replay, totals: Mapping[str, DataFrame] | None = None):
        self.replay = replay
        self._totals = totals or {}
        self._changes: dict[str, DataFrame] = {}
        self._counting = {name: Lock() for name in COUNTERS}

    def requests(self, *commands: str) -> DataFrame:
        """Return the admitted read commands with the given names."""
        return self.replay.admitted(*commands)

    def with_card(
        self, answer: DataFrame, card: Sequence[str], *extra: str
    ) -> DataFrame:
        """Join the ``card`` columns on ``talk_id``, between the leading and ``extra`` columns."""
        return with_card(answer, self.talks, card, *extra)

    @property
    def talks(self) -> DataFrame:
        """All talks with their immutable columns."""
        return self.replay.undecided_talks.drop("status")

    @locked_cached_property
    def periods(self) -> DataFrame:
        """One version per talk and status assignment, with all talk columns except the title.

        Only talks referenced in the log are sorted and materialized; the rest have one version.
        Joining those versions is expensive for a long log, so its result is then materialized too.
        """
        decisions = filter_decisions(self.replay.talk_cases).selectExpr(
            "talk_id", "seq AS from_seq", "new_status AS status"
        )
        initial = self.replay.entered_talks.selectExpr(
            "talk_id", "created_seq AS from_seq", "status"
        )
        versions = self.running_versions(initial.union(decisions), ["talk_id"], [])
        if self.replay.prior is None:
            return materialize(versions.join(self.talks.drop("title"), "talk_id"))
        talks = self.replay.undecided_talks.drop("title").withColumnRenamed(
            "status", "standing"
        )
        defaults = {
            "status": F.coalesce("status", "standing"),
            "from_seq": F.coalesce("from_seq", F.lit(BEFORE_LOG)),
            "to_seq": F.coalesce("to_seq", F.lit(END_OF_LOG)),
        }
        periods = talks.join(materialize(versions), "talk_id", "left")
        periods = periods.withColumns(defaults).drop("standing")
        is_long_log = self.replay.length > single_task_rows(periods.sparkSession)
        return materialize(periods) if is_long_log else periods

    @property
    def accepted(self) -> DataFrame:
        return self.periods.filter("status = 'accepted'")

    @property
    def ratings(self) -> DataFrame:
        return self._since("ratings", self.replay.ratings.drop("command"))

    @locked_cached_property
    def registrations(self) -> DataFrame:
        return self._since("registrations", materialize(self.replay.registrations))

    @locked_cached_property
    def attendance(self) -> DataFrame:
        return self._since("attendance", materialize(self.replay.attendance))

    @locked_cached_property
    def friends(self) -> DataFrame:
        new_friendships = materialize(self.replay.friend_graph.new_friendships)
        return friends_of(
            self._since("friendships", new_friendships, position="completed_seq")
        )

    @property
    def users(self) -> DataFrame:
        """Logins and roles. Both are immutable, so they need no versioning."""
        new_users = self.replay.new_users.select("login", "role")
        prior = self.replay.prior
        return (
            new_users
            if prior is None
            else new_users.unionByName(prior.users.select("login", "role"))
        )

    def acceptance_changes(self, *columns: str) -> DataFrame:
        """Return ``accepted`` deltas by ``seq``: 1 when an accepted period starts, -1 when it ends."""
        deltas_expr = "stack(2, from_seq, 1, to_seq, -1) AS (seq, accepted)"
        return self.accepted.selectExpr(*columns, deltas_expr).filter(
            f"seq < {END_OF_LOG}"
        )

    def counter_changes(self, name: str) -> DataFrame:
        """Return the deltas to a counter's persisted totals, including prior rows if it has none."""
        with self._counting[name]:
            if name not in self._changes:
                self._changes[name] = materialize(self._count(name))
            return self._changes[name]

    def _count(self, name: str) -> DataFrame:
        if name in self._totals:
            return (
                COUNTERS[name]
                .changes(self._facts_of_actors)
                .filter(f"seq > {BEFORE_LOG}")
            )
        return COUNTERS[name].changes(self._facts)

    def counter_steps(
        self, name: str, status_deltas: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Sum the counter and ``accepted`` deltas between consecutive requests.

        ``from_seq`` is the later request's ``seq``. Intermediate states are never read, so even a
        hot key is reduced to at most one row per request. Deltas after the last request are dropped.
        """
        keys, measures, _ = COUNTERS[name]
        deltas = [self.counter_changes(name), status_deltas]
        if name in self._totals:
            deltas.append(self._totals[name].withColumn("seq", F.lit(BEFORE_LOG)))
        timeline = union_all([*deltas, requests.selectExpr("seq", "seq AS request")])
        max_rows = (
            _CHANGES_PER_LINE * self.replay.length
            if self.replay.prior is None
            else None
        )
        with_next_request = with_window_columns(
            timeline, [], ["seq"], following={"from_seq": "request"}, at_most=max_rows
        )
        visible_deltas = with_next_request.filter(
            "request IS NULL AND from_seq IS NOT NULL"
        )
        sums = (
            F.expr(f"coalesce(sum({column}), 0) AS {column}")
            for column in (*measures, "accepted")
        )
        return materialize(visible_deltas.groupBy(*keys, "from_seq").agg(*sums))

    def running_versions(
        self, deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Convert one delta per key and ``from_seq`` into versioned rows with running totals."""
        versions = with_window_columns(
            deltas,
            keys,
            ["from_seq"],
            totals={name: name for name in measures},
            following={"to_seq": "from_seq"},
            at_most=self.replay.length + 1,
        )
        return versions.withColumn("to_seq", F.expr(f"coalesce(to_seq, {END_OF_LOG})"))

    @property
    def _facts(self) -> FactTables:
        return FactTables(
            self.ratings, self.attendance, self.registrations, self.users, self.talks
        )

    @locked_cached_property
    def _facts_of_actors(self) -> FactTables:
        """The fact tables filtered to users who rate, check in or register in the log.

        A prior rating is included only if a new check-in could make it an attendee's rating.
        """
        facts = self._facts
        is_new = F.expr(f"from_seq > {BEFORE_LOG}")
        new_facts = union_all(
            [facts.ratings, facts.attendance, facts.registrations]
        ).filter(is_new)
        active_users = materialize_lookup(
            new_facts.select("user_id").distinct(), "octet_length(user_id)"
        )
        new_check_ins = (
            facts.attendance.filter(is_new).select("talk_id", "user_id").distinct()
        )
        affected_ratings = facts.ratings.filter(~is_new).join(
            new_check_ins, new_check_ins.columns, "left_semi"
        )
        return facts._replace(
            ratings=facts.ratings.filter(is_new).unionByName(affected_ratings),
            attendance=materialize(
                facts.attendance.join(active_users, "user_id", "left_semi")
            ),
            registrations=facts.registrations.join(
                active_users, "user_id", "left_semi"
            ),
            users=facts.users.join(active_users.toDF("login"), "login", "left_semi"),
        )

    def _since(
        self, table: str, new_rows: DataFrame, position: str = "seq"
    ) -> DataFrame:
        df = new_rows.withColumnRenamed(position, "from_seq")
        if self.replay.prior is not None:
            prior_rows = getattr(self.replay.prior, table)
            df = df.unionByName(prior_rows.withColumn("from_seq", F.lit(BEFORE_LOG)))
        return df.withColumn("to_seq", F.lit(END_OF_LOG))
