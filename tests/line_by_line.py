"""A sequential, brute-force reference implementation, used as a test oracle for the Spark jobs.

It shares no logic with the library: it parses with Python's ``json`` and answers every read
command by scanning in-memory lists.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import astuple, dataclass
from datetime import datetime
from types import SimpleNamespace

from tests.made_up import SECRET

# The protocol as documented by the service: command, caller roles, additional arguments.
_PROTOCOL = """
    open                     -
    organizer                -        secret newlogin newpassword
    user                     org      newlogin newpassword
    event                    org      eventname start_timestamp end_timestamp
    talk  org  speakerlogin talk title start_timestamp room initial_evaluation eventname
    proposal                 usr      talk title start_timestamp
    reject                   org      talk
    evaluation               usr      talk rating
    register_user_for_event  usr      eventname
    attendance               usr      talk
    friends                  usr      login2
    user_plan                -        login limit
    day_plan                 -        timestamp
    best_talks               -        start_timestamp end_timestamp limit all
    most_popular_talks       -        start_timestamp end_timestamp limit
    attended_talks           usr
    abandoned_talks          org      limit
    recently_added_talks     -        limit
    rejected_talks           usr,org
    proposals                org
    friends_talks            usr      start_timestamp end_timestamp limit
    friends_events           usr      event
"""


def _parse_command_spec(name, caller_roles, *arguments):
    roles = [] if caller_roles == "-" else caller_roles.split(",")
    caller = "login1" if name == "friends" else "login"
    required = [caller, "password", *arguments] if roles else arguments
    return name, SimpleNamespace(roles=roles, caller_argument=caller, required=required)


COMMANDS = dict(
    _parse_command_spec(*row.split()) for row in _PROTOCOL.strip().splitlines()
)


class _JsonMembers(list):
    """A JSON object as a list of key-value pairs, preserving duplicate keys."""


def _reject_constant(constant):
    raise ValueError(constant)


def decode(text: str) -> tuple[str, dict] | None:
    try:
        root = json.loads(
            text,
            object_pairs_hook=_JsonMembers,
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(root, _JsonMembers) or not root:
        return None
    for _, args in root:
        if not isinstance(args, _JsonMembers) or any(
            isinstance(value, list) for _, value in args
        ):
            return None
    name = root[0][0]
    return name, {
        k: json.dumps(v) if isinstance(v, bool) else v for k, v in dict(root)[name]
    }


def convert(name: str, text: str | None):
    """Parse an argument into its typed value, or return ``None`` if it is missing or invalid."""
    if text is None:
        return None
    if name in ("room", "initial_evaluation", "rating", "limit"):
        is_int32 = (
            re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_int32 else None
    if not name.endswith("timestamp"):
        return text
    if not re.fullmatch(
        r"(?a)\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", text
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


@dataclass
class Talk:
    id: str
    title: str
    start: datetime
    room: int | None
    speaker: str
    event: str | None
    entered: datetime
    status: str | None
    seq: int | None = None

    @property
    def card(self):
        return self.id, self.start, self.title, self.room

    @property
    def speaker_card(self):
        return self.id, self.speaker, self.start, self.title, self.room


def _rank_rows(rows, limit):
    return [
        (pos, *row) for pos, row in enumerate(rows, 1) if limit <= 0 or pos <= limit
    ]


class ReferenceSite:
    def __init__(self, snapshot: dict[str, list] | None = None):
        snapshot = defaultdict(list, snapshot or {})
        self.users = {
            login: (password, role) for login, password, role in snapshot["users"]
        }
        self.events = {
            name: (start, end) for name, start, end in snapshot["conf_events"]
        }
        self.talks = {row[0]: Talk(*row) for row in snapshot["talks"]}
        self.ratings = list(snapshot["ratings"])
        self.registrations = list(snapshot["registrations"])
        self.attendance = list(snapshot["attendance"])
        self.friendships = {}
        self.pending = defaultdict(list)
        for _, sender, receiver in sorted(snapshot["friend_requests"]):
            self._ask(sender, receiver)
        self.outcomes = []
        self.authorizations = []
        self.cases = []
        self.statuses = []
        self.duplicates = []
        self._too_early = []
        self.created = {}
        self.succeeded = defaultdict(list)
        self.answers: dict[str, dict[int, list]] = defaultdict(dict)

    def run(self, log) -> ReferenceSite:
        for seq, ingest_ts, text in sorted(set(log)):
            name, arguments = decode(text) or (None, None)
            if name in COMMANDS:
                status = (
                    "OK" if self._apply(seq, ingest_ts, name, arguments) else "ERROR"
                )
            else:
                status = "ERROR" if name is None else "NOT IMPLEMENTED"
            self.outcomes.append((seq, name, status))
        return self

    def tables(self) -> dict[str, list]:
        return {
            "users": [(login, *rest) for login, rest in self.users.items()],
            "conf_events": [(name, *window) for name, window in self.events.items()],
            "talks": [astuple(talk) for talk in self.talks.values()],
            "ratings": self.ratings,
            "registrations": self.registrations,
            "attendance": self.attendance,
            "pending_requests": [row for rows in self.pending.values() for row in rows],
            "friendships": list(self.friendships.values()),
        }

    def dangling(self) -> list[tuple]:
        return [
            (*row, self.created.get((table, row[-1])))
            for table, *row in self._too_early
        ]

    def _apply(self, seq, ingest_ts, name, arguments) -> bool:
        spec = COMMANDS[name]
        caller = arguments.get(spec.caller_argument) if spec.roles else None
        authorized = name != "organizer" or arguments.get("secret") == SECRET
        if spec.roles:
            authorized = any(
                self.users.get(caller) == (arguments.get("password"), r)
                for r in spec.roles
            )
        self.authorizations.append((seq, name, caller, authorized))
        values = {key: convert(key, arguments.get(key)) for key in spec.required}
        if not authorized or None in values.values():
            return False
        call = SimpleNamespace(seq=seq, stamp=ingest_ts, name=name, **values)
        if hasattr(self, f"_read_{name}"):
            self.answers[name][seq] = getattr(self, f"_read_{name}")(call)
        elif name != "open" and not getattr(self, f"_write_{name}")(call):
            return False
        self.succeeded[name].append(call)
        return True

    def _claim(self, call, table, records, key, value) -> bool:
        if key in records:
            self.duplicates.append(
                (call.seq, call.name, table, key, self.created.get((table, key)))
            )
            return False
        records[key], self.created[table, key] = value, call.seq
        return True

    def _knows(self, call, table, records, argument) -> bool:
        key = getattr(call, argument)
        if key not in records:
            self._too_early.append((table, call.seq, call.name, argument, key))
        return key in records

    def _ask(self, sender, receiver):
        pair = frozenset((sender, receiver))
        if (receiver, sender) in self.pending[pair]:
            self.friendships[pair] = (sender, receiver)
            self.pending[pair].clear()
        elif pair not in self.friendships:
            self.pending[pair].append((sender, receiver))

    def _write_organizer(self, call):
        return self._claim(
            call, "users", self.users, call.newlogin, (call.newpassword, "org")
        )

    def _write_user(self, call):
        return self._claim(
            call, "users", self.users, call.newlogin, (call.newpassword, "usr")
        )

    def _write_event(self, call):
        window = (call.start_timestamp, call.end_timestamp)
        return self._claim(call, "conf_events", self.events, call.eventname, window)

    def _settle(
        self, call, case, succeeds, status, speaker=None, room=None, event=None
    ):
        self.cases.append(
            (call.seq, call.name, call.talk, case, "OK" if succeeds else "ERROR")
        )
        if succeeds and case in "aeh" or case == "b":
            details = (
                call.title,
                call.start_timestamp,
                room,
                speaker,
                event,
                call.stamp,
            )
            self._claim(
                call,
                "talks",
                self.talks,
                call.talk,
                Talk(call.talk, *details, status, call.seq),
            )
        if succeeds and case not in "dk":
            self.talks[call.talk].status = status
            self.statuses.append(
                (call.talk, status, call.seq, call.stamp, call.login, case)
            )
        return succeeds

    def _write_talk(self, call):
        if call.eventname == "":
            cases = "eg"
        elif call.eventname not in self.events:
            cases = "fg"
        else:
            start, end = self.events[call.eventname]
            cases = "ab" if start <= call.start_timestamp <= end else "cd"
        case = cases[call.talk in self.talks]
        if case == "f":
            self._knows(call, "conf_events", self.events, "eventname")
        valid = case in "dg"
        if case in "ae":
            valid = self._knows(call, "users", self.users, "speakerlogin")
        succeeds = valid and 0 <= call.initial_evaluation <= 10
        if succeeds:
            self.ratings.append((call.login, call.talk, call.initial_evaluation))
        details = (call.speakerlogin, call.room, call.eventname or None)
        return self._settle(call, case, succeeds, "accepted", *details)

    def _write_proposal(self, call):
        if call.talk in self.talks:
            return self._settle(call, "i", True, "accepted")
        return self._settle(call, "h", True, "proposed", call.login)

    def _write_reject(self, call):
        return self._settle(call, "kj"[call.talk in self.talks], True, "rejected")

    def _write_evaluation(self, call):
        if (
            valid := self._knows(call, "talks", self.talks, "talk")
            and 0 <= call.rating <= 10
        ):
            self.ratings.append((call.login, call.talk, call.rating))
        return valid

    def _write_register_user_for_event(self, call):
        if valid := self._knows(call, "conf_events", self.events, "eventname"):
            self.registrations.append((call.login, call.eventname))
        return valid

    def _write_attendance(self, call):
        if valid := self._knows(call, "talks", self.talks, "talk"):
            self.attendance.append((call.login, call.talk))
        return valid

    def _write_friends(self, call):
        if valid := self._knows(call, "users", self.users, "login2"):
            self._ask(call.login1, call.login2)
        return valid

    def _accepted(self, period=None) -> list[Talk]:
        talks = [talk for talk in self.talks.values() if talk.status == "accepted"]
        if period is not None:
            talks = [
                t
                for t in talks
                if period.start_timestamp <= t.start <= period.end_timestamp
            ]
        return sorted(talks, key=lambda talk: (talk.start, talk.id))

    def _audience(self, talk) -> set:
        return {user for user, talk_id in self.attendance if talk_id == talk.id}

    def _read_user_plan(self, call):
        events = [
            e for user, e in self.registrations if user == call.login and e is not None
        ]
        upcoming = [
            t
            for t in self._accepted()
            for e in events
            if e == t.event and t.start >= call.stamp
        ]
        return _rank_rows([(call.login, *talk.card) for talk in upcoming], call.limit)

    def _read_day_plan(self, call):
        talks = [
            talk
            for talk in self._accepted()
            if talk.start.date() == call.timestamp.date()
        ]
        talks.sort(key=lambda talk: (talk.room is None, talk.room or 0))
        return _rank_rows([talk.card for talk in talks], 0)

    def _by_score(self, scored, limit):
        scored.sort(key=lambda pair: (pair[1] is not None, -(pair[1] or 0), pair[0].id))
        return _rank_rows([(*talk.card, score) for talk, score in scored], limit)

    def _read_best_talks(self, call):
        organizers = {login for login, (_, role) in self.users.items() if role == "org"}
        scored = []
        for talk in self._accepted(call):
            eligible_raters = (self._audience(talk) | organizers) - {None}
            raw_grades = [
                g
                for u, t, g in self.ratings
                if t == talk.id and (call.all == "1" or u in eligible_raters)
            ]
            grades = [grade for grade in raw_grades if grade is not None]
            if raw_grades:
                scored.append((talk, sum(grades) / len(grades) if grades else None))
        return self._by_score(scored, call.limit)

    def _read_most_popular_talks(self, call):
        talk_attendees = [(talk, self._audience(talk)) for talk in self._accepted(call)]
        return self._by_score(
            [(t, len(a - {None})) for t, a in talk_attendees if a], call.limit
        )

    def _read_abandoned_talks(self, call):
        scored = []
        for talk in self._accepted():
            registered = {
                u
                for u, e in self.registrations
                if e == talk.event and None not in (u, e)
            }
            scored.append((talk, len(registered - self._audience(talk))))
        return self._by_score(scored, call.limit)

    def _read_attended_talks(self, call):
        talks = [
            self.talks.get(talk) for user, talk in self.attendance if user == call.login
        ]
        return [talk.card for talk in talks if talk and talk.status == "accepted"]

    def _read_recently_added_talks(self, call):
        talks = [
            t
            for _, t in sorted(self.talks.items())
            if t.status not in ("rejected", None)
        ]
        talks.sort(
            key=lambda talk: (talk.entered, talk.seq is not None, talk.seq or 0),
            reverse=True,
        )
        return _rank_rows([talk.speaker_card for talk in talks], call.limit)

    def _read_rejected_talks(self, call):
        is_organizer = self.users[call.login][1] == "org"
        rejected = [talk for talk in self.talks.values() if talk.status == "rejected"]
        visible = [
            talk for talk in rejected if is_organizer or talk.speaker == call.login
        ]
        return [(call.name, *talk.speaker_card[:4]) for talk in visible]

    def _read_proposals(self, call):
        return [
            (call.name, *t.speaker_card[:4])
            for t in self.talks.values()
            if t.status == "proposed"
        ]

    def _are_friends(self, user_a, user_b) -> bool:
        return frozenset((user_a, user_b)) in self.friendships

    def _read_friends_talks(self, call):
        talks = [
            talk
            for talk in self._accepted(call)
            if self._are_friends(call.login, talk.speaker)
        ]
        return _rank_rows([talk.speaker_card for talk in talks], call.limit)

    def _read_friends_events(self, call):
        registered = [user for user, event in self.registrations if event == call.event]
        return [
            (call.login, call.event, user)
            for user in registered
            if self._are_friends(call.login, user)
        ]


_CARD = "talk start_timestamp title room"
_SPEAKER_CARD = "talk speakerlogin start_timestamp title room"

# Reply field names for each command's result columns; a dash marks a column that is omitted.
_REPLY_FIELDS = {
    "user_plan": f"- login {_CARD}",
    "day_plan": f"- {_CARD}",
    "best_talks": f"- {_CARD} -",
    "most_popular_talks": f"- {_CARD} -",
    "attended_talks": _CARD,
    "abandoned_talks": f"- {_CARD} number",
    "recently_added_talks": f"- {_SPEAKER_CARD}",
    "rejected_talks": "- talk speakerlogin start_timestamp title",
    "proposals": "- talk speakerlogin start_timestamp title",
    "friends_talks": f"- {_SPEAKER_CARD}",
    "friends_events": "login event friendlogin",
}
_UNORDERED = ("attended_talks", "rejected_talks", "proposals", "friends_events")


def to_reply_value(name: str, value):
    if isinstance(value, datetime):
        return str(value).rstrip("0") if value.microsecond else str(value)
    return str(value) if name == "room" and value is not None else value


def assert_replies(replies: list[tuple], site: ReferenceSite) -> None:
    """Assert that ``(seq, status, row_count, reply)`` rows match the reference site's replies."""
    assert len(replies) == len(site.outcomes)
    for (seq, status, row_count, text), outcome in zip(sorted(replies), site.outcomes):
        command, reply = outcome[1], json.loads(text)
        assert (seq, command, status) == outcome
        rows = site.answers.get(command, {}).get(seq)
        if rows is None:
            assert (row_count, reply) == (None, {"status": status})
            continue
        names = _REPLY_FIELDS[command].split()
        expected = [
            {n: to_reply_value(n, value) for n, value in zip(names, row) if n != "-"}
            for row in rows
        ]
        if command in _UNORDERED:
            for records in (expected, reply["data"]):
                records.sort(key=str)
        assert (row_count, reply) == (len(expected), {"status": "OK", "data": expected})
