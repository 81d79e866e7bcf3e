"""Test data builders. All logins, passwords, secrets and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lectern.schema import COLUMNS, schema_of

SECRET = "test-secret"

# DST starts on this date in the test session time zone, so 02:00-03:00 does not exist.
BASE_DATE = datetime(2025, 3, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_NAMES = [
    "",
    "ann",
    "Ann",
    "ann ",
    "zo\u00eb",
    "zoe\u0308",
    'o"k\\',
    "it's",
    "\U0001f3a4",
    "\uffee",
]


def make_arrow_table(table: str, rows) -> pa.Table:
    columns = {
        name: dtype for name, dtype in COLUMNS[table].items() if name != "created_seq"
    }
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_dataframe(spark, table: str, rows):
    arrow_table = make_arrow_table(table, rows)
    return spark.createDataFrame(
        arrow_table, schema_of(table).removesuffix(", created_seq bigint")
    )


def write_file(path: Path, table: str, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_export(output_dir: Path, tables: dict[str, list]) -> str:
    for table, rows in tables.items():
        write_file(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def make_command_line(command: str, **arguments) -> str:
    return json.dumps({command: arguments})


def make_log_rows(
    lines, first_seq: int = 1, start: datetime = BASE_DATE
) -> list[tuple]:
    numbered_lines = enumerate(lines, first_seq)
    return [(seq, start + timedelta(seconds=seq), text) for seq, text in numbered_lines]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with nulls, duplicates, ties, orphaned keys and out-of-range values."""
    rng = random.Random(seed)
    pick = rng.choice
    logins = EDGE_CASE_NAMES + [f"u{n}" for n in range(20)]
    events = ["", "e1", "e2", "E2", "backwards"]
    talks = EDGE_CASE_NAMES + [f"t{n}" for n in range(130)]
    bounds = [datetime(2025, 1, 1), datetime(2025, 9, 30), datetime(2025, 10, 1)]
    timestamps = [
        bound + timedelta(microseconds=offset)
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    timestamps += [
        BASE_DATE + timedelta(hours=2.5),
        datetime(2025, 6, 1, 9, 0, 0, 120000),
    ]
    login_keys = logins + [None, "ghost"]
    talk_keys = talks[:40] * 4 + talks + [None, "ghost"]
    statuses = ["accepted"] * 9 + ["proposed", "rejected", "rejected", "Accepted", None]
    titles = ["", 'A "quoted"\\\r\ntitle\u2028', "\u4f1a\u8a71!", "Notes on seeds"]
    return {
        "users": [
            (login, "pw", pick(["usr"] * 5 + ["org", "ORG", None])) for login in logins
        ],
        "conf_events": [(event, bounds[0], bounds[2]) for event in events[:-1]]
        + [("backwards", bounds[2], bounds[0])],
        "talks": [
            (
                talk,
                pick(titles),
                pick(timestamps),
                pick([None, 2, 10]),
                pick(logins + ["ghost"]),
                pick(events + [None, None, "ghost"]),
                pick(timestamps),
                pick(statuses),
            )
            for talk in talks
        ],
        "registrations": [
            (pick(login_keys), pick(events + [None, "ghost"])) for _ in range(150)
        ],
        "attendance": [(pick(login_keys), pick(talk_keys)) for _ in range(900)]
        + [(None, None)],
        "ratings": [
            (
                pick(login_keys),
                pick(talk_keys),
                pick([None, None, -1, 0, 5, 10, 11, 2**31 - 1]),
            )
            for _ in range(500)
        ],
        "friend_requests": [
            (seq, pick(logins + ["ghost"]), pick(logins + ["ghost"]))
            for seq in rng.sample(range(-500, 5000), 600)
        ],
    }


def generate_random_log(seed: int, length: int) -> list[tuple]:
    """Generate a shuffled command log with low-cardinality keys to force frequent conflicts."""
    rng = random.Random(seed)
    pick = rng.choice
    organizers = ["o1", "o2", "o3", "u1"]
    participants = EDGE_CASE_NAMES + ["u1", "u2", "o3"]

    def make_timestamp():
        ts = BASE_DATE + timedelta(hours=pick([0, 2.5, 24, 24, 30, 48, 72]))
        return pick([str(ts), ts.isoformat(), str(ts.date()), f"{ts}.25"])

    def make_credentials(logins, login_key="login"):
        login = pick(logins if rng.random() < 0.93 else organizers + participants)
        return {login_key: login, "password": "pw" if rng.random() < 0.95 else "guess"}

    def make_command(progress):
        talk = {"talk": f"t{rng.randrange(3 + int(25 * progress))}"}
        event = pick(["", "e1", "e2", "e3", "late"][: 4 if progress < 0.5 else 5])
        limit = {"limit": pick([0, -1, 1, 2, "3", " +5 ", 2000])}
        period = dict(
            zip(
                ("start_timestamp", "end_timestamp"),
                sorted([make_timestamp(), make_timestamp()]),
            )
        )
        new_password = {"newpassword": "pw"}
        talk_args = talk | {
            "title": pick(EDGE_CASE_NAMES),
            "start_timestamp": make_timestamp(),
        }
        acceptance_args = {
            "speakerlogin": pick(participants + ["ghost"]),
            "room": pick([2, 10, "7"]),
            "initial_evaluation": rng.randrange(12),
            "eventname": pick([event] * 4 + ["", "late"]),
        }
        weighted_commands = [
            (
                2,
                "organizer",
                new_password
                | {
                    "secret": pick([SECRET, SECRET, "no"]),
                    "newlogin": pick(organizers),
                },
            ),
            (
                5,
                "user",
                make_credentials(organizers)
                | new_password
                | {"newlogin": pick(participants)},
            ),
            (2, "event", make_credentials(organizers) | period | {"eventname": event}),
            (9, "talk", make_credentials(organizers) | talk_args | acceptance_args),
            (2, "proposal", make_credentials(participants) | talk_args),
            (2, "reject", make_credentials(organizers) | talk),
            (
                7,
                "evaluation",
                make_credentials(participants)
                | talk
                | {"rating": rng.randrange(-1, 12)},
            ),
            (
                3,
                "register_user_for_event",
                make_credentials(participants) | {"eventname": event},
            ),
            (8, "attendance", make_credentials(participants) | talk),
            (
                9,
                "friends",
                make_credentials(participants, "login1")
                | {"login2": pick(participants + ["o1"])},
            ),
            (2, "user_plan", limit | {"login": pick(participants)}),
            (1, "day_plan", {"timestamp": make_timestamp()}),
            (3, "best_talks", period | limit | {"all": pick([1, "1", 0, 1.0, True])}),
            (2, "most_popular_talks", period | limit),
            (1, "attended_talks", make_credentials(participants)),
            (3, "abandoned_talks", make_credentials(organizers) | limit),
            (1, "recently_added_talks", limit),
            (2, "rejected_talks", make_credentials(organizers + participants)),
            (1, "proposals", make_credentials(organizers)),
            (2, "friends_talks", make_credentials(participants) | period | limit),
            (2, "friends_events", make_credentials(participants) | {"event": event}),
            (1, pick(["open", "recommended_talks", "User"]), {}),
        ]
        candidates = weighted_commands[:3] if progress < 0.05 else weighted_commands
        _, name, arguments = rng.choices(
            candidates, [weight for weight, _, _ in candidates]
        )[0]
        if arguments and rng.random() < 0.04:
            arguments[pick(sorted(arguments))] = pick([None, "7.5", "2025-02-30", [1]])
        text = make_command_line(name, **arguments)
        return text if rng.random() < 0.98 else pick([text[:-1], text + text, ""])

    seqs = sorted(rng.sample(range(-length, 4 * length), length))
    timestamps = (
        BASE_DATE + timedelta(hours=48 * n // length - pick([0, 0, 5]))
        for n in range(length)
    )
    log = [
        (seq, ts, make_command(n / length))
        for n, (seq, ts) in enumerate(zip(seqs, timestamps))
    ]
    rng.shuffle(log)
    return log
