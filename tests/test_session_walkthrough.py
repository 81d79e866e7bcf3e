"""End-to-end CLI tests for a small session, from raw files to replies and SQL queries.

The expected results were computed by hand. All logins and passwords are synthetic.
"""

import json

import pytest

from lectern import cli
from lectern.sources.store import Store
from tests import made_up
from tests.made_up import SECRET, make_command_line


def _user_command(login, command, **arguments):
    return make_command_line(command, login=login, password="p", **arguments)


def _talk_command(talk, speaker, start, room, rating, event):
    details = {
        "title": talk.upper(),
        "start_timestamp": f"2130-05-{start}",
        "room": room,
    }
    keys = {"talk": talk, "speakerlogin": speaker, "eventname": event}
    return _user_command("org", "talk", initial_evaluation=rating, **keys, **details)


def _proposal_command(login, talk, start):
    return _user_command(
        login, "proposal", talk=talk, title="Idea", start_timestamp=f"2130-05-{start}"
    )


def _friend_request_command(sender, receiver):
    return make_command_line("friends", login1=sender, password="p", login2=receiver)


def _registration_command(login):
    return _user_command(login, "register_user_for_event", eventname="conf")


_DATE_RANGE = {
    "start_timestamp": "2130-05-01 09:00",
    "end_timestamp": "2130-05-02 18:00",
}
_DATE_RANGE_NO_LIMIT = _DATE_RANGE | {"limit": 0}

# Each input line is paired with its expected status, or the talks or friends expected in its reply.
SESSION = [
    (make_command_line("open"), "OK"),
    (
        make_command_line("organizer", secret=SECRET, newlogin="org", newpassword="p"),
        "OK",
    ),
    (
        make_command_line("organizer", secret="wrong", newlogin="eve", newpassword="p"),
        "ERROR",
    ),
    *(
        (_user_command("org", "user", newlogin=name, newpassword="p"), "OK")
        for name in ("ann", "bob", "cy")
    ),
    (_user_command("org", "user", newlogin="ann", newpassword="other"), "ERROR"),
    (_registration_command("ann"), "ERROR"),
    (_user_command("org", "event", eventname="conf", **_DATE_RANGE), "OK"),
    (_talk_command("t1", "bob", "01 09:00", 10, 6, "conf"), "OK"),
    (_talk_command("t2", "ann", "01 12:00", "2", "7", "conf"), "OK"),
    (_talk_command("t3", "ann", "02 18:00:01", 2, 7, "conf"), "ERROR"),
    (_talk_command("t4", "bob", "02 10:00", 1, 5, ""), "OK"),
    (_proposal_command("cy", "p1", "02 11:00"), "OK"),
    (_proposal_command("cy", "p2", "02 12:00"), "OK"),
    (_proposal_command("ann", "p3", "02 13:00"), "OK"),
    (_talk_command("p1", "cy", "02 11:00", 7, 9, "conf"), "ERROR"),
    (_talk_command("p1", "cy", "02 11:00", 7, 3, ""), "OK"),
    (_user_command("org", "reject", talk="p2"), "OK"),
    (_user_command("org", "reject", talk="missing"), "OK"),
    (make_command_line("user_plan", login="ann", limit=0), []),
    *((_registration_command(name), "OK") for name in ("ann", "ann", "bob", "cy")),
    (_registration_command("org"), "ERROR"),
    *((_user_command("ann", "attendance", talk="t1"), "OK") for _ in range(2)),
    *((_user_command(name, "attendance", talk="t2"), "OK") for name in ("bob", "cy")),
    (_user_command("ann", "evaluation", talk="t1", rating=10), "OK"),
    (_user_command("bob", "evaluation", talk="t1", rating=0), "OK"),
    (_user_command("cy", "evaluation", talk="t2", rating=11), "ERROR"),
    *(
        (_friend_request_command(*pair.split()), "OK")
        for pair in ("ann bob", "bob ann", "ann cy", "ann cy")
    ),
    (_user_command("ann", "recommended_talks"), "NOT IMPLEMENTED"),
    ("not json", "ERROR"),
    (make_command_line("user_plan", login="ann", limit=3), ["t1", "t1", "t2"]),
    (make_command_line("day_plan", timestamp="2130-05-01"), ["t2", "t1"]),
    (make_command_line("day_plan", timestamp="2130-05-02 23:00"), ["t4", "p1"]),
    (
        make_command_line("best_talks", all=1, **_DATE_RANGE_NO_LIMIT),
        ["t2", "t1", "t4", "p1"],
    ),
    (
        make_command_line("best_talks", all=0, **_DATE_RANGE_NO_LIMIT),
        ["t1", "t2", "t4", "p1"],
    ),
    (make_command_line("most_popular_talks", **_DATE_RANGE_NO_LIMIT), ["t2", "t1"]),
    (_user_command("ann", "attended_talks"), ["t1", "t1"]),
    (_user_command("org", "abandoned_talks", limit=0), ["t1", "t2", "p1", "t4"]),
    (
        make_command_line("recently_added_talks", limit=0),
        ["p3", "p1", "t4", "t2", "t1"],
    ),
    (_user_command("org", "rejected_talks"), ["p2"]),
    (_user_command("cy", "rejected_talks"), ["p2"]),
    (_user_command("ann", "rejected_talks"), []),
    (_user_command("org", "proposals"), ["p3"]),
    (_user_command("ann", "friends_talks", **_DATE_RANGE_NO_LIMIT), ["t1", "t4"]),
    (_user_command("bob", "friends_events", event="conf"), ["ann", "ann"]),
]


def test_end_to_end_from_raw_log_to_replies_and_sql(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv(cli.SECRET_ENV_VAR, SECRET)
    raw_dir, log_dir, store_dir, replies_dir = (
        tmp_path / name for name in ("raw", "log", "store", "replies")
    )
    raw_dir.mkdir()
    (raw_dir / "session.jsonl").write_text("\n".join(line for line, _ in SESSION))
    for argv in (
        ["take-in", raw_dir, log_dir],
        ["ingest", log_dir, store_dir],
        *[["reply", log_dir, replies_dir]] * 2,
    ):
        cli.main(list(map(str, argv)))

    actual = []
    for file in sorted(replies_dir.glob("*/part-*")):
        for reply in map(json.loads, file.read_text().splitlines()):
            result_ids = [
                row.get("talk", row.get("friendlogin")) for row in reply.get("data", [])
            ]
            actual.append(result_ids if "data" in reply else reply["status"])
    assert actual == [expected for _, expected in SESSION]

    row_counts = [
        df.count() for df in Store(spark, store_dir).tables().by_name().values()
    ]
    assert row_counts == [4, 1, 6, 6, 4, 4, 2, 1]
    cli.main(
        ["sql", str(store_dir), "SELECT 'absent: ' || absentee_count('conf', 't1')"]
    )
    assert "absent: 2" in capsys.readouterr().out


def test_ingest_requires_secret(spark, monkeypatch, tmp_path):
    monkeypatch.delenv(cli.SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.SECRET_ENV_VAR):
        cli.main(["ingest", str(tmp_path), str(tmp_path)])


def test_plans_are_listed_and_run_by_name(spark, small_site, tmp_path, capsys):
    cli.main(["plans"])
    assert "day_plan" in capsys.readouterr().out
    cli.main(["run", "day_plan", small_site, "--output", str(tmp_path / "days")])
    assert spark.read.parquet(str(tmp_path / "days")).count() > 0


def test_plans_use_caller_supplied_secret_and_dates(
    spark, monkeypatch, odd_site, tmp_path
):
    organizer_command = make_command_line(
        "organizer", secret="another", newlogin="desk", newpassword="pw"
    )
    export_dir = made_up.write_export(
        tmp_path, {"command_log": made_up.make_log_rows([organizer_command])}
    )
    monkeypatch.delenv(cli.SECRET_ENV_VAR, raising=False)
    for plan, error_pattern in (
        ("ingest_users", cli.SECRET_ENV_VAR),
        ("user_plan", "--as-of"),
    ):
        with pytest.raises(SystemExit, match=error_pattern):
            cli.main(["run", plan, export_dir if plan == "ingest_users" else odd_site])

    def run_plan(plan, input_dir, *options):
        cli.main(["run", plan, input_dir, "--output", str(tmp_path / plan), *options])
        return spark.read.parquet(str(tmp_path / plan)).collect()

    monkeypatch.setenv(cli.SECRET_ENV_VAR, "another")
    assert [row.login for row in run_plan("ingest_users", export_dir)] == ["desk"]
    june_rows = run_plan(
        "most_popular_talks", odd_site, "--period", "2025-06-01", "2025-06-30"
    )
    assert {row.start_timestamp.month for row in june_rows} == {6}
    assert (
        min(
            row.start_timestamp.month
            for row in run_plan("user_plan", odd_site, "--as-of", "2025-05-01")
        )
        == 6
    )
