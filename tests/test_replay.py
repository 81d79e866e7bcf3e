"""Tests that the set-based replay matches the sequential reference implementation."""

from itertools import groupby
from types import SimpleNamespace

import pytest

from lectern.answers.history import History
from lectern.answers.replies import ANSWER_BUILDERS
from lectern.commands import audit
from lectern.commands.replay import Replay
from lectern.operators import as_of
from lectern.plans import log as log_plans
from tests import made_up
from tests.line_by_line import ReferenceSite
from tests.made_up import make_command_line
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    collect_rows,
    read_table_rows,
)

ANSWER_FUNCTIONS = list(dict.fromkeys(ANSWER_BUILDERS.values()))


def _run_replay_and_reference(spark, log):
    replay = Replay(made_up.make_dataframe(spark, "command_log", log), made_up.SECRET)
    return SimpleNamespace(
        log=log, replay=replay, history=History(replay), site=ReferenceSite().run(log)
    )


@pytest.fixture(scope="module")
def crowded(spark):
    return _run_replay_and_reference(
        spark, made_up.generate_random_log(seed=3, length=1500)
    )


@pytest.fixture(scope="module")
def sample(spark, medium_site):
    return _run_replay_and_reference(spark, read_table_rows(medium_site, "command_log"))


@pytest.fixture(params=["crowded", "sample"])
def run(request):
    return request.getfixturevalue(request.param)


def test_tables(run):
    assert_same_tables(run.replay.tables(), run.site.tables())


def test_outcomes(run):
    outcomes = collect_rows(run.replay.outcomes)
    assert_same_rows([row[:3] for row in outcomes], run.site.outcomes)
    assert all(reason for _, _, status, reason in outcomes if status == "ERROR")
    reproposal_seqs = {
        seq for seq, _, _, reason in outcomes if reason == "accepted_by_reproposal"
    }
    assert reproposal_seqs == {
        seq for seq, _, _, case, _ in run.site.cases if case == "i"
    }


def test_authorization(run):
    assert_same_rows(audit.authorized_commands(run.replay), run.site.authorizations)


def test_talk_cases(run):
    assert {case for _, _, _, case, _ in run.site.cases} == set("abcdefghijk")
    assert_same_rows(audit.talk_command_cases(run.replay), run.site.cases)


def test_duplicate_keys(run):
    assert_same_rows(audit.duplicate_keys(run.replay), run.site.duplicates)


def test_dangling_commands(run):
    assert_same_rows(audit.dangling_commands(run.replay), run.site.dangling())


def _expected_single_tables(site):
    """Return the expected rows for each single-table plan, based on the successful commands."""
    succeeded = site.succeeded
    cases = {seq: case for seq, _, _, case, _ in site.cases}
    initial_ratings = [
        (c.seq, c.name, c.login, c.talk, c.initial_evaluation)
        for c in succeeded["talk"]
    ]
    ratings = [
        (c.seq, c.name, c.login, c.talk, c.rating) for c in succeeded["evaluation"]
    ]
    creator_logins = [c.login for c in succeeded["user"]]
    return {
        "ingest_organizers": [
            (c.newlogin, c.seq, creator_logins.count(c.newlogin))
            for c in succeeded["organizer"]
        ],
        "ingest_users": [
            (c.newlogin, "org", c.seq, None) for c in succeeded["organizer"]
        ]
        + [(c.newlogin, "usr", c.seq, c.login) for c in succeeded["user"]],
        "ingest_events": [
            (c.eventname, c.start_timestamp, c.end_timestamp, c.seq)
            for c in succeeded["event"]
        ],
        "ingest_talks": site.tables()["talks"],
        "ingest_proposals": [
            (
                c.talk,
                c.title,
                c.start_timestamp,
                None,
                c.login,
                None,
                c.stamp,
                "proposed",
                c.seq,
            )
            for c in succeeded["proposal"]
            if cases[c.seq] == "h"
        ],
        "initial_ratings": initial_ratings,
        "ingest_ratings": initial_ratings + ratings,
        "ingest_registrations": [
            (c.seq, c.login, c.eventname) for c in succeeded["register_user_for_event"]
        ],
        "ingest_attendance": [
            (c.seq, c.login, c.talk) for c in succeeded["attendance"]
        ],
        "ingest_friend_requests": [
            (c.seq, c.login1, c.login2) for c in succeeded["friends"]
        ],
    }


@pytest.mark.parametrize("plan", _expected_single_tables(ReferenceSite()))
def test_single_table_plans_match_reference(spark, crowded, tmp_path, plan):
    export_dir = made_up.write_export(tmp_path, {"command_log": crowded.log})
    expected = _expected_single_tables(crowded.site)[plan]
    assert expected
    assert_same_rows(getattr(log_plans, plan)(spark, export_dir), expected)


def _get_status_history(site):
    sorted_statuses = sorted(site.statuses, key=lambda row: (row[0], row[2]))
    return {
        talk: [row[1:] for row in rows]
        for talk, rows in groupby(sorted_statuses, lambda row: row[0])
    }


def test_status_history(crowded, as_if_large):
    expected = []
    for talk, updates in _get_status_history(crowded.site).items():
        transitions = [next(rows) for _, rows in groupby(updates, lambda row: row[0])]
        end_seqs = [row[1] for row in transitions[1:]] + [None]
        for version, ((status, seq, timestamp, login, _), end_seq) in enumerate(
            zip(transitions, end_seqs), 1
        ):
            expected.append((talk, version, status, seq, end_seq, timestamp, login))
    assert_same_rows(audit.talk_status_history(crowded.replay), expected)


def test_proposal_decision_times(run):
    expected = []
    for talk, (initial, *updates) in _get_status_history(run.site).items():
        if initial[0] != "proposed":
            continue
        decision = ("pending", None, None)
        if updates:
            status, _, timestamp, login, case = updates[0]
            wait_seconds = (timestamp - initial[2]).total_seconds()
            decision = (
                "accepted_by_reproposal" if case == "i" else status,
                login,
                wait_seconds,
            )
        expected.append(
            (talk, initial[3], initial[2], *decision, run.site.talks[talk].status)
        )
    assert_same_rows(audit.proposal_decision_times(run.replay), expected)


@pytest.mark.parametrize("wanted", ["accepted", "rejected"])
def test_talk_decisions(crowded, wanted):
    expected = [
        (seq, talk, login, seq == updates[-1][1])
        for talk, (_, *updates) in _get_status_history(crowded.site).items()
        for status, seq, _, login, _ in updates
        if status == wanted
    ]
    assert_same_rows(
        audit.talk_decisions(crowded.replay, wanted).drop("command"), expected
    )


@pytest.mark.parametrize(("log", "max_gap"), [("sample", 600), ("crowded", 3600)])
def test_failed_login_bursts(request, as_if_large, log, max_gap):
    run = request.getfixturevalue(log)
    timestamps = {seq: timestamp for seq, timestamp, _ in run.log}
    failed_logins = [
        row for row in run.site.authorizations if row[2] is not None and not row[3]
    ]
    bursts = []
    for caller, timestamp in sorted(
        (caller, timestamps[seq]) for seq, _, caller, _ in failed_logins
    ):
        last_burst = bursts[-1] if bursts else [None]
        if (
            last_burst[0] == caller
            and (timestamp - last_burst[2]).total_seconds() <= max_gap
        ):
            last_burst[2:] = timestamp, last_burst[3] + 1
        else:
            bursts.append([caller, timestamp, timestamp, 1])
    expected = [burst for burst in bursts if burst[3] >= 5]
    assert expected
    assert_same_rows(audit.failed_login_bursts(run.replay, max_gap), expected)


def _expected_answers(site, answer_builder):
    commands = [
        command
        for command, builder in ANSWER_BUILDERS.items()
        if builder is answer_builder
    ]
    answers = [item for command in commands for item in site.answers[command].items()]
    rows = [(seq, *row) for seq, answer_rows in answers for row in answer_rows]
    assert rows
    return rows


@pytest.mark.parametrize("answer", ANSWER_FUNCTIONS)
def test_answers(run, answer):
    assert_same_rows(answer(run.history), _expected_answers(run.site, answer))


@pytest.mark.parametrize(
    "command",
    ["user_plan", "best_talks", "abandoned_talks", "proposals", "friends_talks"],
)
def test_answers_when_all_keys_are_hot(crowded, as_if_large, monkeypatch, command):
    monkeypatch.setattr(as_of, "FAN_OUT", 6)
    answer_builder = ANSWER_BUILDERS[command]
    assert_same_rows(
        answer_builder(crowded.history), _expected_answers(crowded.site, answer_builder)
    )


def _make_skewed_log(size):
    """Build a log where one user has ``size`` friends and registrations, with queries for each."""
    organizer_auth, hub_auth = (
        {"login": login, "password": "pw"} for login in ("desk", "hub")
    )
    start = {"start_timestamp": "2026-01-01"}
    period = start | {"end_timestamp": "2026-01-02"}
    lines = [
        make_command_line(
            "organizer", secret=made_up.SECRET, newlogin="desk", newpassword="pw"
        ),
        make_command_line("user", **organizer_auth, newlogin="hub", newpassword="pw"),
    ]
    for name in map(str, range(size)):
        talk = {
            "talk": name,
            "title": "",
            "room": 1,
            "initial_evaluation": 5,
            "eventname": name,
        }
        lines += [
            make_command_line(
                "user", **organizer_auth, newlogin=name, newpassword="pw"
            ),
            make_command_line("event", **organizer_auth, **period, eventname=name),
            make_command_line(
                "talk", **organizer_auth, **start, **talk, speakerlogin=name
            ),
            make_command_line("friends", login1="hub", password="pw", login2=name),
            make_command_line("friends", login1=name, password="pw", login2="hub"),
            make_command_line("register_user_for_event", **hub_auth, eventname=name),
            make_command_line(
                "register_user_for_event", login=name, password="pw", eventname=name
            ),
            make_command_line("friends_talks", **hub_auth, **period, limit=1),
            make_command_line("friends_events", **hub_auth, event=name),
            make_command_line("user_plan", login="hub", limit=1),
        ]
    return made_up.make_log_rows(lines)


def test_skewed_user_does_not_cause_join_explosion(spark, scratch_sizes):
    size = 500
    history = History(
        Replay(
            made_up.make_dataframe(spark, "command_log", _make_skewed_log(size)),
            made_up.SECRET,
        )
    )
    for command in ("friends_talks", "friends_events", "user_plan"):
        assert ANSWER_BUILDERS[command](history).count() == size
    assert max(scratch_sizes) == history.replay.length
