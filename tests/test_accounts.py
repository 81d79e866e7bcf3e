"""Test login conflicts between organizers and participants. All credentials are synthetic."""

import pytest

from lectern.commands import accounts, audit
from lectern.commands.replay import Replay
from tests import made_up
from tests.line_by_line import ReferenceSite
from tests.made_up import SECRET, make_log_rows, make_command_line
from tests.support import assert_same_rows


def _make_login_conflict_chain(prefix, depth):
    """Yield commands where each organizer tries to claim the next one's login for a participant."""
    for n in range(depth):
        yield make_command_line(
            "organizer", secret=SECRET, newlogin=f"{prefix}{n}", newpassword="p"
        )
        yield make_command_line(
            "user",
            login=f"{prefix}{n}",
            password="p",
            newlogin=f"{prefix}{n + 1}",
            newpassword="p",
        )


def _replay_lines(spark, lines):
    log = make_log_rows(lines)
    replay = Replay(made_up.make_dataframe(spark, "command_log", log), SECRET)
    assert_same_rows(
        replay.accounts.select("login", "pssw", "role"),
        ReferenceSite().run(log).tables()["users"],
    )
    return replay


def test_resolves_deep_login_conflict_chain(spark):
    replay = _replay_lines(spark, _make_login_conflict_chain("o", 500))
    assert_same_rows(
        audit.organizers(replay), [(f"o{n}", 2 * n + 1, 1) for n in range(0, 500, 2)]
    )
    expected_creators = [(f"o{n + 1}", f"o{n}") for n in range(0, 500, 2)]
    assert_same_rows(
        replay.new_users.select("login", "created_by").dropna(), expected_creators
    )


@pytest.mark.parametrize("sequential", [1, 4])
def test_resolves_conflicts_exceeding_sequential_limit(spark, monkeypatch, sequential):
    monkeypatch.setattr(accounts, "SEQUENTIAL_CONTESTS", sequential)
    _replay_lines(
        spark,
        [
            text
            for depth in range(1, 8)
            for text in _make_login_conflict_chain(f"d{depth}-", depth)
        ],
    )
