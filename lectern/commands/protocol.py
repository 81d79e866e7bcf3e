"""The command protocol: supported commands, their allowed roles and their required arguments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Command:
    """A command definition. If ``roles`` is empty, the caller does not need an account."""

    roles: tuple[str, ...]
    arguments: str = ""
    caller_argument: str = "login"

    @property
    def required(self) -> tuple[str, ...]:
        credentials = (self.caller_argument, "password") if self.roles else ()
        return (*credentials, *self.arguments.split())


ANYONE = ()
PARTICIPANT = ("usr",)
ORGANIZER = ("org",)

# Command and argument names as clients send them.
WRITE_COMMANDS = {
    "organizer": Command(ANYONE, "secret newlogin newpassword"),
    "user": Command(ORGANIZER, "newlogin newpassword"),
    "event": Command(ORGANIZER, "eventname start_timestamp end_timestamp"),
    "talk": Command(
        ORGANIZER,
        "speakerlogin talk title start_timestamp room initial_evaluation eventname",
    ),
    "proposal": Command(PARTICIPANT, "talk title start_timestamp"),
    "reject": Command(ORGANIZER, "talk"),
    "evaluation": Command(PARTICIPANT, "talk rating"),
    "register_user_for_event": Command(PARTICIPANT, "eventname"),
    "attendance": Command(PARTICIPANT, "talk"),
    "friends": Command(PARTICIPANT, "login2", caller_argument="login1"),
}
READ_COMMANDS = {
    "user_plan": Command(ANYONE, "login limit"),
    "day_plan": Command(ANYONE, "timestamp"),
    "best_talks": Command(ANYONE, "start_timestamp end_timestamp limit all"),
    "most_popular_talks": Command(ANYONE, "start_timestamp end_timestamp limit"),
    "attended_talks": Command(PARTICIPANT),
    "abandoned_talks": Command(ORGANIZER, "limit"),
    "recently_added_talks": Command(ANYONE, "limit"),
    "rejected_talks": Command(PARTICIPANT + ORGANIZER),
    "proposals": Command(ORGANIZER),
    "friends_talks": Command(PARTICIPANT, "start_timestamp end_timestamp limit"),
    "friends_events": Command(PARTICIPANT, "event"),
}
COMMANDS = {"open": Command(ANYONE), **WRITE_COMMANDS, **READ_COMMANDS}

ARGUMENTS = tuple(
    sorted({name for command in COMMANDS.values() for name in command.required})
)
INTEGER_ARGUMENTS = ("room", "initial_evaluation", "rating", "limit")
TIMESTAMP_ARGUMENTS = ("timestamp", "start_timestamp", "end_timestamp")
CONFIDENTIAL_ARGUMENTS = ("password", "newpassword", "secret")


def sql_list(names: Iterable[str]) -> str:
    """Format protocol names as a SQL list, such as ``('usr', 'org')``."""
    return "(" + ", ".join(f"'{name}'" for name in names) + ")"


def requires_role(*roles: str) -> str:
    """Build a SQL predicate matching commands that require an account with one of ``roles``."""
    names = (
        name for name, command in COMMANDS.items() if set(roles) & set(command.roles)
    )
    return f"command IN {sql_list(names)}"


IS_KNOWN = f"command IN {sql_list(COMMANDS)}"
