"""Site-specific configuration for the standard plans."""

from __future__ import annotations

from types import SimpleNamespace

# Row limits for site-wide rankings, per-user lists and per-user recommendations.
RANKING_LIMIT = 100
PERSONAL_LIST_LIMIT = 10
RECOMMENDATION_LIMIT = 5


class MissingSetting(LookupError):
    """Raised when a plan requires a setting that was not provided."""


class RequiredSetting:
    """Descriptor that raises ``MissingSetting`` when an unset value is read. Settings have no
    defaults because a wrong secret or date would silently produce an empty result."""

    def __init__(self, meaning: str, values: int | None = None):
        self.meaning, self.values = meaning, values

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(
        self, settings: Settings | None, owner: type | None = None
    ) -> RequiredSetting:
        if settings is None:
            return self
        raise MissingSetting(self.name)


class Settings(SimpleNamespace):
    """Plan configuration. Set the values the plan uses: ``Settings(as_of="2026-03-01", ...)``."""

    secret = RequiredSetting("what an organizer command must present")
    as_of = RequiredSetting(
        "when the export was taken: talks from then on are still to come"
    )
    period = RequiredSetting(
        "the start and end of the rankings, both included", values=2
    )
    training_end = RequiredSetting(
        "models learn from what lies before this, and are tested on the rest"
    )
    forecast_end = RequiredSetting("audiences are forecast up to this moment")
    recommendation_end = RequiredSetting("talks are recommended up to this moment")
    restore_point = RequiredSetting("the moment at which the log is cut")
    person = RequiredSetting("the login with which the SQL functions are called")
    event = RequiredSetting("the event with which the SQL functions are called")
    talk = RequiredSetting("the talk with which the SQL functions are called")
    day = RequiredSetting("the day with which the SQL functions are called")


# Settings for the sample exports, used by default when a plan is called from Python.
SAMPLE_SETTINGS = Settings(
    secret="test-secret",
    as_of="2025-10-01",
    period=("2025-01-01", "2025-09-30"),
    training_end="2025-05-01",
    forecast_end="2025-09-01",
    recommendation_end="2025-08-31",
    restore_point="2025-07-01",
    person="oriveth.kaalun",
    event="Grand Velmorra Congress 2025",
    talk="keynote-opening",
    day="2025-09-29",
)
