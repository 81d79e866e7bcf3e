"""Reports that organizers use to track new talks and review proposals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordered import first_rows
from lectern.reports.cards import REVIEW_CARD, SPEAKER_CARD
from lectern.reports.measures import filter_if_given


def proposals(talks: DataFrame) -> DataFrame:
    """Return the proposed talks awaiting a decision."""
    return talks.filter("status = 'proposed'").selectExpr(*REVIEW_CARD)


def newest_first(talks: DataFrame) -> list[Column]:
    """Return sort keys that order talks by descending ``register_ts``.

    Ties are broken by descending log sequence number, if available, then by talk id.
    """
    log_order = [F.desc("created_seq")] if "created_seq" in talks.columns else []
    return [F.desc("register_ts"), *log_order, F.col("talk_id")]


def recently_added_talks(talks: DataFrame, limit: int = 0) -> DataFrame:
    """Return non-rejected talks and proposals, ranked in ``newest_first`` order."""
    latest_talks = first_rows(
        talks.filter("status <> 'rejected'"), [], newest_first(talks), limit
    )
    return latest_talks.selectExpr("pos", *SPEAKER_CARD, "register_ts")


def rejected_talks(
    talks: DataFrame, users: DataFrame, viewer: str | None = None
) -> DataFrame:
    """Return the rejected talks visible to each viewer role.

    All organizers see the same full list, so it appears once, with a null ``viewer``.
    Participants see only talks for which they are the speaker. If ``viewer`` is given, only that
    account's list is returned; it is empty if the account is unknown or has neither role.
    """
    rejected = talks.filter("status = 'rejected'")
    participants = users.filter("role = 'usr'").selectExpr("login AS speaker")
    organizer_view = rejected.selectExpr(
        "'org' AS viewer_role", "string(NULL) AS viewer", *REVIEW_CARD
    )
    speaker_view = rejected.join(participants, "speaker", "left_semi").selectExpr(
        "'usr' AS viewer_role", "speaker AS viewer", *REVIEW_CARD
    )
    visible_talks = organizer_view.unionByName(
        filter_if_given(speaker_view, "viewer", viewer)
    )
    if viewer is None:
        return visible_talks
    is_organizer = (
        not filter_if_given(users, "login", viewer).filter("role = 'org'").isEmpty()
    )
    return visible_talks.filter(
        F.col("viewer_role") == ("org" if is_organizer else "usr")
    )
