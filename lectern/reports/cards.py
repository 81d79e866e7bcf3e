"""Standard talk column projections ("cards") used in reports and responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

CARD = ("talk_id AS talk", "start_ts AS start_timestamp", "title", "room")
REVIEW_CARD = (
    "talk_id AS talk",
    "speaker AS speakerlogin",
    "start_ts AS start_timestamp",
    "title",
)
SPEAKER_CARD = (*REVIEW_CARD, "room")


def with_card(
    df: DataFrame, talks: DataFrame, card_exprs: Sequence[str], *trailing_cols: str
) -> DataFrame:
    """Join to ``talks``, drop ``talk_id`` and append ``card_exprs``, then ``trailing_cols``."""
    leading_cols = [
        name for name in df.columns if name != "talk_id" and name not in trailing_cols
    ]
    return df.join(talks, "talk_id").selectExpr(
        *leading_cols, *card_exprs, *trailing_cols
    )
