"""Wall-clock time expressions whose results do not depend on the session's time zone.

Spark's ``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` using the session time zone,
which shifts times that fall into a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = str | date | datetime


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(f"conference times carry no zone, got {value!r}")
    return F.expr(f"TIMESTAMP_NTZ '{parsed}'")


def starts_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Check whether ``start_ts`` is between ``start`` and ``end``, inclusive."""
    return F.col("start_ts").between(timestamp_literal(start), timestamp_literal(end))


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"make_timestamp_ntz(year({column}), month({column}), day({column}), hour({column}), 0, 0)"
    )


def format_month(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.expr(f"substring_index(CAST(CAST({column} AS date) AS string), '-', 2)")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return F.expr(f"CAST({end} - {start} AS decimal(20, 6))")
