"""SQL conditions built from Python values."""

from __future__ import annotations

from collections.abc import Collection


def isin_sql(column: str, values: Collection[int]) -> str:
    """Build a SQL ``IN`` predicate, avoiding the per-value JVM calls of ``Column.isin``."""
    return (
        f"({column} IN ({', '.join(map(str, sorted(values)))}))" if values else "false"
    )
