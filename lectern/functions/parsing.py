"""SQL expressions for strict parsing of string arguments. Malformed values become null."""

from __future__ import annotations

# Spark's casts alone are too lenient: they accept a bare year and drop a time zone offset.
_INTEGER = " *[+-]?[0-9]+ *"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,6})?)?"


def _cast_if_matching(expr: str, pattern: str, data_type: str) -> str:
    return (
        f"if({expr} RLIKE '(?s)^{pattern}(?!.)', try_cast({expr} AS {data_type}), NULL)"
    )


def parse_integer(expr: str) -> str:
    """Build SQL to parse a 32-bit integer: ASCII digits, optional sign and surrounding spaces."""
    return _cast_if_matching(expr, _INTEGER, "int")


def parse_timestamp(expr: str) -> str:
    """Build SQL to parse a valid ``YYYY-MM-DD``, with optional ``HH:MM[:SS[.ffffff]]``, no zone."""
    return _cast_if_matching(expr, f"{_DATE}([ T]{_TIME})?", "timestamp_ntz")
