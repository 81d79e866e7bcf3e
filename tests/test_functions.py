"""Test that timestamp and JSON expressions are independent of the session time zone."""

from datetime import date

import pytest

from lectern.functions import times


def test_timestamp_literal_rejects_time_zone_offset():
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_literal("2025-03-30 02:30+01:00")
