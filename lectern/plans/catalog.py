"""Lookup of the standard plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import answers, forecasts, friends, interfaces, log, reports, stores

Plan = Callable[[SparkSession, str], DataFrame]


def standard_plans() -> dict[str, Plan]:
    """Return the plan modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in (reports, friends, log, answers, stores, interfaces, forecasts)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }
