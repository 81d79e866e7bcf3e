"""Lectern: conference data on Spark, from the raw command log to reports and forecasts."""

__version__ = "0.1.0"
