"""Structured Streaming jobs that keep tables, command responses and boards up to date."""
