"""Reference SQL implementations of the plans, in DuckDB's dialect.

Each file is named after its plan and is written for clarity rather than scalability. The tests
compare each plan's output with the result of its reference query.
"""

from __future__ import annotations

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return SQL text by plan name. Queries expect each exported table as a view of that name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
