"""Helpers for comparing results as multisets of Python tuples and inspecting query plans."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lectern.schema import Tables


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or iterables of tuples match in any order, counting duplicates."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def assert_same_tables(tables: Tables, expected: dict[str, list]) -> None:
    for name, table in tables.by_name().items():
        assert_same_rows(table, expected[name])


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.sql(query)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_row_metrics(df: DataFrame) -> Counter:
    """Execute the DataFrame and count shuffle (``shuffled``) and join output (``joined``) rows."""
    df.collect()
    row_counts = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            row_counts["shuffled"] += (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        elif "Join" in name:
            row_counts["joined"] += node.metrics().apply("numOutputRows").value()
    return row_counts
