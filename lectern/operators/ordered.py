"""Skew-resistant row numbers, top-k and running totals per key.

A plain window sorts each key in one task, which stalls when one day, event or talk holds a
third of the rows, or when there is no partition key. These operators range-partition the rows
into ordered slices of similar size. The window runs per slice, and one summary row per key and
slice carries the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.sources.scratch import materialize, materialize_and_count

Order = Sequence[Column | str]

# Up to this limit Spark trims each key's rows before the shuffle (its window group limit).
MAP_SIDE_LIMIT = 1000


def single_task_rows(spark: SparkSession) -> int:
    """How many rows are too few to be worth splitting: ``spark.lectern.singleTaskRows``."""
    return int(spark.conf.get("spark.lectern.singleTaskRows", "100000"))


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with row number ``pos``, or all if ``limit <= 0``."""
    if limit <= 0:
        return with_row_number(rows, keys, order)
    if limit > MAP_SIDE_LIMIT:
        return with_row_number(rows, keys, order).filter(f"pos <= {limit}")
    if not keys:
        rows = rows.orderBy(*order).limit(limit)
    ranked = rows.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"pos <= {limit}").withColumn(
        "pos", F.expr("CAST(pos AS bigint)")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str = "pos",
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_window_columns(
        rows, keys, order, totals={output_col: "1"}, at_most=at_most
    )


def first_row_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key, using map-side aggregation."""
    value_cols = ", ".join(column for column in rows.columns if column != key)
    deduplicated = rows.groupBy(key).agg(
        F.expr(f"min_by(struct({value_cols}), {order_by}) AS _first")
    )
    return deduplicated.select(key, "_first.*")


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add ordered window columns per key, given as mappings of column name to SQL expression.

    ``totals`` are running sums of non-null values, including the current row. ``previous`` and
    ``following`` give the nearest non-null value in an earlier or later row; both require
    ``order`` to be plain column names. ``at_most`` is a known upper bound on rows per key. If it
    fits in a single task, the skew detection pass is skipped.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    sliced, is_split = _range_partition(rows, keys, order, at_most)
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        name: F.expr(f"sum({sql})").over(running_window) for name, sql in totals.items()
    }
    for window_fn, expressions in (("lag", previous), ("lead", following)):
        for name, sql in expressions.items():
            window_cols[name] = _nearest_non_null(
                window_fn, sql, ["_slice", *keys], order
            )
    result = sliced.withColumns(window_cols)
    if is_split:
        carries = _compute_carries(sliced, keys, order, totals, previous, following)
        result = result.withColumn("_run", F.struct("_slice", *keys)).join(
            carries, "_run"
        )
        result = result.withColumns(
            {name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in totals}
            | {
                name: F.coalesce(name, f"_carry.{name}")
                for name in (*previous, *following)
            }
        )
    return result.select(*dict.fromkeys([*rows.columns, *window_cols]))


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Order, at_most: int | None
) -> tuple[DataFrame, bool]:
    """Return the rows with a ``_slice`` ID that follows the sort order, and whether they were split.

    Range boundaries come from a sample, so the slices are materialized before use.
    ``_tie`` allows a partition boundary to fall between equal rows.
    """
    df = rows.withColumn("_slice", F.lit(0))
    if at_most is not None and at_most <= single_task_rows(rows.sparkSession):
        return df, False
    df, row_count = materialize_and_count(df)
    if not _has_oversized_key(df, keys, row_count):
        return df, False
    with_tiebreaker = df.withColumn("_tie", F.monotonically_increasing_id())
    partitioned = with_tiebreaker.repartitionByRange(*keys, *order, "_tie").drop("_tie")
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id())), True


def _has_oversized_key(df: DataFrame, keys: Sequence[str], row_count: int) -> bool:
    """Check whether any key exceeds both the single-task limit and the average partition size."""
    spark = df.sparkSession
    threshold = max(
        single_task_rows(spark),
        row_count // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if row_count <= threshold or not keys:
        return row_count > threshold
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] > threshold


def _compute_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Order,
    totals: Mapping[str, str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """For each key and slice (``_run``), compute the carry-over from other slices (``_carry``)."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = [f"sum({sql}) AS {name}" for name, sql in totals.items()]
    carry_cols = [F.sum(name).over(preceding_window).alias(name) for name in totals]
    for window_fn, agg_fn, expressions in (
        ("lag", "max_by", previous),
        ("lead", "min_by", following),
    ):
        for name, sql in expressions.items():
            sort_key = f"struct({', '.join(order)})"
            agg_exprs.append(
                f"{agg_fn}({sql}, {sort_key}) FILTER (WHERE ({sql}) IS NOT NULL) AS {name}"
            )
            carry_cols.append(
                _nearest_non_null(window_fn, name, keys, ["_slice"]).alias(name)
            )
    summaries = sliced.groupBy("_slice", *keys).agg(*map(F.expr, agg_exprs))
    return summaries.select(
        F.struct("_slice", *keys).alias("_run"), F.struct(*carry_cols).alias("_carry")
    )


def _nearest_non_null(
    window_fn: str, sql: str, keys: Sequence[str], order: Order
) -> Column:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return F.expr(
        f"{window_fn}({sql}) IGNORE NULLS OVER ({partition_by} ORDER BY {', '.join(order)})"
    )
