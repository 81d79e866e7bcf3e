"""Join and union helpers that distribute skewed keys across many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.conditions import isin_sql
from lectern.operators.partitions import task_rows, task_count_for
from lectern.sources.scratch import materialize_with_metrics

# Target number of rows per salt bucket when a hot key is split.
ROWS_PER_SALT = 1024
# Salt buckets are smaller than a task, since several may hash to the same partition.
BUCKETS_PER_TASK = 8
# Number of rows to sample per salt bucket when detecting hot keys.
SAMPLES_PER_BUCKET = 50


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def hide_partitioning(rows: DataFrame, *keys: str) -> DataFrame:
    """Prevent upstream and downstream operators from sharing a shuffle on these keys.

    Adaptive query execution (AQE) splits a skewed join only if its shuffles are not shared.
    ``least(key, key)`` preserves the value but hides the partitioning from the optimizer.
    """
    return rows.withColumns({key: F.expr(f"least({key}, {key})") for key in keys})


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate over the same keys."""
    join_keys = [keys] if isinstance(keys, str) else keys
    return rows.join(hide_partitioning(aggregate_df, *join_keys), keys, how)


def join_nullable_key(
    rows: DataFrame, parents: DataFrame, key: str, spread: str
) -> DataFrame:
    """Left join on a string key that is often null.

    A shuffle would send all null keys to one task, so those rows are partitioned by ``spread``,
    a SQL expression that varies between rows. They remain unmatched.
    """
    condition = f"coalesce({key}, string({spread})) = _parent_key AND {key} IS NOT NULL"
    joined = rows.join(
        parents.withColumnRenamed(key, "_parent_key"), F.expr(condition), "left"
    )
    return joined.drop("_parent_key")


def broadcast_bytes(spark: SparkSession) -> int:
    """The largest measured size worth broadcasting: ``spark.lectern.broadcastBytes``."""
    return int(spark.conf.get("spark.lectern.broadcastBytes", str(32 << 20)))


def broadcast_if_small(table: DataFrame, size: int) -> DataFrame:
    """Mark a table for broadcast if its measured size is within ``spark.lectern.broadcastBytes``.

    Beyond that a join with it shuffles, and adaptive execution splits the hot keys.
    """
    return F.broadcast(table) if size <= broadcast_bytes(table.sparkSession) else table


def materialize_lookup(rows: DataFrame, extra_bytes: str = "0") -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is small enough.

    ``extra_bytes`` is a SQL expression for the size of a row's strings and arrays.
    """
    row_bytes = f"{8 * len(rows.columns) + 16}L + coalesce({extra_bytes}, 0)"
    table, metrics = materialize_with_metrics(
        rows, bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    return broadcast_if_small(table, metrics["bytes"])


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    AQE detects skew by input size, so it misses a key with modest input and huge output.
    Each hot key's ``left`` rows are salted into small buckets, and its ``right`` rows are
    replicated to every bucket. The salt is a hash of the row, so pass the side without
    duplicate rows as ``left``.
    """
    keys = list(keys)
    num_buckets = F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _shares")
    hot_keys = left.groupBy(*keys).agg(num_buckets).filter("_shares > 1")
    row_salt = F.expr(
        f"pmod(xxhash64({', '.join(left.columns)}), coalesce(_shares, 1))"
    )
    all_salts = F.expr("explode(sequence(0L, coalesce(_shares, 1) - 1))")
    salted = join_aggregate(left, hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = join_aggregate(right, hot_keys, keys, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_salt"])
        .drop("_salt")
    )


def join_bounded_output(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], matches: int = 1
) -> DataFrame:
    """Inner join with bounded output per task. ``other`` has up to ``matches`` rows per key.

    AQE sizes tasks by compressed input and does not split a hot key until it reaches hundreds
    of megabytes, which become gigabytes once joined and sorted or grouped. This join scales the
    partition count with the row count and salts hot keys by row hash. Sampling affects only the
    partitioning, never the result, but it rescans ``rows``, so materialize them first.
    """
    spark, keys = rows.sparkSession, list(keys)
    if matches > ROWS_PER_SALT:
        # A bound this large may be a gross overestimate, which would create many idle tasks.
        matches = other.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    rows = rows.dropna(subset=keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    estimated_rows, hot_keys = _estimate_key_buckets(
        rows, key_hash, task_rows(spark) / matches / BUCKETS_PER_TASK
    )
    if estimated_rows * matches <= task_rows(spark):
        return rows.join(other, keys)
    extra_buckets = (
        f"if({isin_sql(key_hash, hashes)}, {n - 1}, 0)"
        for n, hashes in hot_keys.items()
    )
    num_buckets = " + ".join(["1L", *extra_buckets])
    row_salt = F.expr(f"pmod(xxhash64({', '.join(rows.columns)}), {num_buckets})")
    all_salts = F.expr(f"explode(sequence(0L, {num_buckets} - 1))")
    num_partitions = task_count_for(spark, estimated_rows * matches)
    join_keys = [*keys, "_salt"]
    salted = rows.withColumn("_salt", row_salt).repartition(num_partitions, *join_keys)
    replicated = other.withColumn("_salt", all_salts).repartition(
        num_partitions, *join_keys
    )
    return salted.join(replicated.hint("merge"), join_keys).drop("_salt")


def _estimate_key_buckets(
    rows: DataFrame, key: str, bucket_size: float
) -> tuple[float, dict[int, list[int]]]:
    """Estimate the row count and the keys exceeding ``bucket_size``, grouped by buckets needed."""
    fraction = min(SAMPLES_PER_BUCKET / bucket_size, 1.0)
    sampled = rows.sample(fraction, seed=1).groupBy(F.expr(f"{key} AS key"))
    key_sizes = sampled.agg(F.expr(f"count(*) / {fraction}D AS size"))
    num_buckets = F.expr(
        f"bigint(pow(2, ceil(log2(greatest(size / {max(bucket_size, 1)}D, 1)))))"
    )
    grouped = key_sizes.withColumn("shares", num_buckets).groupBy("shares")
    stats = grouped.agg(
        F.sum("size"), F.expr("collect_list(if(shares > 1, key, NULL))")
    ).collect()
    return sum(size for _, size, _ in stats), {
        n: hot_keys for n, _, hot_keys in stats if hot_keys
    }


def repeat_rows(rows: DataFrame, count_sql: str) -> DataFrame:
    """Repeat each row ``count_sql`` times (at least once), exploding arrays of bounded size."""
    chunks = f"explode(sequence(CAST({count_sql} AS bigint), 1L, -{ROWS_PER_SALT}L))"
    copies = f"explode(sequence(1L, least(_left, {ROWS_PER_SALT}L)))"
    chunked = rows.withColumn("_left", F.expr(chunks))
    return chunked.withColumn("_copy", F.expr(copies)).drop("_left", "_copy")
