"""Helpers for choosing partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Below this many lines, task startup and file write overhead outweigh the extra parallelism.
LINES_PER_TASK = 10_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if 2 * num_splits > num_cores:
        return df
    num_partitions = min(num_cores, df.count() // LINES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def task_rows(spark: SparkSession) -> int:
    """How many rows one task should sort or group: ``spark.lectern.taskRows``."""
    return int(spark.conf.get("spark.lectern.taskRows", "1000000"))


def task_count_for(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks for ``row_count`` rows, at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / task_rows(spark))
    )
