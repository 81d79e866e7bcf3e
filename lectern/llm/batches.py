"""Run NumPy kernels on the Arrow batches of a DataFrame, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lectern.llm.arrays import counts_to_offsets, run_offsets
from lectern.session import configure_worker_pythonpath

# A kernel takes Arrow columns and returns NumPy or Arrow columns by name.
Columns = Mapping[str, np.ndarray | pa.Array | list]
Kernel = Callable[..., Columns]

# A kernel's working set is roughly a dozen times its input; at this size it fits in the CPU cache.
CHUNK_BYTES = 1 << 19
# Each batch is copied several times in the JVM and in Python, and neither releases the memory.
BATCH_BYTES = 1 << 22


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema.names).cast(
        schema
    )


def add_columns(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[Column | str],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``inputs``, one output row per input row.

    Only ``inputs`` are serialized to Python. The first must be a string or array column; its size
    determines the chunk boundaries.
    """
    _configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(kernel(*chunk), output_schema)
            for chunk in _iter_chunks(columns, chunk_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator so Spark does not re-evaluate it for each filter on its output.
    results = F.inline(F.array(F.arrow_udf(compute, schema)(*inputs)))
    passthrough_cols = [quoted(name) for name in df.drop(*output_schema.names).columns]
    return df.select(*passthrough_cols, results)


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Map each chunk of ``df``, sized by its first column, to any number of output rows."""
    _configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, CHUNK_BYTES):
                yield to_record_batch(kernel(*chunk), output_schema)

    return df.mapInArrow(compute, schema)


def map_groups(
    df: DataFrame, kernel: Kernel, schema: str, balance: bool = False
) -> DataFrame:
    """Group ``df`` by its first column, an integer key, and apply ``kernel`` to complete groups.

    The kernel receives the group offsets followed by the remaining columns. Each call handles many
    groups, so small groups are cheap. The caller must ensure that each group fits in memory.
    Each group is sorted by the second column so that task retries see the same order. With
    ``balance``, range partitioning uses a sampling pass to give tasks similar row counts even when
    group sizes are skewed.
    """
    _configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)
    key = df.columns[0]

    def apply_kernel(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, *value_cols = pa.concat_batches(batches).columns
        return to_record_batch(
            kernel(run_offsets(keys.to_numpy()), *value_cols), output_schema
        )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            if last_group_start := run_offsets(batch.column(0).to_numpy())[-2]:
                yield apply_kernel([*buffered, batch.slice(0, last_group_start)])
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield apply_kernel(buffered)

    partitioned = df.repartitionByRange(key) if balance else df.repartition(key)
    return partitioned.sortWithinPartitions(df.columns[:2]).mapInArrow(compute, schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured for the session."""
    configure_worker_pythonpath(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def _iter_chunks(columns: Sequence[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Yield row-aligned column slices with about ``size`` bytes or elements in the first column."""
    first = columns[0]
    lengths = (
        first.value_lengths()
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    boundaries = run_offsets(
        counts_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield [column.slice(start, end - start) for column in columns]
