"""Shared streaming helpers: file sources and exactly-once micro-batch commits."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lectern.schema import schema_of
from lectern.sources.scratch import scratch_scope
from lectern.sources.store import Store


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, assuming rows that share a key are exact duplicates.

    Streaming deduplication has no map-side step, so a heavily duplicated key would be shuffled to
    a single task. To avoid that skew, each Arrow batch is deduplicated before the shuffle.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(columns, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def build_store_writer(
    stream: DataFrame,
    store_folder: str,
    checkpoint_folder: str,
    commit: Callable[..., object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``commit(store, batch, **marks)`` exactly once per micro-batch.

    ``commit`` must forward the marks to ``Store.commit``. They identify the batch, so that one
    replayed after a restart can be detected. A replayed batch is still evaluated, because that
    rebuilds the streaming state. The caller sets the trigger and starts the writer.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = stream.sparkSession
        store = Store(spark, store_folder)
        batch_key = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        if store.marks.get("last_batch") == batch_key:
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            commit(store, batch, last_batch=batch_key)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", str(checkpoint_folder))


def limit_broadcasts(batch: DataFrame) -> SparkSession:
    """Cap the broadcast threshold at ``spark.lectern.batchBroadcastBytes`` and return the session.

    A batch of commands runs hundreds of joins, and each would collect its smaller side to the
    driver again. Only the stream's cloned session is changed, not the one that started it.
    """
    spark = batch.sparkSession
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    limits = spark.conf.get(conf_key), spark.conf.get(
        "spark.lectern.batchBroadcastBytes", "1m"
    )
    spark.conf.set(conf_key, min(limits, key=_parse_byte_size))
    return spark


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
