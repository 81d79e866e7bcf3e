"""Streaming jobs for the command log: ingestion, replies and traffic monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lectern.commands.decode import parse_commands
from lectern.commands.protocol import IS_KNOWN
from lectern.functions.times import truncate_to_hour
from lectern.jobs.ingest import ingest
from lectern.jobs.replies import ingest_and_reply
from lectern.sources.store import Store
from lectern.sources.totals import added_up
from lectern.streaming.batches import (
    read_file_stream,
    deduplicate_stream,
    build_store_writer,
    limit_broadcasts,
)


def stream_ingest(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    checkpoint_folder: str,
    secret: str,
    reply_folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Ingest new log files into a store, writing a reply per line if ``reply_folder`` is set.

    Files must arrive in ascending seq order; rows within a batch may be in any order. Rows at or
    below the store's last seq are not applied. After each batch the store matches a full replay
    of all lines so far. Replies are never updated once written.
    """
    commands = read_file_stream(spark, "command_log", input_folder, files_per_batch)
    apply_batch = partial(ingest, secret=secret)
    if reply_folder is not None:
        apply_batch = partial(
            ingest_and_reply, secret=secret, reply_folder=reply_folder
        )

    def commit(store: Store, batch: DataFrame, **marks: str) -> None:
        apply_batch(
            Store(limit_broadcasts(batch), store.folder, store.version), batch, **marks
        )

    return build_store_writer(commands, store_folder, checkpoint_folder, commit)


def stream_command_traffic(
    commands: DataFrame, store_folder: str, checkpoint_folder: str
) -> DataStreamWriter:
    """Maintain the ``traffic`` table: total and bad-argument line counts per hour and command.

    Each seq is counted once, in the hour of its ``ingest_ts``, however late it arrives. That rules
    out a watermark, so the streaming state retains every seq seen.
    """
    label_sql = f"""CASE WHEN command IS NULL THEN '(malformed)'
                     WHEN {IS_KNOWN} THEN command ELSE '(unknown)' END"""
    lines = parse_commands(commands).select(
        "seq",
        truncate_to_hour("ingest_ts").alias("hour_start"),
        F.expr(f"{label_sql} AS command"),
        F.expr("if(faults > 0, 1L, 0L) AS bad_argument_lines"),
    )
    new_lines = deduplicate_stream(lines, "seq").selectExpr(
        "hour_start", "command", "1L AS lines", "bad_argument_lines"
    )

    def commit(store: Store, deltas: DataFrame, **marks: str) -> None:
        traffic = added_up(store, "traffic", deltas, ["hour_start", "command"])
        store.commit(amend={"traffic": traffic}, **marks)

    return build_store_writer(new_lines, store_folder, checkpoint_folder, commit)
