"""Command-line interface: ``python -m lectern <job> ...``.

Master, memory and ``spark.checkpoint.dir`` come from the usual Spark configuration. The organizer
secret is read from an environment variable to keep it out of process listings.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lectern.jobs import ingest, loading, renaming, replies
from lectern.plans.catalog import standard_plans
from lectern.plans.settings import MissingSetting, RequiredSetting, Settings
from lectern.reports import sql_api
from lectern.session import start_session
from lectern.sources.command_log import take_in_raw_files
from lectern.sources.exports import Export
from lectern.sources.scratch import scratch_scope
from lectern.sources.store import Store
from lectern.streaming.batches import run_available_now
from lectern.streaming.commands import stream_ingest

SECRET_ENV_VAR = "LECTERN_ORGANIZER_SECRET"
_MISSING_SECRET_MESSAGE = (
    f"set {SECRET_ENV_VAR} to the secret that organizer commands must present"
)
_OPTIONS = {
    name: setting
    for name, setting in vars(Settings).items()
    if isinstance(setting, RequiredSetting) and name != "secret"
}


def _secret() -> str:
    if SECRET_ENV_VAR not in os.environ:
        raise SystemExit(_MISSING_SECRET_MESSAGE)
    return os.environ[SECRET_ENV_VAR]


def _flag_name(setting: str) -> str:
    return "--" + setting.replace("_", "-")


def _cmd_append_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Number the lines of new raw JSON-lines files and append them to a log."""
    take_in_raw_files(spark, args.raw, args.log)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply unprocessed log commands to a store."""
    store = ingest.ingest_log(spark, args.log, args.store, _secret())
    print(f"version {store.version}, last seq {store.marks.get('last_seq')}")


def _cmd_reply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one JSON reply for every line of a log."""
    replies.reply_to_log(spark, args.log, args.replies, _secret())


def _cmd_session(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply an additional log to a store, and reply to each line using the store's state."""
    replies.run_session(spark, args.store, args.log, args.replies, _secret())


def _cmd_rename(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rename keys using a Parquet mapping table of table_name, old_key and new_key."""
    store = renaming.rename_keys(args.store, spark.read.parquet(args.renames))
    store.read("refused_renames").show(truncate=60)


def _cmd_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the tables to their state before a given log seq or timestamp."""
    cutoff = int(args.point) if args.point.removeprefix("-").isdigit() else args.point
    ingest.restore_state(spark, args.log, args.store, _secret(), cutoff)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream log files into a store as they arrive."""
    writer = stream_ingest(
        spark, args.log, args.store, args.checkpoint, _secret(), args.replies
    )
    if args.every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _cmd_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save an export as a store, unchanged."""
    loading.save_snapshot(Export(spark, args.export).tables(), args.store)


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export into a store, enforcing schema constraints."""
    store = loading.load_export(spark, args.export, args.store)
    store.read("load_summary").orderBy("table_name", "outcome").show(50)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a store with the report functions and views."""
    sql_api.publish(Store(spark, args.store).tables())
    _show_or_write(spark.sql(args.query), args.output)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard plan on an export."""
    plans = standard_plans()
    if args.plan not in plans:
        raise SystemExit(f"no plan is called {args.plan!r}; the job 'plans' lists them")
    plan = plans[args.plan]
    values = {name: getattr(args, name) for name in _OPTIONS}
    values["secret"] = os.environ.get(SECRET_ENV_VAR)
    settings = Settings(
        **{name: value for name, value in values.items() if value is not None}
    )
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(plan).parameters
        else {}
    )
    try:
        with scratch_scope(spark):
            _show_or_write(plan(spark, args.export, **kwargs), args.output)
    except MissingSetting as exc:
        (name,) = exc.args
        message = (
            f"{args.plan} needs {_flag_name(name)}"
            if name in _OPTIONS
            else _MISSING_SECRET_MESSAGE
        )
        raise SystemExit(message) from None


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lectern", description="Conference data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name, handler, *positionals: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(action=handler)
        for positional in positionals:
            job_parser.add_argument(positional)
        return job_parser

    add_job("take-in", _cmd_append_log, "raw", "log")
    add_job("ingest", _cmd_ingest, "log", "store")
    add_job("reply", _cmd_reply, "log", "replies")
    add_job("session", _cmd_session, "log", "store", "replies")
    add_job("rename", _cmd_rename, "store", "renames")
    add_job("restore", _cmd_restore, "log", "store", "point")
    stream_parser = add_job("stream", _cmd_stream, "log", "store", "checkpoint")
    stream_parser.add_argument(
        "--replies", help="also append one JSON reply per line to this folder"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    add_job("snapshot", _cmd_snapshot, "export", "store")
    add_job("load", _cmd_load, "export", "store")
    run_parser = add_job("run", _cmd_run, "plan", "export")
    for name, setting in _OPTIONS.items():
        run_parser.add_argument(
            _flag_name(name), nargs=setting.values, help=setting.meaning
        )
    for job_parser in (add_job("sql", _cmd_sql, "store", "query"), run_parser):
        job_parser.add_argument(
            "--output", help="a new Parquet folder; without it, show the first rows"
        )
    subparsers.add_parser("plans", help="List the standard plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.job == "plans":
        plans = standard_plans().items()
        print("\n".join(f"{name:28} {inspect.getdoc(plan)}" for name, plan in plans))
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lectern").setLevel(logging.INFO)
    args.action(start_session(f"lectern {args.job}"), args)
