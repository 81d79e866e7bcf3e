"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is used more than once is written there as Parquet and read back. That cuts its
lineage and survives the loss of executors. It also lets later steps prune columns, and tells
the optimizer the result's real size, so that only what is really small gets broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern.sources.files import OwnFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if context.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lectern-"))
        shared = context.getCheckpointDir()
    return f"{shared.rstrip('/')}/lectern-{context.applicationId}"


def _scratch_parent(spark: SparkSession) -> str:
    return _scope.get() or _application_folder(spark)


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder, for output that the library will not remove."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made inside the block when it ends.

    Write results inside the block: DataFrames built there cannot be read afterwards.
    """
    folder = OwnFolder(spark, _scratch_parent(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist, and return the written table."""
    rows.write.save(path, "parquet")
    return rows.sparkSession.read.load(path, "parquet", rows.schema)


def freeing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function of ``(spark, ...)`` write its result down and remove its other tables."""

    @wraps(job)
    def run(spark: SparkSession, *arguments: Any, **options: Any) -> DataFrame:
        with scratch_scope(spark):
            return write_table(
                job(spark, *arguments, **options), new_folder(spark, job.__name__)
            )

    return run


def _write_measured(
    rows: DataFrame, path: str, aggregates: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    if not aggregates:
        return write_table(rows, path), {}
    observation = Observation()
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return write_table(rows.observe(observation, *columns), path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into an intermediate table."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, and evaluate SQL aggregates over the rows in the same pass."""
    path = f"{_scratch_parent(rows.sparkSession)}/scratch-{uuid4().hex}"
    return _write_measured(rows, path, aggregates)


def is_materialized(rows: DataFrame) -> bool:
    """Whether ``rows`` only filter and project one table in files."""
    step = rows._jdf.queryExecution().analyzed()
    while step.nodeName() in ("Filter", "Project"):
        step = step.child()
    return step.nodeName() == "LogicalRelation"


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` in a form that is cheap to read again, and their number.

    What only filters and projects one table in files is not written a second time.
    """
    if is_materialized(rows):
        return rows, rows.count()
    table, found = materialize_with_metrics(rows, rows="count(*)")
    return table, found["rows"]


class IterationState:
    """The state of an iterative job: saving a new state frees the space of the one before."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def save(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``measure``. The table returned by the previous call can no longer be read."""
        spark = rows.sparkSession
        folder = OwnFolder(spark, _scratch_parent(spark))
        saved = _write_measured(rows, folder.path, aggregates)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return saved
