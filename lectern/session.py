"""SparkSession creation and configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One batch of commands runs more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every AQE plan update sends a plan description to listeners, and simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    name: str = "lectern", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended tuning, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return builder.getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """In local mode, add the library's import root to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[1])
    if spark.sparkContext.master.startswith("local") and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
