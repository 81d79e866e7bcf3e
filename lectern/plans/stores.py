"""Plans that build, update and validate whole stores. Written output is read back and returned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lectern.jobs import ingest, loading
from lectern.plans.settings import SAMPLE_SETTINGS, Settings
from lectern.reports import quality
from lectern.schema import TABLE_NAMES
from lectern.sources.exports import Export
from lectern.sources.scratch import new_folder
from lectern.sources.store import Store


def _import_snapshot(site: Export) -> Store:
    return loading.save_snapshot(site.tables(), new_folder(site.spark, "store"))


def replay_log(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build a store from the command log."""
    log_folder = Export(spark, data_dir).path("command_log")
    store = ingest.ingest_log(
        spark, log_folder, new_folder(spark, "store"), settings.secret
    )
    return store.tables().stacked()


def state_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build a point-in-time store by replaying the command log up to the restore point."""
    log_folder = Export(spark, data_dir).path("command_log")
    store_folder = new_folder(spark, "store")
    store = ingest.restore_state(
        spark, log_folder, store_folder, settings.secret, settings.restore_point
    )
    return store.tables().stacked()


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exported tables as a store, unchanged."""
    return _import_snapshot(Export(spark, data_dir)).tables().stacked()


def build_updated_store(site: Export, settings: Settings) -> Store:
    """Save the exported tables as a store and apply the commands received since the export."""
    log_folder = site.path("new_commands")
    return ingest.ingest_log(
        site.spark, log_folder, _import_snapshot(site).folder, settings.secret
    )


def apply_new_commands(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Apply the commands received since the export and return the updated tables."""
    return build_updated_store(Export(spark, data_dir), settings).tables().stacked()


def _build_merged_store(
    site: Export, settings: Settings, tables: Sequence[str]
) -> Store:
    """Build a store from only the given export tables and merge in the new commands."""
    initial_tables = {name: site.state(name) for name in tables if name in TABLE_NAMES}
    store = Store(site.spark, new_folder(site.spark, "store")).commit(initial_tables)
    return ingest.ingest(store, site.new_commands, settings.secret, tables)


def merge_talk_changes(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Upsert talks from the new commands, and list the talks inserted or updated."""
    return _build_merged_store(
        Export(spark, data_dir), settings, ingest.PROGRAMME
    ).read("talk_changes")


def merge_friend_changes(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Merge the new commands into friendships and pending requests, and list the changes."""
    return _build_merged_store(
        Export(spark, data_dir), settings, ingest.FRIEND_GRAPH
    ).read("friend_changes")


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export with schema constraints enforced, and count rows per table and outcome."""
    return loading.load_export(spark, data_dir, new_folder(spark, "store")).read(
        "load_summary"
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported values that violate the schema's column constraints."""
    return quality.domain_violations(
        Export(spark, data_dir).exported_tables("users", "talks", "ratings")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the export with no matching user, event or talk."""
    return quality.orphan_rows(Export(spark, data_dir).exported_tables())


def talks_outside_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported talks that start outside their event's time range."""
    export = Export(spark, data_dir)
    return quality.talks_outside_event(export.talks, export.conf_events)
