"""Job that incrementally updates a warehouse's history tables from the feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from chargeatlas.history import changes
from chargeatlas.history.cities import CityMart
from chargeatlas.history.merges import upsert_stations
from chargeatlas.history.snapshots import (
    archive_snapshots,
    build_snapshot_calendar,
    stage_snapshots,
)
from chargeatlas.models.staging import STATIONS
from chargeatlas.session import run_together
from chargeatlas.storage.tables import VersionedTable
from chargeatlas.storage.warehouse import CURATED, Warehouse

CHANGES = (CURATED, "station_changes")
VERSIONS = (CURATED, "station_versions")
KNOWN_STATIONS = (CURATED, "known_stations")


def update_known_stations(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the table of all stations ever listed, and return that table.

    On the first run, the table is seeded with the raw-layer stations that have an ID.
    """
    stations_table = warehouse.table(*KNOWN_STATIONS)
    if stations_table.is_new():
        stations_table.replace(
            STATIONS.stage(warehouse.stations.read()).filter("station_id IS NOT NULL")
        )
    upsert_stations(stations_table, feed_df)
    return stations_table.read()


def _update_incrementally(
    table: VersionedTable,
    archive_df: DataFrame,
    feed_df: DataFrame,
    compute_fn: Callable[[DataFrame, DataFrame], DataFrame],
    extend_fn: Callable[[DataFrame, DataFrame, Column], DataFrame],
) -> None:
    """Update a history table from the archive and label it with the latest snapshot.

    The archive is read from a watermark onward: the latest snapshot that the table already
    covers and that is older than every snapshot in the feed.
    """
    current_version = table.current()
    snapshot_micros = unix_micros("snapshot_at")
    is_processed = (
        snapshot_micros <= int(current_version.label) if current_version else lit(False)
    )
    is_unaffected = is_processed & (
        snapshot_micros < feed_df.agg(F.min(snapshot_micros)).scalar()
    )
    watermark_micros, latest_micros = archive_df.agg(
        F.max(when(is_unaffected, snapshot_micros)), F.max(snapshot_micros)
    ).first()
    if latest_micros is None:
        return
    if watermark_micros is None:
        history_df = compute_fn(archive_df, build_snapshot_calendar(archive_df))
    else:
        watermark = timestamp_micros(lit(watermark_micros))
        recent_df = archive_df.filter(col("snapshot_at") >= watermark)
        history_df = extend_fn(
            table.read(),
            compute_fn(recent_df, build_snapshot_calendar(recent_df)),
            watermark,
        )
    table.replace(history_df, label=str(latest_micros))


def update_history(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Archive the feed's snapshots and update the downstream tables.

    The feed only needs to contain new or corrected snapshots, but each must be complete.
    The job is idempotent and safe to rerun after an interruption.
    """
    archive_df = archive_snapshots(warehouse, stage_snapshots(feed_df))
    changes_table = warehouse.table(*CHANGES)
    versions_table = warehouse.table(*VERSIONS)
    (earliest_micros,) = feed_df.agg(F.min(unix_micros("snapshot_at"))).first()
    updates = [
        lambda: _update_incrementally(
            changes_table,
            archive_df,
            feed_df,
            changes.snapshot_changes,
            changes.extend_changes,
        ),
        lambda: _update_incrementally(
            versions_table,
            archive_df,
            feed_df,
            changes.version_history,
            changes.extend_versions,
        ),
        lambda: CityMart(warehouse).advance(
            archive_df, corrected_micros=earliest_micros
        ),
        lambda: update_known_stations(warehouse, feed_df),
    ]
    run_together(warehouse.spark, updates)
