"""Feed history queries over a data directory. Persisted results go to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.history import changes, outages, upkeep
from chargeatlas.history.backfill import gap_by_snapshot
from chargeatlas.history.cities import CityMart
from chargeatlas.history.snapshots import (
    archive_snapshots,
    build_snapshot_calendar,
    stage_snapshots,
)
from chargeatlas.models import queries as models
from chargeatlas.period import get_session_period
from chargeatlas.plans.ingest import bootstrap_warehouse
from chargeatlas.sources.feed import filter_identified_records
from chargeatlas.sources.tables import read_table
from chargeatlas.storage.warehouse import Warehouse


def _load_staged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_snapshots(read_table(spark, data_dir, "station_feed"))


def _load_snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_snapshot_calendar(
        filter_identified_records(read_table(spark, data_dir, "station_feed"))
    )


def stage_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the daily snapshots and return one cleaned row per snapshot and station."""
    return archive_snapshots(
        Warehouse.temporary(spark), _load_staged_snapshots(spark, data_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added, removed or changed each day, with the columns that changed."""
    return changes.feed_changes(read_table(spark, data_dir, "station_feed"))


def station_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of station location, status and equipment."""
    history_table = Warehouse.temporary(spark).table(*upkeep.VERSIONS)
    history_table.replace(
        changes.version_history(
            _load_staged_snapshots(spark, data_dir),
            _load_snapshot_calendar(spark, data_dir),
        )
    )
    return history_table.read()


def upsert_stations_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored table of staged stations and return the result."""
    warehouse = bootstrap_warehouse(
        Warehouse.temporary(spark), data_dir, ["ev_stations"]
    )
    return upkeep.update_known_stations(
        warehouse, read_table(spark, data_dir, "station_feed")
    )


def incremental_city_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all snapshots in order and return the city mart with each city's last change time."""
    mart = CityMart(Warehouse.temporary(spark))
    mart.advance(
        _load_staged_snapshots(spark, data_dir),
        calendar=_load_snapshot_calendar(spark, data_dir),
    )
    return mart.read()


def backfill_gap_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the state gap ranking for every snapshot, with the daily change in station count."""
    registrations_df = models.stg_registrations(spark, data_dir)
    return gap_by_snapshot(
        _load_staged_snapshots(spark, data_dir),
        registrations_df,
        get_session_period(spark),
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station outage with its duration and outcome."""
    return outages.find_station_outages(
        _load_staged_snapshots(spark, data_dir),
        _load_snapshot_calendar(spark, data_dir),
    )


def port_availability_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability of each state's built ports across all snapshots."""
    return outages.compute_port_availability(_load_staged_snapshots(spark, data_dir))
