"""Streaming queries, each run to completion on a data directory's feed in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.plans.gate import latest_ingestion_time
from chargeatlas.plans.ingest import bootstrap_warehouse
from chargeatlas.plans.transform import read_model
from chargeatlas.sources.tables import stream_table
from chargeatlas.storage.warehouse import ANALYTICS, Warehouse
from chargeatlas.streaming import latest, monitors, refresh, transitions


def stream_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw stations and marts from the entire feed, then return the gap mart."""
    static_tables = ["ev_registrations", "census_population", "dim_geography"]
    warehouse = bootstrap_warehouse(Warehouse.temporary(spark), data_dir, static_tables)
    feed = stream_table(spark, data_dir, "station_feed")
    refresh.refresh_on_arrival(feed, warehouse).awaitTermination()
    # A feed with no files triggers no micro-batch, so the models may not have been built yet.
    refresh.rebuild_models_if_stale(warehouse)
    return read_model(warehouse, "adoption_vs_infrastructure").select(
        "state",
        latest_ingestion_time(warehouse.stations.read()).scalar().alias("snapshot_at"),
        "total_stations",
        "open_stations",
        "stations_with_dc_fast",
        "stations_per_100k",
        "ev_count",
        "evs_per_station",
    )


def stream_latest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated record for each station in the feed."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "station_feed")
    latest.track_latest_stations(feed, warehouse).awaitTermination()
    return latest.latest_stations(warehouse)


def stream_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station status changes between snapshots."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "station_feed")
    transitions.track_status_transitions(feed, warehouse).awaitTermination()
    return transitions.status_transitions(warehouse)


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct source updates per day and state."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "station_feed")
    monitors.track_daily_updates(feed, warehouse).awaitTermination()
    return warehouse.read(ANALYTICS, monitors.DAILY_UPDATES)


def stream_feed_arrivals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, DC fast and late records per snapshot and region."""
    warehouse = bootstrap_warehouse(
        Warehouse.temporary(spark), data_dir, ["dim_geography"]
    )
    feed = stream_table(spark, data_dir, "station_feed")
    monitors.track_feed_arrivals(feed, warehouse).awaitTermination()
    return warehouse.read(ANALYTICS, monitors.FEED_ARRIVALS)
