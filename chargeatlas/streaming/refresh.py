"""Refresh the raw station table and the marts from the latest snapshot as feed data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chargeatlas.plans.gate import latest_ingestion_time
from chargeatlas.plans.transform import build_models
from chargeatlas.schemas import STATION_FIELDS
from chargeatlas.sources.feed import filter_feed
from chargeatlas.sources.stations import cast_station_fields
from chargeatlas.storage.tables import VersionedTable
from chargeatlas.storage.warehouse import Warehouse
from chargeatlas.streaming.sink import batch_label, is_batch_applied, start_stream

_BUILT = "built"


def _load_latest_snapshot(table: VersionedTable, batch: DataFrame, label: str) -> None:
    """Overwrite with a newer snapshot or append late records to the current one; skip old ones."""
    existing = table.read()
    batch_ts, loaded_ts = batch.select(
        unix_micros(F.max("snapshot_at")),
        unix_micros(latest_ingestion_time(existing).scalar()),
    ).first()
    if batch_ts is None or (loaded_ts is not None and batch_ts < loaded_ts):
        return
    latest = batch.filter(col("snapshot_at") == timestamp_micros(lit(batch_ts)))
    rows = cast_station_fields(latest).selectExpr(
        *STATION_FIELDS, "snapshot_at AS _ingested_at"
    )
    table.replace(existing.unionByName(rows) if batch_ts == loaded_ts else rows, label)


def rebuild_models_if_stale(warehouse: Warehouse) -> None:
    """Rebuild and test the models unless already built for the current station table version."""
    version = warehouse.stations.current()
    if not warehouse.stations.is_marked(version, _BUILT):
        build_models(warehouse)
        warehouse.stations.mark(version, _BUILT)


def refresh_on_arrival(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that loads each micro-batch's latest snapshot and rebuilds stale marts.

    A replayed batch is not loaded again, but it does complete an interrupted rebuild.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(warehouse.stations, batch_id):
            _load_latest_snapshot(warehouse.stations, batch, batch_label(batch_id))
        rebuild_models_if_stale(warehouse)

    stream_df = filter_feed(feed).select("snapshot_at", *STATION_FIELDS)
    return start_stream(
        stream_df, process_batch, warehouse.stream_checkpoint("refresh"), every
    )
