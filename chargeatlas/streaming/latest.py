"""Maintain the most recently updated record for each station in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.revision import recompute_changed_keys
from chargeatlas.sources.feed import filter_identified_records
from chargeatlas.sources.stations import PARSERS, cast_station_fields
from chargeatlas.storage.scratch import materialized
from chargeatlas.storage.warehouse import CURATED, Warehouse
from chargeatlas.streaming.sink import batch_label, is_batch_applied, start_stream

_TABLE = "latest_stations"
_PRECEDENCE = ("updated_at", "snapshot_at", "record_id")
_OBSERVATION_COLUMNS = ("first_seen_at", "last_seen_at", "record_count")
_VALUE_COLUMNS = (
    "state",
    "city",
    "status",
    "has_dc_fast",
    "level2_ports",
    "dc_fast_ports",
)
# Raw feed fields used to derive _VALUE_COLUMNS.
_SOURCE_FIELDS = (
    "state",
    "city",
    "status_code",
    "ev_connector_types",
    "ev_level2_evse_num",
    "ev_dc_fast_num",
)


def _to_observations(feed: DataFrame) -> DataFrame:
    """Convert each feed record to a single-observation station summary."""
    return filter_identified_records(feed).select(
        "station_id",
        "record_id",
        *_SOURCE_FIELDS,
        PARSERS["updated_at"]("updated_at").alias("updated_at"),
        "snapshot_at",
        col("snapshot_at").alias("first_seen_at"),
        col("snapshot_at").alias("last_seen_at"),
        expr("1L AS record_count"),
    )


def _merge_summaries(
    summaries: DataFrame, columns: tuple[str, ...] = _VALUE_COLUMNS
) -> DataFrame:
    """Merge summaries per station. The merge is associative, so batch boundaries do not matter."""
    return (
        summaries.groupBy("station_id")
        .agg(
            F.max(struct(*_PRECEDENCE, *columns)).alias("record"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("record_count").alias("record_count"),
        )
        .select("*", "record.*")
        .select(*summaries.columns)
    )


def _summarize(observations: DataFrame) -> DataFrame:
    """Build one summary per station with staging columns, casting only its latest record."""
    return cast_station_fields(_merge_summaries(observations, _SOURCE_FIELDS)).select(
        "station_id",
        "record_id",
        *map(STATIONS.column, _VALUE_COLUMNS),
        "updated_at",
        "snapshot_at",
        *_OBSERVATION_COLUMNS,
    )


def track_latest_stations(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest record for each station.

    The target table is the only state. A full snapshot contains every station and updates every
    row; a batch of late-arriving records shuffles only the affected stations.
    """
    observations = _to_observations(feed)
    table = warehouse.table(CURATED, _TABLE).create(_summarize(observations).schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        if table.is_new():
            table.replace(_summarize(batch), batch_label(batch_id))
            return
        existing = table.read()
        with materialized(_summarize(batch)) as updates:
            summaries = existing.unionByName(updates)
            merged = recompute_changed_keys(
                existing, summaries, _merge_summaries, updates.select("station_id")
            )
            table.replace(merged, batch_label(batch_id))

    return start_stream(
        observations, upsert_batch, warehouse.stream_checkpoint(_TABLE), every
    )


def latest_stations(warehouse: Warehouse) -> DataFrame:
    """Return each station's latest record, first and last seen timestamps, and record count."""
    return warehouse.table(CURATED, _TABLE).read().drop("snapshot_at")
