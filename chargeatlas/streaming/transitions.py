"""Track station status changes between snapshots, such as openings, outages and recoveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chargeatlas.history.changes import station_snapshot_window
from chargeatlas.history.snapshots import deduplicate_within_snapshot
from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.revision import recompute_changed_keys
from chargeatlas.sources.feed import parse_identified_feed
from chargeatlas.storage.warehouse import CURATED, Warehouse
from chargeatlas.streaming.sink import (
    BatchLog,
    batch_label,
    is_batch_applied,
    start_stream,
)

_TABLE = "status_transitions"


def status_changes(records: DataFrame) -> DataFrame:
    """Return the first observation of each status run, with the previous status and its start.

    Each station's first observation is included, with a null ``from_status``.
    """
    station_window = station_snapshot_window()
    return (
        deduplicate_within_snapshot(records)
        .withColumn("from_status", lag("status").over(station_window))
        .filter("NOT from_status <=> status")
        .select(
            "station_id",
            "snapshot_at",
            "state",
            "from_status",
            col("status").alias("to_status"),
            lag("snapshot_at").over(station_window).alias("previous_since"),
        )
    )


def _update_status_runs(
    runs_df: DataFrame, history_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Incrementally update the status runs of ``history_df`` with the records in ``new_df``.

    Transitions before the batch's earliest snapshot cannot change, and ``runs_df`` already
    summarizes that period. History is only read from that snapshot (usually the latest) onward.
    """
    (min_snapshot_micros,) = new_df.select(unix_micros(F.min("snapshot_at"))).first()
    needs_recompute = col("snapshot_at") >= timestamp_micros(lit(min_snapshot_micros))
    unchanged_df = runs_df.filter(~needs_recompute).withColumnRenamed(
        "to_status", "status"
    )
    recent_df = history_df.filter(needs_recompute).unionByName(new_df)
    records_df = recent_df.unionByName(unchanged_df, allowMissingColumns=True)
    return recompute_changed_keys(
        runs_df, records_df, status_changes, new_df.select("station_id")
    )


def track_status_transitions(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the transitions table, handling arbitrarily late data.

    Every record is logged because a late one can change or retract an existing transition.
    """
    observations_df = parse_identified_feed(feed_df).select(
        "station_id", "snapshot_at", "record_id", "state", STATIONS.column("status")
    )
    log = BatchLog(warehouse, "status_observations", observations_df.schema)
    runs_table = warehouse.table(CURATED, _TABLE).create(
        status_changes(log.before(0)).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(runs_table, batch_id):
            return
        new_df = log.add(batch_df, batch_id)
        label = batch_label(batch_id)
        if runs_table.is_new():
            runs_table.replace(status_changes(new_df), label)
        elif not new_df.isEmpty():
            runs_table.replace(
                _update_status_runs(runs_table.read(), log.before(batch_id), new_df),
                label,
            )

    return start_stream(
        observations_df, process_batch, warehouse.stream_checkpoint(_TABLE), every
    )


def status_transitions(warehouse: Warehouse) -> DataFrame:
    """Read the stored transitions, excluding each station's initial observation."""
    return warehouse.table(CURATED, _TABLE).read().filter("from_status IS NOT NULL")
