"""Feed monitoring: running counts per day and state, or per snapshot and region."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from chargeatlas.functions.instants import micros_between, utc_date
from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.joins import broadcast_if_few, skew_safe_join
from chargeatlas.sources.feed import typed_feed
from chargeatlas.storage.scratch import materialized
from chargeatlas.storage.warehouse import ANALYTICS, Warehouse
from chargeatlas.streaming.sink import (
    BatchLog,
    batch_label,
    is_batch_applied,
    start_stream,
)

DAILY_UPDATES = "daily_updates"
FEED_ARRIVALS = "feed_arrivals"

# Include the timestamp in the key so frequently updated stations do not skew the buckets.
UPDATE_KEY = ["station_id", "updated_at"]


def _as_daily_counts(updates: DataFrame) -> DataFrame:
    """Convert each update to a partial aggregate with a count of 1 for its UTC date and state."""
    return updates.select(
        utc_date("updated_at").alias("update_date"),
        "state",
        expr("1L AS update_count"),
        col("updated_at").alias("first_update_at"),
        col("updated_at").alias("last_update_at"),
    )


def merge_daily_counts(daily_counts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new ``updates`` into the existing counts per day and state."""
    return (
        daily_counts.unionByName(_as_daily_counts(updates))
        .groupBy("update_date", "state")
        .agg(
            F.sum("update_count").alias("update_count"),
            F.min("first_update_at").alias("first_update_at"),
            F.max("last_update_at").alias("last_update_at"),
        )
    )


def filter_new_updates(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the updates not in ``history``. ``updates`` must be materialized and deduplicated.

    A semi join first filters the history to matching keys. Small key sets are broadcast and larger
    ones are shuffled to match its buckets, so history bucketed by ``UPDATE_KEY`` is never shuffled.
    """
    matched = history.join(
        broadcast_if_few(updates.select(UPDATE_KEY)), UPDATE_KEY, "semi"
    )
    return skew_safe_join(updates, matched, updates.columns, "anti")


def track_daily_updates(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts source updates per day and state, deduplicated across snapshots.

    Every snapshot repeats updates that are years old, so no watermark could safely evict them.
    Seen updates are tracked in a table instead of the state store, which needs no executor memory
    and lets each task deduplicate locally before the shuffle.
    """
    stream_df = typed_feed(feed).select("station_id", "state", "updated_at")
    history = BatchLog(warehouse, "seen_updates", stream_df.schema, UPDATE_KEY)
    table = warehouse.table(ANALYTICS, DAILY_UPDATES).create(
        _as_daily_counts(stream_df).schema
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        with materialized(
            batch.dropna(subset=["station_id", "updated_at"]).distinct()
        ) as updates:
            new_rows = history.add(
                filter_new_updates(updates, history.before(batch_id)), batch_id
            )
        table.replace(merge_daily_counts(table.read(), new_rows), batch_label(batch_id))

    return start_stream(
        stream_df, update_counts, warehouse.stream_checkpoint(DAILY_UPDATES), every
    )


def state_arrivals(
    feed: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count total, DC fast and late records per snapshot and state."""
    is_late = micros_between("snapshot_at", "received_at") > late_after // timedelta(
        microseconds=1
    )
    return (
        typed_feed(feed)
        .select("snapshot_at", "received_at", "state", STATIONS.column("has_dc_fast"))
        .groupBy("snapshot_at", "state")
        .agg(
            count("*").alias("record_count"),
            count_if("has_dc_fast").alias("dc_fast_records"),
            count_if(is_late).alias("late_records"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def region_arrivals(state_counts: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up state arrival counts by region. Unmapped states are grouped under a null region."""
    sum_exprs = [
        F.sum(c).alias(c) for c in ("record_count", "dc_fast_records", "late_records")
    ]
    return (
        state_counts.join(geography.select("state", "region"), "state", "left")
        .groupBy("snapshot_at", "region")
        .agg(*sum_exprs, F.max("last_received_at").alias("last_received_at"))
    )


def track_feed_arrivals(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream arrival counts per snapshot and region to the analytics table ``feed_arrivals``.

    The stream aggregates by state, so individual records are never joined and geography
    corrections also apply to earlier snapshots.
    """
    state_counts = state_arrivals(feed)
    schema = region_arrivals(state_counts, warehouse.geography.read()).schema
    table = warehouse.table(ANALYTICS, FEED_ARRIVALS).create(schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(
            region_arrivals(batch, warehouse.geography.read()), batch_label(batch_id)
        )

    checkpoint_dir = warehouse.stream_checkpoint(FEED_ARRIVALS)
    return start_stream(state_counts, write_batch, checkpoint_dir, every, "complete")
