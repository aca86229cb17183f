"""Deduplication, staging and archiving of feed snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.joins import broadcast_if_few
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.sources.feed import filter_identified_records
from chargeatlas.sources.stations import cast_station_fields
from chargeatlas.storage.scratch import materialize, materialized
from chargeatlas.storage.warehouse import CURATED, Warehouse

# Skew detection: records are counted per hash bucket of station_id. A bucket that exceeds the
# mean by more than the threshold contains a hot key.
_KEY_BUCKETS = 1024
_HOT_KEY_THRESHOLD = 100_000

# Sorting this many records with all their fields takes about 100 MB.
_RECORDS_PER_TASK = 250_000


def deduplicate_within_snapshot(records_df: DataFrame) -> DataFrame:
    """Keep the last ingested record for each station and snapshot."""
    return first_per_key(records_df, ["station_id", "snapshot_at"], [desc("record_id")])


def _get_latest_per_key(
    records_df: DataFrame, key: Sequence[str], records_per_task: int | None = None
) -> DataFrame:
    """Return the last ingested record from each key's latest snapshot, ranking after the shuffle.

    By default Spark also ranks on the map side, so each task sorts its entire input, about 20x
    the size of its Parquet split. Only hot keys benefit from this pre-deduplication, so it is
    applied only to their records, rebalanced across all tasks.

    ``key`` must include ``station_id``. Partitioning by that column alone lets downstream
    per-station windows avoid another shuffle. A station's records then compress so well that
    Spark's byte-based sizing would put too many in one task, so ``records_per_task`` sizes
    partitions by row count instead.
    """
    newest_first = [desc("snapshot_at"), desc("record_id")]
    bucket = pmod(xxhash64("station_id"), lit(_KEY_BUCKETS))
    bucket_sizes = dict(records_df.groupBy(bucket).count().collect())
    total_records = sum(bucket_sizes.values())
    mean_size = total_records / _KEY_BUCKETS
    if hot_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > mean_size + _HOT_KEY_THRESHOLD
    ]:
        rebalanced_df = records_df.filter(bucket.isin(hot_buckets)).hint(
            "rebalance", "record_id"
        )
        deduplicated_df = first_per_key(rebalanced_df, key, newest_first)
        records_df = records_df.filter(~bucket.isin(hot_buckets)).union(deduplicated_df)
    if records_per_task:
        num_partitions = max(
            total_records // records_per_task + 1,
            records_df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = records_df.repartition(num_partitions, "station_id")
    else:
        partitioned_df = records_df.repartition("station_id")
    return first_per_key(partitioned_df, key, newest_first)


def _drop_superseded_records(records_df: DataFrame) -> DataFrame:
    """Drop records whose station appears in a later snapshot, using only IDs and timestamps.

    Each snapshot is a full extract, so the lookup only needs stations that have left the feed.
    """
    last_seen_df = records_df.groupBy("station_id").agg(
        F.max("snapshot_at").alias("last_listed_at")
    )
    with materialized(last_seen_df) as stations_df:
        (latest_micros,) = stations_df.agg(F.max(unix_micros("last_listed_at"))).first()
        latest_snapshot_at = timestamp_micros(lit(latest_micros).cast("bigint"))
        delisted_df = broadcast_if_few(
            materialize(stations_df.filter(col("last_listed_at") < latest_snapshot_at))
        )
    is_superseded = col("snapshot_at") < coalesce("last_listed_at", latest_snapshot_at)
    return (
        records_df.join(delisted_df, "station_id", "left")
        .filter(~is_superseded.eqNullSafe(True))
        .drop("last_listed_at")
    )


def _deduplicate_and_stage(records_df: DataFrame, *keep: str) -> DataFrame:
    """Cast and clean records. Casting is the most expensive step, so callers deduplicate first."""
    return cast_station_fields(records_df).select(
        *keep, *map(STATIONS.column, STATIONS.columns)
    )


def stage_records(records_df: DataFrame) -> DataFrame:
    """Stage identified feed records as one cleaned row per snapshot and station."""
    return _deduplicate_and_stage(
        deduplicate_within_snapshot(records_df), "snapshot_at", "record_id"
    )


def stage_snapshots(feed_df: DataFrame) -> DataFrame:
    """Stage the feed as one cleaned row per snapshot and station, without forward-filling."""
    key = ["station_id", "snapshot_at"]
    records_df = _get_latest_per_key(
        filter_identified_records(feed_df), key, _RECORDS_PER_TASK
    )
    return _deduplicate_and_stage(records_df, "snapshot_at", "record_id")


def newest_sightings(feed_df: DataFrame) -> DataFrame:
    """Return each station's staged row from the latest snapshot that contains it."""
    return _deduplicate_and_stage(
        _get_latest_per_key(
            _drop_superseded_records(filter_identified_records(feed_df)), ["station_id"]
        )
    )


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per daily ``snapshot_at``, with the previous and next snapshot times.

    The result is materialized so that Spark knows it is small when planning a join, and does
    not shuffle the other side on the low-cardinality snapshot time.
    """
    snapshot_window = Window.orderBy("snapshot_at")
    return materialize(
        df.select("snapshot_at")
        .distinct()
        .select(
            "snapshot_at",
            lag("snapshot_at").over(snapshot_window).alias("previous_snapshot_at"),
            lead("snapshot_at").over(snapshot_window).alias("next_snapshot_at"),
        )
    )


def filter_latest_snapshot(feed_df: DataFrame) -> DataFrame:
    """Filter the raw feed, before casting, to the latest snapshot that contains a station."""
    latest_snapshot_at = (
        filter_identified_records(feed_df).agg(F.max("snapshot_at")).scalar()
    )
    return feed_df.filter(col("snapshot_at") == latest_snapshot_at)


def archive_snapshots(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Write staged snapshots, overwriting only their partitions, and return the full archive."""
    # Partition by epoch microseconds, since timestamp partition values depend on the time zone.
    snapshots_df = staged_df.withColumn("snapshot_micros", unix_micros("snapshot_at"))
    archive_table = warehouse.partitioned_table(
        CURATED, "station_snapshots", snapshots_df.schema, "snapshot_micros"
    ).create()
    archive_table.replace_partitions(snapshots_df)
    # Derive snapshot_at from the partition column so that filters on it can prune partitions.
    snapshot_at = timestamp_micros("snapshot_micros")
    return (
        archive_table.read()
        .withColumn("snapshot_at", snapshot_at)
        .drop("snapshot_micros")
    )
