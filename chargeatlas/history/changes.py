"""Change data capture (CDC) between snapshots, and SCD Type 2 station history.

Both take staged snapshots and their calendar. A station has at most one staged row per day,
so per-station windows stay small regardless of duplicates in the feed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    size,
    struct,
    when,
    xxhash64,
)

from chargeatlas.history.snapshots import build_snapshot_calendar, stage_records
from chargeatlas.operators.joins import hint_broadcast_or_hash, skew_safe_join
from chargeatlas.schemas import STATION_FIELDS
from chargeatlas.sources.feed import filter_identified_records
from chargeatlas.storage.scratch import materialize, materialized

# Columns compared for change detection. A new updated_at alone does not count as a change.
COMPARED_COLUMNS = (
    "city",
    "dc_fast_ports",
    "has_dc_fast",
    "latitude",
    "level1_ports",
    "level2_ports",
    "longitude",
    "open_date",
    "state",
    "station_name",
    "status",
    "zip",
)

# Location, status and equipment columns. A change in any of these starts a new version.
VERSIONED_COLUMNS = (
    "state",
    "city",
    "status",
    "has_dc_fast",
    "level2_ports",
    "dc_fast_ports",
)


def station_snapshot_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by snapshot time."""
    return Window.partitionBy("station_id").orderBy("snapshot_at")


def _with_adjacent_snapshots(
    staged_df: DataFrame, calendar: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return each row's current values (``now``), previous values (``before``) and ``leaves`` flag.

    ``before`` is null if the station is missing from the previous snapshot. ``leaves`` is true
    if it is missing from the next one.
    """
    station_window = station_snapshot_window()
    in_previous_snapshot = lag("snapshot_at").over(station_window) == col(
        "previous_snapshot_at"
    )
    is_retained = (
        lead("snapshot_at").over(station_window).eqNullSafe(col("next_snapshot_at"))
    )
    return (
        staged_df.select("snapshot_at", "station_id", struct(*columns).alias("now"))
        .join(calendar, "snapshot_at")
        .withColumns(
            {
                "before": when(in_previous_snapshot, lag("now").over(station_window)),
                "leaves": ~is_retained,
            }
        )
    )


def snapshot_changes(staged_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed between consecutive snapshots.

    Each staged row emits up to two events: an addition or change in its own snapshot, and a
    removal in the next. This avoids a self-join between snapshots.
    """
    changed_columns_sql = ", ".join(
        f"if(now.{c} <=> before.{c}, NULL, '{c}')" for c in COMPARED_COLUMNS
    )
    upsert_event_sql = """struct(
        previous_snapshot_at IS NOT NULL AND NOT now <=> before AS happened,
        snapshot_at,
        previous_snapshot_at,
        if(before IS NULL, 'added', 'changed') AS change_type
    )"""
    removal_event_sql = """struct(
        leaves AS happened,
        next_snapshot_at AS snapshot_at,
        snapshot_at AS previous_snapshot_at,
        'removed' AS change_type
    )"""
    return (
        _with_adjacent_snapshots(staged_df, calendar, COMPARED_COLUMNS)
        .filter("leaves OR NOT now <=> before")
        .selectExpr(
            "station_id",
            "now",
            "before",
            f"inline(array({upsert_event_sql}, {removal_event_sql}))",
        )
        .filter("happened")
        .selectExpr(
            "snapshot_at",
            "previous_snapshot_at",
            "station_id",
            "change_type",
            "now.state",
            f"if(change_type = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        )
    )


def feed_changes(feed_df: DataFrame) -> DataFrame:
    """Compute ``snapshot_changes`` directly from the raw feed.

    Most stations are identical in every snapshot. A content hash filters them out, so only the
    remaining stations' full rows are cast and sorted.
    """
    records_df = filter_identified_records(feed_df)
    fields = [col(name) for name in STATION_FIELDS if name != "updated_at"]
    content_hash = xxhash64(*fields, *map(isnull, fields))
    # collect_set makes each task sort its input, so project the hash first to keep rows narrow.
    hashed_df = records_df.select(
        "station_id", "snapshot_at", content_hash.alias("content")
    )
    summary_df = hashed_df.groupBy("station_id").agg(
        collect_set("snapshot_at").alias("snapshots"),
        (F.min("content") != F.max("content")).alias("varies"),
    )
    with materialized(summary_df) as stations_df:
        calendar = build_snapshot_calendar(
            stations_df.selectExpr("explode(snapshots) AS snapshot_at")
        )
        has_changes = col("varies") | (size("snapshots") < calendar.count())
        changed_ids_df = hint_broadcast_or_hash(
            materialize(stations_df.filter(has_changes).select("station_id"))
        )
    staged_df = stage_records(
        skew_safe_join(records_df, changed_ids_df, ["station_id"], "semi")
    )
    return snapshot_changes(staged_df, calendar)


def version_history(
    staged_df: DataFrame,
    calendar: DataFrame,
    columns: tuple[str, ...] = VERSIONED_COLUMNS,
) -> DataFrame:
    """Build the SCD Type 2 history, with one row per station version.

    A version spans consecutive snapshots in which the station is present and unchanged.
    ``valid_to`` is exclusive, and null for versions in the latest snapshot.
    """
    station_window = station_snapshot_window()
    # After filtering to rows flagged starts or leaves, a version's end comes from either its
    # own row or the next one.
    previous_version_end = expr("if(starts, snapshot_at, next_snapshot_at)")
    valid_to = when(col("leaves"), col("next_snapshot_at")).otherwise(
        lead(previous_version_end).over(station_window)
    )
    return (
        _with_adjacent_snapshots(staged_df, calendar, columns)
        .withColumn("starts", expr("NOT now <=> before"))
        .filter("starts OR leaves")
        .withColumns(
            {
                "valid_to": valid_to,
                "version_no": count_if("starts").over(station_window),
            }
        )
        .filter("starts")
        .selectExpr(
            "station_id",
            "CAST(version_no AS int) AS version_no",
            "snapshot_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            "now.*",
        )
    )


def extend_changes(
    stored: DataFrame, recent_df: DataFrame, watermark: Column
) -> DataFrame:
    """Union the stored changes up to the ``watermark`` snapshot with the recent ones after it."""
    return stored.filter(col("snapshot_at") <= watermark).unionByName(recent_df)


def extend_versions(
    stored: DataFrame, recent_df: DataFrame, watermark: Column
) -> DataFrame:
    """Merge the stored history with the recent history starting at the ``watermark`` snapshot.

    Versions valid at the watermark appear in both. They keep the stored ``valid_from`` and take
    the recent ``valid_to``.
    """
    is_closed = col("valid_to") <= watermark
    valid_from = col("valid_from")
    stored_summary_df = (
        stored.filter(valid_from <= watermark)
        .groupBy("station_id")
        .agg(
            count_if(is_closed).cast("int").alias("closed"),
            F.max(valid_from).alias("last_start"),
        )
    )
    continued_df = recent_df.join(stored_summary_df, "station_id", "left").withColumns(
        {
            "version_no": expr("version_no + coalesce(closed, 0)"),
            "valid_from": when(valid_from == watermark, col("last_start")).otherwise(
                valid_from
            ),
        }
    )
    return stored.filter(is_closed).unionByName(continued_df.select(*stored.columns))
