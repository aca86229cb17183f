"""Freshness gate: stations are reloaded only if the source has changed since the last load."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, unix_micros, when

from chargeatlas.functions.instants import utc_date
from chargeatlas.sources.polls import parse_update_markers
from chargeatlas.storage.scratch import checkpoint

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def needs_refresh(source_updated_at: Column, last_loaded_at: Column) -> Column:
    """Check that the source update time is non-null and strictly later than the last load, if any."""
    is_newer = last_loaded_at.isNull() | (source_updated_at > last_loaded_at)
    return source_updated_at.isNotNull() & is_newer


def latest_ingestion_time(raw_df: DataFrame) -> DataFrame:
    """Return a single row with a raw table's latest ingestion time, which is null if it has none."""
    return raw_df.agg(F.max("_ingested_at").alias("last_ingested_at"))


def get_pending_load_time(polls: DataFrame, raw_df: DataFrame) -> datetime | None:
    """Return the time of the latest valid poll if it should trigger a load, otherwise None."""
    latest_poll = (
        parse_update_markers(polls)
        .filter("source_updated_at IS NOT NULL")
        .agg(F.max(struct("polled_at", "poll_id", "source_updated_at")).alias("poll"))
    )
    is_stale = needs_refresh(
        col("poll.source_updated_at"), latest_ingestion_time(raw_df).scalar()
    )
    (micros,) = latest_poll.select(
        when(is_stale, unix_micros("poll.polled_at"))
    ).first()
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_preceding_max(polls: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the maximum ``value`` over all earlier polls, computed per day and carried forward."""
    polls = polls.withColumns({"day": utc_date("polled_at"), "value": value})
    prior_days_max = (
        polls.groupBy("day")
        .agg(F.max("value").alias("last"))
        .select(
            "day",
            F.max("last").over(_preceding_rows(Window.orderBy("day"))).alias("carried"),
        )
    )
    intraday_max = F.max("value").over(
        _preceding_rows(Window.partitionBy("day").orderBy("poll"))
    )
    result = polls.join(prior_days_max, "day").withColumn(
        name, coalesce(intraday_max, "carried")
    )
    return result.drop("day", "value", "carried")


def _find_late_loads(polls: DataFrame) -> DataFrame:
    """Find polls that trigger a load although their update time is no later than the previous poll.

    These are late-arriving updates. Within a segment (``stretch``), only the first poll to report
    each update time later than the segment's start can qualify, so only those few are replayed
    sequentially.
    """
    replay_expr = """aggregate(contenders, array(stretch), (loads, next) -> if(
        next.source_updated_at > element_at(loads, -1).polled_at,
        array_append(loads, next.poll),
        loads))"""
    return (
        polls.filter("NOT is_certain AND source_updated_at > stretch.polled_at")
        .groupBy("stretch", "source_updated_at")
        .agg(F.min("poll").alias("poll"))
        .groupBy("stretch")
        .agg(
            expr(
                "sort_array(collect_list(struct(poll, source_updated_at))) AS contenders"
            )
        )
        .selectExpr(f"explode({replay_expr}) AS poll", "true AS is_late")
    )


def replay_gate(polls: DataFrame) -> DataFrame:
    """Replay the gate's decision (load, skip or error) for each poll, starting from an empty table.

    Each decision depends on the earlier ones. However, a poll always triggers a load if it is the
    first valid one or its update time is later than the previous valid poll, since no prior load
    can be later than that. These guaranteed loads split the history into independent segments.
    """
    parsed_polls = parse_update_markers(polls)
    updated_at = col("source_updated_at")
    keyed_polls = parsed_polls.withColumn("poll", struct("polled_at", "poll_id"))
    valid_polled_at = when(updated_at.isNotNull(), col("polled_at"))
    flagged_polls = _with_preceding_max(keyed_polls, valid_polled_at, "previous")
    flagged_polls = flagged_polls.withColumn(
        "is_certain", needs_refresh(updated_at, col("previous"))
    )
    segment_start = when(col("is_certain"), col("poll"))
    segments = checkpoint(_with_preceding_max(flagged_polls, segment_start, "stretch"))

    loads = segments.join(_find_late_loads(segments), "poll", "left")
    loaded_at = expr("if(is_certain OR is_late, polled_at, NULL)")
    decision = (
        when(updated_at.isNull(), "error")
        .when(needs_refresh(updated_at, col("last_loaded_at")), "load")
        .otherwise("skip")
    )
    replayed = _with_preceding_max(loads, loaded_at, "last_loaded_at")
    return replayed.select(
        *parsed_polls.columns, "last_loaded_at", decision.alias("decision")
    )
