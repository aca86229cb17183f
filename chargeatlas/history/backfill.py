"""Backfill of the charging gap ranking for each archived snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, lit, when

from chargeatlas.models.marts import evs_per_station, measures, state_registrations
from chargeatlas.period import DEFAULT_PERIOD, Period
from chargeatlas.reports.rankings import gap_rank


def gap_by_snapshot(
    staged_snapshots: DataFrame,
    registrations: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute each state's station counts, change since the previous snapshot, gap and rank.

    All snapshots are aggregated in one pass, so the windows process one row per state and day.
    """
    totals = (
        staged_snapshots.groupBy("snapshot_at", "state")
        .agg(*measures("total_stations", "open_stations"))
        .withColumn("day", dense_rank().over(Window.orderBy("snapshot_at")))
    )
    previous_snapshot_window = (
        Window.partitionBy("state").orderBy("day").rangeBetween(-1, -1)
    )
    previous_total = coalesce(
        F.max("total_stations").over(previous_snapshot_window), lit(0)
    )
    return (
        totals.join(state_registrations(registrations, period), "state", "left")
        .select(
            "snapshot_at",
            "state",
            "total_stations",
            "open_stations",
            when(col("day") > 1, col("total_stations") - previous_total).alias(
                "station_change"
            ),
            evs_per_station().alias("evs_per_station"),
        )
        .withColumn("gap_rank", gap_rank("snapshot_at"))
    )
