"""Network reliability metrics computed across snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from chargeatlas.functions.instants import seconds_between
from chargeatlas.functions.ratios import percent
from chargeatlas.history.changes import version_history
from chargeatlas.models.marts import usable_ports

_IS_DOWN = "status = 'Temp Unavailable'"


def find_station_outages(staged_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots where a station is temporarily unavailable.

    ``outcome`` describes the station at ``ended_at``: open again (``recovered``), in another
    status (``reclassified``) or missing from the feed (``delisted``). An ``ongoing`` outage has no
    end. ``start_is_known`` is false if the previous snapshot does not list the station, in which
    case the outage may have begun long before ``started_at``. ``hours_down`` is null if either
    the start or the end is unknown, since it would only be a lower bound.
    """
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    stays_listed = lead("valid_from").over(station_window).eqNullSafe(col("valid_to"))
    outcome = (
        when(col("is_current"), "ongoing")
        .when(~stays_listed, "delisted")
        .when(lead("status").over(station_window) == "Open", "recovered")
        .otherwise("reclassified")
    )
    was_listed = lag("valid_to").over(station_window).eqNullSafe(col("valid_from"))
    hours_down = when(
        col("start_is_known"), seconds_between("valid_from", "valid_to") / 3_600
    )
    return (
        version_history(staged_df, calendar, ("status",))
        .withColumns({"outcome": outcome, "start_is_known": was_listed})
        .filter(_IS_DOWN)
        .select(
            "station_id",
            col("valid_from").alias("started_at"),
            col("valid_to").alias("ended_at"),
            "start_is_known",
            "outcome",
            hours_down.alias("hours_down"),
        )
    )


def compute_port_availability(staged_df: DataFrame) -> DataFrame:
    """Compute each state's percentage of port-days in service and count of stations with outages.

    Only built stations (open or temporarily unavailable) are included. Availability is weighted
    by port count, so outages at larger stations have more impact.
    """
    ports = usable_ports()
    port_days_df = (
        staged_df.filter(f"status = 'Open' OR {_IS_DOWN}")
        .groupBy("state", "station_id")
        .agg(
            F.sum(ports).alias("port_days"),
            F.sum(when(expr(_IS_DOWN), ports).otherwise(0)).alias("port_days_down"),
        )
    )
    return (
        port_days_df.groupBy("state")
        .agg(
            expr("count(*) AS built_stations"),
            expr("count_if(port_days_down > 0) AS stations_with_outage"),
            expr("sum(port_days) AS port_days"),
            expr("sum(port_days_down) AS port_days_down"),
        )
        .withColumn(
            "availability_pct", percent(expr("port_days - port_days_down"), "port_days")
        )
    )
