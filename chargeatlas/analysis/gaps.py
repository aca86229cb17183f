"""Charging gap analyses: yearly history, station shortfall and port-based rankings."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    when,
    year,
)

from chargeatlas.functions.ratios import percent
from chargeatlas.models.marts import (
    evs_per_station,
    per_100k,
    state_registrations,
    usable_ports,
)
from chargeatlas.models.staging import POPULATION
from chargeatlas.operators.joins import as_of_join
from chargeatlas.operators.ranking import position
from chargeatlas.operators.series import running_total
from chargeatlas.period import DEFAULT_PERIOD, Period
from chargeatlas.reports.kpis import GAP_THRESHOLD
from chargeatlas.reports.rankings import gap_rank

# Same staging as POPULATION, but keeps every vintage instead of only the latest.
POPULATION_VINTAGES = replace(POPULATION, key=("state_fips", "year"))


def compute_gap_history(
    stations: DataFrame,
    registrations: DataFrame,
    vintages: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Compute the charging gap and EV adoption rate per state and registration year.

    Each year uses the stations opened by year end and the latest census vintage as of that year.
    """
    cumulative_stations = (
        stations.filter("open_date IS NOT NULL")
        .groupBy("state", year("open_date").alias("year"))
        .count()
        .select("state", "year", running_total("count", ["state"]).alias("stations"))
    )
    state_years = (
        registrations.filter("year IS NOT NULL")
        .select("state", "year", "ev_count")
        .join(geography.select("state", "state_fips"), "state")
    )
    state_years = as_of_join(state_years, vintages, "year", ["state_fips"], "census")
    state_years = as_of_join(
        state_years, cumulative_stations, "year", ["state"], "opened"
    )
    return (
        state_years.selectExpr(
            "state",
            "year",
            "ev_count",
            "coalesce(opened.stations, 0) AS stations_opened",
            "census.population",
            "census.year AS population_year",
        )
        .withColumn("evs_per_station", evs_per_station(stations="stations_opened"))
        .withColumn("ev_adoption_rate", per_100k("ev_count"))
        .withColumn("gap_rank", gap_rank("year"))
    )


def stations_needed(adoption: DataFrame, target: int = GAP_THRESHOLD) -> DataFrame:
    """Compute the additional stations each state needs for at most ``target`` EVs per station."""
    required = ceil(col("ev_count").cast("decimal(19,0)") / target).cast("bigint")
    total_shortfall = F.sum("stations_needed").over(Window.partitionBy())
    return (
        adoption.filter("ev_count IS NOT NULL")
        .select(
            "state", "ev_count", "total_stations", required.alias("stations_required")
        )
        .withColumn(
            "stations_needed", expr("greatest(stations_required - total_stations, 0)")
        )
        .withColumn("shortfall_share_pct", percent("stations_needed", total_shortfall))
    )


def rank_states_by_port_gap(
    stations: DataFrame, registrations: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank states by EVs per open port and compare with their rank by EVs per station.

    The published gap weights all stations equally, regardless of status or port count.
    ``places_worse`` is how many ranks a state moves toward worst served when only currently
    usable ports are counted.
    """
    open_ports = when(col("status") == "Open", usable_ports()).otherwise(0)
    # A state with no open ports has a null ratio and ranks as the worst served.
    port_gap_order = [desc_nulls_first("evs_per_open_port"), "state"]
    return (
        stations.groupBy("state")
        .agg(count("*").alias("total_stations"), F.sum(open_ports).alias("open_ports"))
        .join(
            state_registrations(registrations, period).drop("registration_year"),
            "state",
        )
        .filter("ev_count IS NOT NULL")
        .withColumn("evs_per_station", evs_per_station())
        .withColumn("evs_per_open_port", evs_per_station(stations="open_ports"))
        .withColumn("station_gap_rank", position([desc("evs_per_station"), "state"]))
        .withColumn("port_gap_rank", position(port_gap_order))
        .withColumn("places_worse", expr("station_gap_rank - port_gap_rank"))
    )
