"""Transformations for the six marts.

Three aggregate the staged stations. Partial aggregation before the shuffle prevents skew, even
if one state or city has a third of the stations. The other three only join inputs that already
have one row per state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from chargeatlas.functions.ratios import scaled_ratio
from chargeatlas.operators.series import running_total
from chargeatlas.period import DEFAULT_PERIOD, Period

# The staged station columns that the marts read.
STATION_COLUMNS = (
    "state",
    "city",
    "status",
    "has_dc_fast",
    "level2_ports",
    "dc_fast_ports",
    "open_date",
)

# DC ports are "partial" because many DC fast stations report no port count.
_MEASURES = {
    "total_stations": "count(*)",
    "open_stations": "count_if(status = 'Open')",
    "planned_stations": "count_if(status = 'Planned')",
    "temp_unavailable_stations": "count_if(status = 'Temp Unavailable')",
    "total_level2_ports": "sum(level2_ports)",
    "stations_with_dc_fast": "count_if(has_dc_fast)",
    "total_dc_fast_ports_partial": "sum(dc_fast_ports)",
    "first_station_date": "min(open_date)",
}

CITY_MEASURES = (
    "total_stations",
    "open_stations",
    "total_level2_ports",
    "stations_with_dc_fast",
    "total_dc_fast_ports_partial",
)


def measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions over staged stations, shared across all grains."""
    return [expr(f"{_MEASURES[name]} AS {name}") for name in names]


def per_100k(count: str, population: str = "population") -> Column:
    """Return a count per 100,000 residents, rounded to the published precision."""
    return scaled_ratio(count, population, per=100_000, digits=2)


def evs_per_station(evs: str = "ev_count", stations: str = "total_stations") -> Column:
    """Return EVs per station, the published infrastructure gap; higher means worse coverage."""
    return scaled_ratio(evs, stations, digits=1)


def usable_ports() -> Column:
    """Sum a station's Level 2 and DC ports, with a minimum of 1 as counts are often missing."""
    return expr("greatest(greatest(level2_ports, 0) + greatest(dc_fast_ports, 0), 1)")


def in_timeline(period: Period) -> Column:
    """Return whether ``open_date`` falls within the period, or null if the date is missing."""
    return col("open_date").between(period.first_day, period.last_day)


def state_population(population: DataFrame, geography: DataFrame) -> DataFrame:
    """Map staged census rows from FIPS code to state code, keeping the census state name."""
    return population.join(
        geography.select("state", "state_fips"), "state_fips"
    ).selectExpr("state", "state_name", "population", "year AS population_year")


def state_registrations(registrations: DataFrame, period: Period) -> DataFrame:
    """Return each state's staged registrations for the period's registration year."""
    return registrations.filter(col("year") == period.registration_year).selectExpr(
        "state", "ev_count", "year AS registration_year"
    )


def with_density(
    states: DataFrame, population: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add census columns and ``stations_per_100k``; states without census data get nulls."""
    joined = states.join(state_population(population, geography), "state", "left")
    return joined.withColumn("stations_per_100k", per_100k("total_stations"))


def with_adoption(
    density: DataFrame, registrations: DataFrame, period: Period
) -> DataFrame:
    """Add EV count, EVs per station and adoption rate; states without registrations get nulls."""
    return density.join(
        state_registrations(registrations, period), "state", "left"
    ).withColumns(
        {"evs_per_station": evs_per_station(), "ev_adoption_rate": per_100k("ev_count")}
    )


def within_regions(states: DataFrame, geography: DataFrame) -> DataFrame:
    """Add each state's region and area, dropping rows whose state has no region."""
    regions = geography.filter("region IS NOT NULL").select(
        "state", "region", "area_sq_miles"
    )
    return states.join(regions, "state")


def stations_by_state(stations: DataFrame) -> DataFrame:
    """Aggregate status counts, port totals and earliest opening date by raw ``state`` value."""
    return stations.groupBy("state").agg(*measures(*_MEASURES))


def stations_by_city(stations: DataFrame) -> DataFrame:
    """Aggregate station counts and port totals by state and city."""
    return stations.groupBy("state", "city").agg(*measures(*CITY_MEASURES))


def stations_over_time(
    stations: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute yearly openings and running totals, omitting years with no openings."""
    openings = (
        stations.filter(in_timeline(period))
        .groupBy(year("open_date").alias("year"))
        .agg(
            expr("count(*) AS new_stations"),
            expr("count_if(has_dc_fast) AS new_dc_fast_stations"),
            expr("count_if(NOT has_dc_fast) AS new_l2_only_stations"),
        )
    )
    return openings.withColumns(
        {
            "cumulative_stations": running_total("new_stations"),
            "cumulative_dc_fast": running_total("new_dc_fast_stations"),
            "cumulative_l2_only": running_total("new_l2_only_stations"),
        }
    )


def ev_density(
    by_state: DataFrame, population: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute stations and ports per 100,000 residents; states without census data get nulls."""
    return with_density(by_state, population, geography).select(
        "state",
        "state_name",
        "population",
        "population_year",
        "total_stations",
        "open_stations",
        "stations_with_dc_fast",
        "total_level2_ports",
        "stations_per_100k",
        per_100k("open_stations").alias("open_stations_per_100k"),
        per_100k("total_level2_ports").alias("level2_ports_per_100k"),
    )


def adoption_vs_infrastructure(
    density: DataFrame, registrations: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute EVs per station and per 100,000 residents; states without registrations get nulls."""
    return with_adoption(density, registrations, period).select(
        "state",
        "state_name",
        "population",
        "population_year",
        "total_stations",
        "open_stations",
        "stations_with_dc_fast",
        "stations_per_100k",
        "ev_count",
        "registration_year",
        "evs_per_station",
        col("evs_per_station").alias("infrastructure_gap_score"),
        "ev_adoption_rate",
    )


def stations_by_region(adoption: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute regional totals and ratios of those totals, excluding states with no region."""
    region_totals = (
        within_regions(adoption, geography)
        .groupBy("region")
        .agg(
            F.count("*").alias("state_count"),
            F.sum("total_stations").alias("total_stations"),
            F.sum("stations_with_dc_fast").alias("stations_with_dc_fast"),
            F.sum("population").alias("population"),
            F.sum("ev_count").alias("ev_count"),
            F.sum("area_sq_miles").alias("area"),
        )
    )
    return region_totals.select(
        "region",
        "state_count",
        "total_stations",
        "stations_with_dc_fast",
        scaled_ratio("stations_with_dc_fast", "total_stations", per=100).alias(
            "dc_fast_pct"
        ),
        col("population").alias("total_population"),
        col("ev_count").alias("total_ev_registrations"),
        per_100k("total_stations").alias("stations_per_100k"),
        per_100k("ev_count").alias("ev_adoption_rate"),
        evs_per_station().alias("evs_per_station"),
        col("area").alias("total_area_sq_miles"),
        scaled_ratio("total_stations", "area", per=1_000, digits=3).alias(
            "stations_per_1000sqmi"
        ),
    )
