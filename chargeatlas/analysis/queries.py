"""Analysis queries that run directly on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.analysis import cities, gaps, registrations, sketches
from chargeatlas.analysis.connectors import count_stations_by_connector
from chargeatlas.analysis.spellings import resolve_spellings
from chargeatlas.models import counts
from chargeatlas.models import queries as models
from chargeatlas.period import get_session_period
from chargeatlas.sources.tables import read_table


def gap_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EVs per station and the adoption rate per state and registration year."""
    return gaps.compute_gap_history(
        models.stg_stations(spark, data_dir, ["state", "open_date"]),
        models.stg_registrations(spark, data_dir),
        gaps.POPULATION_VINTAGES.stage(
            read_table(spark, data_dir, "census_population")
        ),
        read_table(spark, data_dir, "dim_geography"),
    )


def stations_needed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more stations each state needs to get down to 50 EVs per station."""
    return gaps.stations_needed(counts.state_gaps(spark, data_dir))


def port_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by EVs per open port and compare with their rank by EVs per station."""
    columns = ["state", "status", "level2_ports", "dc_fast_ports"]
    return gaps.rank_states_by_port_gap(
        models.stg_stations(spark, data_dir, columns),
        models.stg_registrations(spark, data_dir),
        get_session_period(spark),
    )


def registration_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly increase in registered EVs per state."""
    return registrations.registration_increments(
        models.stg_registrations(spark, data_dir)
    )


def registration_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile battery and plug-in hybrid registrations against the reported total."""
    return registrations.registration_type_mix(
        read_table(spark, data_dir, "ev_registrations")
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DC fast share and ports per station at city, state, region and national grain."""
    geography = read_table(spark, data_dir, "dim_geography")
    return cities.geography_rollup(models.stations_by_city(spark, data_dir), geography)


def city_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each state's stations are across its cities."""
    return cities.city_concentration(counts.city_totals(spark, data_dir))


def city_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly station openings, running totals and growth per city."""
    stations = models.stg_stations(
        spark, data_dir, ["state", "city", "has_dc_fast", "open_date"]
    )
    return cities.city_growth_timeline(stations, get_session_period(spark))


def resolve_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its canonical city and that city's combined station count."""
    stations = models.stg_stations(
        spark, data_dir, ["state", "city", "latitude", "longitude"]
    )
    return resolve_spellings(stations)


def connector_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in the latest snapshot by state and connector type."""
    return count_stations_by_connector(read_table(spark, data_dir, "station_feed"))


def approx_distinct_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, cities and ZIP codes in the feed, per state and overall."""
    return sketches.estimate_distinct_by_state(
        read_table(spark, data_dir, "station_feed")
    )


def approx_record_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of feed record age per snapshot and state."""
    return sketches.estimate_record_age_quantiles(
        read_table(spark, data_dir, "station_feed")
    )


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cities in each snapshot, with approximate record counts."""
    return sketches.find_frequent_cities(read_table(spark, data_dir, "station_feed"))
