"""Queries that compute the nine models directly from the raw tables in a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models import staging
from chargeatlas.models.graph import derive_mart
from chargeatlas.period import get_session_period
from chargeatlas.sources.tables import read_table


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return derive_mart(
        name, partial(read_table, spark, data_dir), get_session_period(spark)
    )


def stg_stations(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently ingested record for each station, cleaned and classified."""
    return staging.STATIONS.stage(read_table(spark, data_dir, "ev_stations"), columns)


def stg_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested EV registration total for each state and year."""
    return staging.REGISTRATIONS.stage(read_table(spark, data_dir, "ev_registrations"))


def stg_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest population estimate for each state FIPS code."""
    return staging.POPULATION.stage(read_table(spark, data_dir, "census_population"))


def stations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state mart: stations by status, port totals and earliest opening date."""
    return _mart(spark, data_dir, "stations_by_state")


def stations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart: station counts and port totals."""
    return _mart(spark, data_dir, "stations_by_city")


def stations_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline mart: yearly and cumulative openings by charger type."""
    return _mart(spark, data_dir, "stations_over_time")


def ev_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the density mart: each state's stations and ports per 100,000 residents."""
    return _mart(spark, data_dir, "ev_density")


def adoption_vs_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap mart: each state's EVs per station and per 100,000 residents."""
    return _mart(spark, data_dir, "adoption_vs_infrastructure")


def stations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region mart: station, population, EV and area totals and their ratios."""
    return _mart(spark, data_dir, "stations_by_region")
