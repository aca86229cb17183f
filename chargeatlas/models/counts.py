"""Mart metrics derived from station counts, computed from a data directory.

Spark cannot prune the tie-break columns used to deduplicate stations. Counting by location needs
only the location tie-breakers, so these queries read less than half as much as the full marts.
"""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models.marts import measures, with_adoption, with_density
from chargeatlas.models.queries import stg_population, stg_registrations, stg_stations
from chargeatlas.period import get_session_period
from chargeatlas.sources.tables import read_table


def _count_stations(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return (
        stg_stations(spark, data_dir, keys)
        .groupBy(*keys)
        .agg(*measures("total_stations"))
    )


def city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``total_stations`` per city, matching the city mart."""
    return _count_stations(spark, data_dir, "state", "city")


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``total_stations`` per state, matching the state mart."""
    return _count_stations(spark, data_dir, "state")


def state_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state totals with the density mart's census columns and ``stations_per_100k``."""
    geography = read_table(spark, data_dir, "dim_geography")
    return with_density(
        state_totals(spark, data_dir), stg_population(spark, data_dir), geography
    )


def state_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state densities with the gap mart's EV counts and rates."""
    registrations = stg_registrations(spark, data_dir)
    return with_adoption(
        state_densities(spark, data_dir), registrations, get_session_period(spark)
    )
