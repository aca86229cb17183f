"""Spatial queries over the raw station table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models.queries import stg_stations
from chargeatlas.spatial import grid, sites
from chargeatlas.spatial.corridors import corridor_hops
from chargeatlas.storage.scratch import checkpoint


def station_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations in each quarter-degree grid cell and its neighbourhood."""
    return grid.density_grid(stg_stations(spark, data_dir, grid.STATION_COLUMNS))


def propose_new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 25 cells where a new DC fast station would cover the most uncovered stations."""
    return grid.propose_sites(checkpoint(station_density_grid(spark, data_dir)))


def fast_charge_corridor_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops between DC fast stops needed to reach each area from the best-served one."""
    return corridor_hops(stg_stations(spark, data_dir, grid.STATION_COLUMNS))


def nearest_dc_fast_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest open DC fast station within 50 km of each station without DC fast."""
    return sites.nearest_dc_fast(stg_stations(spark, data_dir, grid.STATION_COLUMNS))


def fast_charge_access_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's share of slow stations with DC fast charging within 5, 25 and 50 km."""
    return sites.fast_charge_access(nearest_dc_fast_station(spark, data_dir))


def charging_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into physical sites by transitively linking those within 50 metres."""
    return sites.charging_sites(stg_stations(spark, data_dir, grid.STATION_COLUMNS))
