"""Queries that fit the models on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.learning import equipment, trends
from chargeatlas.learning.segments import segment_cities
from chargeatlas.models import counts
from chargeatlas.models import queries as models
from chargeatlas.period import get_session_period


def adoption_density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states that have fewer stations than their EV adoption predicts."""
    return trends.fit_adoption_density_trend(counts.state_gaps(spark, data_dir))


def forecast_state_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's station count for the next three years at a constant growth rate."""
    stations_df = models.stg_stations(spark, data_dir, ["state", "open_date"])
    return trends.forecast_stations(stations_df, get_session_period(spark))


def city_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments, ordered by charging network size."""
    return segment_cities(models.stations_by_city(spark, data_dir))


def impute_dc_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DC port counts for DC fast stations and log the holdout error."""
    return equipment.impute_dc_ports(models.stg_stations(spark, data_dir)).rows


def predict_dc_fast_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each station offers DC fast charging and log the holdout AUC."""
    return equipment.predict_dc_fast(models.stg_stations(spark, data_dir)).rows
