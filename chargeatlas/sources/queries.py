"""Queries that read the station sources in a data directory without loading them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from chargeatlas.functions.text import (
    connectors_from_json,
    connectors_to_json,
    join_connectors,
)
from chargeatlas.models.staging import STATIONS
from chargeatlas.sources.feed import typed_feed
from chargeatlas.sources.stations import read_station_files, with_connector_text
from chargeatlas.sources.tables import read_table


def read_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all station CSV records as strings, regardless of each file's column layout."""
    return read_station_files(read_table(spark, data_dir, "station_files"))


def type_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's US electric records with typed columns; invalid values become null."""
    return with_connector_text(typed_feed(read_table(spark, data_dir, "station_feed")))


def station_connectors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each raw station's connectors, returning the JSON and the parsed result."""
    connectors_col = "ev_connector_types"
    return (
        read_table(spark, data_dir, "ev_stations")
        .withColumn("connectors_json", connectors_to_json(connectors_col))
        .withColumn(connectors_col, connectors_from_json("connectors_json"))
        .select(
            "station_id",
            "_ingested_at",
            "connectors_json",
            size(connectors_col).alias("connector_count"),
            join_connectors(connectors_col).alias("connectors"),
            STATIONS.column("has_dc_fast"),
        )
    )
