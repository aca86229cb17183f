"""Batch and streaming parsing of the daily full-snapshot feed of all fuels and countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargeatlas.sources.stations import PARSERS, cast_station_fields


def filter_feed(feed: DataFrame, fuel: str = "ELEC", country: str = "US") -> DataFrame:
    """Filter the feed to one fuel type and country, leaving station fields as strings."""
    condition = (col("fuel_type_code") == fuel) & (col("country") == country)
    return feed.filter(condition).drop("fuel_type_code", "country")


def typed_feed(feed: DataFrame) -> DataFrame:
    """Return typed US electric records without deduplicating them."""
    return cast_station_fields(filter_feed(feed))


def filter_identified_records(feed: DataFrame) -> DataFrame:
    """Return US electric records with a parseable ``station_id``, casting only that column."""
    records = filter_feed(feed).withColumn(
        "station_id", PARSERS["station_id"]("station_id")
    )
    return records.filter("station_id IS NOT NULL")


def parse_identified_feed(feed: DataFrame) -> DataFrame:
    """Return typed records with a parseable ``station_id``, for tracking across snapshots."""
    return cast_station_fields(filter_identified_records(feed))
