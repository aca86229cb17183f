"""Parse the station CSV download into string columns and cast them to their target types."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from chargeatlas.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from chargeatlas.functions.text import join_connectors, split_connectors
from chargeatlas.sources.csv_text import (
    map_fields_to_columns,
    read_documents,
    split_lines,
)
from chargeatlas.sources.documents import read_whole_files

# Maps each source CSV header to its station column.
CSV_HEADERS = {
    "ID": "station_id",
    "Station Name": "station_name",
    "City": "city",
    "State": "state",
    "ZIP": "zip",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "EV Level1 EVSE Num": "ev_level1_evse_num",
    "EV Level2 EVSE Num": "ev_level2_evse_num",
    "EV DC Fast Count": "ev_dc_fast_num",
    "EV Connector Types": "ev_connector_types",
    "Status Code": "status_code",
    "Open Date": "open_date",
    "Updated At": "updated_at",
}

PORT_COUNTS = ("ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")

# Parsers for the fields whose type conversion can fail.
PARSERS = {
    "station_id": parse_integer,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
    **dict.fromkeys(PORT_COUNTS, parse_integer),
    "open_date": parse_date,
    "updated_at": parse_timestamp,
}

_NULL_WHEN_EMPTY = (*PORT_COUNTS, "open_date", "updated_at")


def nullify_empty_values(records: DataFrame) -> DataFrame:
    """Replace empty strings with null in the port count, date and timestamp columns only."""
    return records.withColumns(
        {name: expr(f"nullif({name}, '')") for name in _NULL_WHEN_EMPTY}
    )


def read_station_files(files: DataFrame) -> DataFrame:
    """Parse landed CSV files into string columns, using each file's own header."""
    return nullify_empty_values(read_documents(files, CSV_HEADERS, keep=["file_id"]))


def read_station_download(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read the CSV files under ``path`` into string columns, using each file's own header.

    With ``multi_line``, each file must be under 2 GB. Disable it if no field spans lines: files
    can then be any size and are split across tasks.
    """
    if multi_line:
        records = read_documents(
            read_whole_files(spark, path), CSV_HEADERS, [], share_out=True
        )
    else:
        records = map_fields_to_columns(
            split_lines(spark, path, CSV_HEADERS), CSV_HEADERS
        )
    return nullify_empty_values(records.select(*CSV_HEADERS.values()))


def cast_station_fields(records: DataFrame) -> DataFrame:
    """Cast fields that are still strings. Invalid values become null; no rows are dropped."""
    string_cols = {name for name, data_type in records.dtypes if data_type == "string"}
    converters = {**PARSERS, "ev_connector_types": split_connectors}
    return records.withColumns(
        {
            name: convert(name)
            for name, convert in converters.items()
            if name in string_cols
        }
    )


def with_ingested_at(df: DataFrame, ts: datetime | None = None) -> DataFrame:
    """Add ``ts`` as the ingestion timestamp, defaulting to the current time."""
    return df.withColumn("_ingested_at", current_timestamp() if ts is None else lit(ts))


def with_connector_text(stations: DataFrame) -> DataFrame:
    """Serialize the connector array to a string for consumers that do not support arrays."""
    return stations.withColumn(
        "ev_connector_types", join_connectors("ev_connector_types")
    )
