"""Explicit schemas for the raw and landing tables. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EV_STATIONS = _table(
    station_id=LongType(),
    station_name=StringType(),
    city=StringType(),
    state=StringType(),
    zip=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    ev_level1_evse_num=LongType(),
    ev_level2_evse_num=LongType(),
    ev_dc_fast_num=LongType(),
    ev_connector_types=ArrayType(StringType()),
    status_code=StringType(),
    open_date=DateType(),
    updated_at=TimestampType(),
    _ingested_at=TimestampType(),
)

# Station columns provided by the source, excluding the ingestion timestamp added on load.
STATION_FIELDS = tuple(name for name in EV_STATIONS.names if name != "_ingested_at")

EV_REGISTRATIONS = _table(
    state=StringType(),
    state_name=StringType(),
    year=IntegerType(),
    ev_count=LongType(),
    vehicle_type=StringType(),
    _ingested_at=TimestampType(),
)

CENSUS_POPULATION = _table(
    state_fips=StringType(),
    state_name=StringType(),
    year=IntegerType(),
    population=LongType(),
    _ingested_at=TimestampType(),
)

DIM_GEOGRAPHY = _table(
    state=StringType(),
    state_name=StringType(),
    state_fips=StringType(),
    region=StringType(),
    area_sq_miles=LongType(),
)

STATION_FEED = _table(
    record_id=LongType(),
    snapshot_at=TimestampType(),
    received_at=TimestampType(),
    fuel_type_code=StringType(),
    country=StringType(),
    **dict.fromkeys(STATION_FIELDS, StringType()),
)

STATION_FILES = _table(
    file_id=LongType(), file_name=StringType(), csv_text=StringType()
)

FEED_POLLS = _table(
    poll_id=LongType(), polled_at=TimestampType(), json_text=StringType()
)

REGISTRATION_FILES = _table(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    csv_text=StringType(),
)

CENSUS_PAYLOADS = _table(
    payload_id=LongType(),
    year=IntegerType(),
    fetched_at=TimestampType(),
    json_text=StringType(),
)

RAW_TABLES = {
    "ev_stations": EV_STATIONS,
    "ev_registrations": EV_REGISTRATIONS,
    "census_population": CENSUS_POPULATION,
    "dim_geography": DIM_GEOGRAPHY,
}

INPUT_TABLES = {
    **RAW_TABLES,
    "station_feed": STATION_FEED,
    "station_files": STATION_FILES,
    "feed_polls": FEED_POLLS,
    "registration_files": REGISTRATION_FILES,
    "census_payloads": CENSUS_PAYLOADS,
}
