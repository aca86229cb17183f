"""Strict parsing of manually created EV registration CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, isnull, size, when

from chargeatlas.functions.parsing import parse_integer
from chargeatlas.functions.text import strip_white_space
from chargeatlas.sources.csv_text import read_documents, split_records
from chargeatlas.sources.deliveries import Deliveries
from chargeatlas.sources.documents import read_files

_FIELDS = ("state", "state_name", "year", "ev_count", "vehicle_type")
_NUMBER_TYPES = {"year": "int", "ev_count": "bigint"}


def read_registration_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read standalone CSV files into the ``registration_files`` schema."""
    return read_files(spark, paths).withColumnRenamed("text", "csv_text")


def parse_registration_files(files: DataFrame) -> Deliveries:
    """Parse each file by its header, reporting missing fields and invalid numbers in ``fault``."""
    file_error = when(col("csv_text").isNull(), "file not found").when(
        size(split_records("csv_text")) < 2, "no records"
    )
    metadata = files.withColumn("fault", file_error).selectExpr(
        "file_id AS delivery_id",
        "file_name AS name",
        "received_at AS delivered_at",
        "CAST(NULL AS int) AS year",
        "fault",
    )

    numbers = {
        name: parse_integer(name, data_type)
        for name, data_type in _NUMBER_TYPES.items()
    }
    null_errors = [
        when(isnull(name), f"header or field missing: {name}") for name in _FIELDS
    ]
    parse_errors = [
        when(number.isNull(), format_string(f"unreadable {name}: '%s'", name))
        for name, number in numbers.items()
    ]
    records = (
        read_documents(files, {name: name for name in _FIELDS}, keep=["file_id"])
        .withColumnRenamed("file_id", "delivery_id")
        .withColumns({name: strip_white_space(name) for name in _FIELDS})
        .withColumns({**numbers, "fault": coalesce(*null_errors, *parse_errors)})
    )
    return Deliveries(metadata, records)
