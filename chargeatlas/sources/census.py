"""Strict parsing of Census API responses: JSON arrays of string arrays, header row first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    isnull,
    when,
)

from chargeatlas.functions.parsing import parse_integer
from chargeatlas.functions.text import pad_fips
from chargeatlas.sources.deliveries import Deliveries
from chargeatlas.sources.documents import read_files

# Maps each population table column to its Census variable.
VARIABLES = {"state_fips": "state", "state_name": "NAME", "population": "B01003_001E"}

# FIPS codes of territories, which have no region or registration data.
TERRITORIES = ("72",)


def _json_array_pattern(item_pattern: str) -> str:
    return rf"\[\s*+(?:{item_pattern}\s*+(?:,\s*+{item_pattern}\s*+)*+)?+\]"


# Validate by regex: Spark's JSON reader coerces numbers to strings and ignores trailing content.
_JSON_TABLE_PATTERN = _json_array_pattern(
    _json_array_pattern(r'(?:"(?:[^"\\]++|\\.)*+"|null)')
)


def read_census_files(
    spark: SparkSession, paths: Sequence[str], year: int
) -> DataFrame:
    """Read saved API responses for one vintage into the ``census_payloads`` schema."""
    return read_files(spark, paths).selectExpr(
        "file_id AS payload_id",
        f"{year:d} AS year",
        "received_at AS fetched_at",
        "text AS json_text",
    )


def _extract_records(parsed_payloads: DataFrame) -> DataFrame:
    """Explode payloads into string records, flagging those too short to hold every variable."""
    positions = {
        name: f"array_position(header, '{code}')::int"
        for name, code in VARIABLES.items()
    }
    return parsed_payloads.selectExpr(
        "delivery_id",
        "year",
        "header",
        "explode(slice(cells, 2, size(cells))) AS record",
    ).selectExpr(
        "delivery_id",
        "year",
        *[
            f"get(record, {position} - 1) AS {name}"
            for name, position in positions.items()
        ],
        f"size(record) < greatest({', '.join(positions.values())}) AS is_short",
    )


def parse_census_payloads(
    payloads: DataFrame, excluded: Sequence[str] = TERRITORIES
) -> Deliveries:
    """Parse each payload by its header row, dropping ``excluded`` FIPS codes before validation."""
    text = col("json_text")
    cells = when(
        text.rlike(rf"\A\s*+{_JSON_TABLE_PATTERN}\s*+\z"),
        from_json(text, "array<array<string>>"),
    )
    parsed_payloads = (
        payloads.withColumnRenamed("payload_id", "delivery_id")
        .withColumn("cells", cells)
        .withColumn("header", get("cells", 0))
    )
    payload_error = coalesce(
        when(text.isNull(), "no answer"),
        when(isnull("header"), "not a JSON table of strings"),
        *[
            when(array_position("header", code) == 0, f"variable missing: {code}")
            for code in VARIABLES.values()
        ],
    )
    metadata = parsed_payloads.withColumn("fault", payload_error).selectExpr(
        "delivery_id",
        "concat('vintage ', year) AS name",
        "fetched_at AS delivered_at",
        "year",
        "fault",
    )

    population = parse_integer("population")
    record_error = (
        when(col("is_short"), "field missing")
        .when(isnull("state_fips"), "no state number")
        .when(
            population.isNull(),
            format_string("unreadable population: '%s'", "population"),
        )
    )
    records = (
        _extract_records(parsed_payloads)
        .filter(isnull("state_fips") | ~col("state_fips").isin(*excluded))
        .withColumns(
            {
                "state_fips": pad_fips("state_fips"),
                "population": population,
                "fault": record_error,
            }
        )
        .drop("is_short")
    )
    return Deliveries(metadata, records)
