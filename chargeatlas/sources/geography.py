"""Read and write the geography dimension, a list of states maintained as a CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chargeatlas.schemas import DIM_GEOGRAPHY

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_geography_csv(geography: DataFrame, path: str) -> None:
    """Write the dimension to a new directory in the format ``read_geography_csv`` expects."""
    geography.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_geography_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dimension by header name. Empty fields become null; malformed records fail.

    The schema is explicit because inference would read the zero-padded FIPS code as an integer.
    Spark applies a schema by position, so its fields are first reordered to match the header.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    fields = {field.name: field for field in DIM_GEOGRAPHY}
    headers = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [fields.get(name, StructField(name, StringType())) for name in headers]
    )
    return spark.read.options(**options).schema(schema).csv(path).select(*fields)
