"""Input table readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read an input table as a file stream, with options such as ``maxBytesPerTrigger``."""
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(INPUT_TABLES[name]).options(**options).parquet(pattern)
    )
