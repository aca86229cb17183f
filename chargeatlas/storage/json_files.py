"""Read and write JSON files for a static site: one array of records, or one object, per file.

Executors sort and serialize the records in parallel. The part files are concatenated natively
where the file system supports it; otherwise a single final task writes the file. Each record is
on its own line, so large files can also be read back in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    row_number,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import FractionalType, StructField

from chargeatlas.storage.files import Folder

_DECIMALS = 4


def export_value(field: StructField) -> Column:
    """Format a column for export: lowercase its name and round fractional types to four places."""
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = F.round(value, _DECIMALS).cast("double")
    return value.alias(field.name.lower())


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row to JSON with explicit nulls. Equal rows produce identical strings."""
    fields = struct(*map(export_value, df.schema.fields))
    return to_json(fields, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def _write_parts(lines: DataFrame, staging: Folder) -> list[str]:
    lines.write.option("maxRecordsPerFile", 0).text(staging.path, compression="none")
    parts = [part for part in staging.names() if part.startswith("part-")]
    return sorted(parts, key=lambda part: int(part.split("-")[1]))


def _to_single_partition(lines: DataFrame, head: str, tail: str) -> DataFrame:
    """Repartition the lines to one partition, in order, wrapped in ``head`` and ``tail``."""
    numbered = lines.select(monotonically_increasing_id().alias("line_no"), "line")
    wrapper = lines.sparkSession.sql(
        "SELECT * FROM VALUES (-1, :head), (9223372036854775807, :tail) WHERE col2 != ''",
        {"head": head.strip(), "tail": tail.strip()},
    )
    return (
        numbered.union(wrapper)
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
    )


def _write_lines(
    lines: DataFrame, dest: Folder, name: str, head: str = "", tail: str = ""
) -> None:
    """Stage the file in a hidden directory, then rename it so readers never see a partial write."""
    with dest.temporary_subfolder(".draft") as temp_dir:
        staging = Folder(dest.spark, f"{temp_dir}/parts")
        if dest.can_join_files():
            parts = _write_parts(lines, staging)
            staging.write_note("head", head)
            staging.write_note("tail", tail)
            staging.join_files(["head", *parts, "tail"], merged := name)
        else:
            (merged,) = _write_parts(
                _to_single_partition(lines.toDF("line"), head, tail), staging
            )
        staging.move(merged, dest, name)


def write_json_array(
    df: DataFrame, order_by: Sequence[Column], dest: Folder, name: str
) -> None:
    """Write rows sorted by ``order_by`` as one JSON array, overwriting any existing file."""
    # After a global sort, the first row of the first partition is the first row overall.
    separator = when(monotonically_increasing_id() == 0, "").otherwise(",")
    lines = df.orderBy(*order_by).select(concat(separator, row_to_json(df)))
    _write_lines(lines, dest, name, head="[\n", tail="]\n")


def write_json_object(df: DataFrame, dest: Folder, name: str) -> None:
    """Write a single-row DataFrame as one JSON object, overwriting any existing file."""
    _write_lines(df.select(row_to_json(df)), dest, name)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.text(list(paths))
        .filter(col("value").endswith("}"))
        .selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS block",
            "trim(LEADING '[,' FROM value) AS record",
        )
    )


def read_json_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files written by this module into ``file_name`` and raw JSON ``record`` columns."""
    return _read_lines(spark, paths).drop("block")


def read_json_fields(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files written by this module into one row per field, with the record's position.

    Lines are numbered within each file block and offset by the line count of the preceding
    blocks, so no single task has to process an entire file.
    """
    lines = _read_lines(spark, paths)
    file_window = Window.partitionBy("file_name").orderBy("block")
    offsets = (
        lines.groupBy("file_name", "block")
        .count()
        .withColumn("offset", F.sum("count").over(file_window) - col("count"))
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line")
    return (
        lines.withColumn("line", monotonically_increasing_id())
        .withColumn("line_no", row_number().over(block_window))
        .join(offsets, ["file_name", "block"])
        .selectExpr(
            "file_name",
            "offset + line_no AS record_no",
            "explode(CAST(parse_json(record) AS map<string, variant>)) AS (field, value)",
        )
        .withColumn("is_text", schema_of_variant("value") == "STRING")
        .selectExpr(
            "file_name",
            "record_no",
            "field",
            "if(is_text, NULL, CAST(value AS double)) AS number_value",
            "if(is_text, CAST(value AS string), NULL) AS text_value",
        )
    )
