"""Parse CSV documents stored in a string column, using each document's own header.

Spark's CSV reader applies one header to all files and cannot distinguish empty fields from
missing ones. These expressions handle both cases and run entirely in the JVM. All regex
quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    split,
    when,
)

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.storage.scratch import materialize

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'


def split_records(document: ColumnOrName) -> Column:
    """Split CSV text into records, header first. Keep quoted newlines and skip empty lines."""
    return regexp_extract_all(document, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    matches = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), matches).otherwise(split(record, ","))


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def _with_header(df: DataFrame, header_line: Column) -> DataFrame:
    """Parse ``header_line`` into a ``header`` array of column names, empty if the line is null."""
    names = expr(
        f"coalesce(transform(header, name -> {_unquote_sql('name')}), array())"
    )
    return df.withColumn("header", split_fields(header_line)).withColumn(
        "header", names
    )


def _header_positions(headers: Iterable[str]) -> Column:
    """Return the zero-based index in ``header`` of each name in ``headers``, or -1 if missing."""
    return array(*[array_position("header", name).cast("int") - 1 for name in headers])


def split_documents(
    documents: DataFrame,
    headers: Iterable[str],
    keep: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each ``csv_text`` into one row per ``record``, retaining the ``keep`` columns.

    Each row also has the document's ``header`` and the indices of ``headers`` in it as ``places``.
    With ``keep_empty``, a document without records produces one null record.
    """
    explode = explode_outer if keep_empty else F.explode
    record = explode(F.slice("records", 2, size("records"))).alias("record")
    record_arrays = documents.select(*keep, split_records("csv_text").alias("records"))
    return (
        _with_header(record_arrays, get("records", 0))
        .withColumn("places", _header_positions(headers))
        .select(*keep, "header", "places", record)
    )


def split_lines(spark: SparkSession, path: str, headers: Iterable[str]) -> DataFrame:
    """Split records like ``split_documents``, for files of any size with no multiline fields.

    A file can be split across tasks, so its header is extracted first and joined back to its
    lines. Lines that repeat the header are dropped.
    """
    lines = (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block",
            "value AS record",
        )
    )
    first_lines = (
        lines.filter("block = 0")
        .withColumn("line_no", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("record", "line_no").alias("first_line"))
    )
    layouts = _with_header(first_lines, col("first_line")).withColumn(
        "places", _header_positions(headers)
    )
    return lines.join(materialize(layouts), "file_path").filter("record != first_line")


def map_fields_to_columns(
    records: DataFrame, header_map: Mapping[str, str]
) -> DataFrame:
    """Add a ``fields`` array and one untrimmed string column per entry in ``header_map``.

    Missing headers and missing fields produce nulls; empty fields remain empty strings.
    """
    columns = list(header_map.values())
    return (
        records.withColumn("fields", split_fields(col("record")))
        .withColumns(
            {c: expr(f"get(fields, places[{i}])") for i, c in enumerate(columns)}
        )
        .withColumns({column: expr(_unquote_sql(column)) for column in columns})
    )


def read_documents(
    documents: DataFrame,
    header_map: Mapping[str, str],
    keep: Sequence[str],
    share_out: bool = False,
) -> DataFrame:
    """Parse each ``csv_text`` into records with the mapped columns and the ``keep`` columns.

    Each document is split by a single task. For a few large documents, set ``share_out`` to
    rebalance the records across tasks before parsing, at the cost of a shuffle.
    """
    records = split_documents(documents, header_map, keep).drop("header")
    partitioned = records.hint("rebalance") if share_out else records
    return map_fields_to_columns(partitioned, header_map).select(
        *keep, *header_map.values()
    )
