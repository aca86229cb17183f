"""Detect schema drift in station files that permissive parsing would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_join, col, expr, lit

from chargeatlas.sources.csv_text import map_fields_to_columns, split_documents
from chargeatlas.sources.stations import CSV_HEADERS, nullify_empty_values


def audit_layouts(files: DataFrame, key: str) -> DataFrame:
    """Return one audit row per ``csv_text``, identified by ``key``.

    Each row lists the missing headers and the unexpected ones that are ignored. It also counts
    the records, those with fewer fields than the header, and the null and empty values that a
    load would produce. Files with no records or no header are included.
    """
    records = split_documents(files, CSV_HEADERS, [key], keep_empty=True)
    parsed = nullify_empty_values(map_fields_to_columns(records, CSV_HEADERS))

    def count_matching_columns(condition: str) -> str:
        return " + ".join(
            f"int({column} {condition})" for column in CSV_HEADERS.values()
        )

    def sum_over_records(alias: str, record_expr: str) -> Column:
        return expr(f"sum(if(record IS NULL, 0, {record_expr})) AS {alias}")

    expected = lit(list(CSV_HEADERS))
    header = col("header")
    return (
        parsed.groupBy(key, "header")
        .agg(
            sum_over_records("record_count", "1"),
            sum_over_records("short_records", "int(size(fields) < size(header))"),
            sum_over_records("null_values", count_matching_columns("IS NULL")),
            sum_over_records("empty_values", count_matching_columns("<=> ''")),
        )
        .select(
            key,
            "record_count",
            "short_records",
            array_join(array_except(expected, header), ",").alias("missing_headers"),
            array_join(array_except(header, expected), ",").alias("ignored_headers"),
            "null_values",
            "empty_values",
        )
    )
