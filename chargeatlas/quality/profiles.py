"""Data profiles of the raw tables and the feed. Each scans its table once, without sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from chargeatlas.functions.ratios import percent
from chargeatlas.functions.text import is_blank, normalize_key
from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.reshape import unpivot_rows, union_all
from chargeatlas.sources.feed import filter_feed
from chargeatlas.sources.stations import PARSERS


def _count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def _row_count_per_key(*keys: str) -> Column:
    return F.sum("row_count").over(Window.partitionBy(*keys))


def status_distribution(stations: DataFrame) -> DataFrame:
    """Return the count and share of each status code, exactly as stored."""
    counts = _count_rows(stations, "status_code")
    return counts.select(
        "status_code",
        STATIONS.column("status"),
        "row_count",
        _row_count_per_key().alias("total_rows"),
    ).withColumn("share_pct", percent("row_count", "total_rows"))


def port_null_patterns(stations: DataFrame) -> DataFrame:
    """Count the rows that report Level 2 ports, DC ports, both or neither."""
    counts = _count_rows(
        stations,
        expr("ev_level2_evse_num IS NOT NULL AS level2_reported"),
        expr("ev_dc_fast_num IS NOT NULL AS dc_reported"),
    )
    return counts.withColumn("share_pct", percent("row_count", _row_count_per_key()))


def dc_signal_crosstab(stations: DataFrame) -> DataFrame:
    """Cross-tabulate missing DC port counts against the DC fast connector flag.

    Where both are true, ``pct_of_flag_group`` is the share of DC fast stations that port
    counts alone would miss.
    """
    counts = _count_rows(
        stations,
        expr("ev_dc_fast_num IS NULL AS dc_count_missing"),
        STATIONS.column("has_dc_fast"),
    )
    return counts.withColumns(
        {
            "pct_of_count_group": percent(
                "row_count", _row_count_per_key("dc_count_missing")
            ),
            "pct_of_flag_group": percent(
                "row_count", _row_count_per_key("has_dc_fast")
            ),
        }
    )


def column_inventory(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, total row count and non-null count."""
    column_stats = {
        name: {
            "data_type": lit(data_type),
            "row_count": count("*"),
            "filled_count": count(name),
        }
        for name, data_type in df.dtypes
    }
    return df.select(unpivot_rows("column_name", column_stats))


def null_profile(df: DataFrame) -> DataFrame:
    """Count the missing values (nulls or empty arrays) and blank strings in each column."""

    def profile_field(field: StructField) -> dict[str, Column]:
        missing = isnull(field.name)
        if isinstance(field.dataType, ArrayType):
            missing |= size(field.name) == 0
        blank = is_blank(field.name) if field.dataType == StringType() else lit(False)
        return {"missing_count": count_if(missing), "blank_count": count_if(blank)}

    stats = unpivot_rows(
        "column_name", {field.name: profile_field(field) for field in df.schema}
    )
    return df.select(count("*").alias("total_rows"), stats).select(
        "column_name",
        "total_rows",
        "missing_count",
        percent("missing_count", "total_rows").alias("missing_pct"),
        "blank_count",
    )


def load_coverage(
    stations: DataFrame, registrations: DataFrame, population: DataFrame
) -> DataFrame:
    """Return each table's row count, distinct key count and last load time, by year if annual."""

    def summarize_table(table_name: str, df: DataFrame, key: Column | str) -> DataFrame:
        has_year = "year" in df.columns
        totals = df.groupBy(["year"] if has_year else []).agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        year_placeholder = [] if has_year else ["CAST(NULL AS int) AS year"]
        return totals.selectExpr(
            f"'{table_name}' AS table_name", *year_placeholder, "*"
        )

    return union_all(
        [
            summarize_table("ev_stations", stations, "station_id"),
            summarize_table("ev_registrations", registrations, normalize_key("state")),
            summarize_table("census_population", population, "state_fips"),
        ]
    )


def _unparsed_text(field: str) -> Column:
    """Return the field's text if it fails to parse, an empty string if missing, otherwise null."""
    text = col(field)
    is_missing = text.isNull() | is_blank(text)
    return when(is_missing, "").when(PARSERS[field](text).isNull(), text).alias(field)


def cast_failures(feed: DataFrame) -> DataFrame:
    """Count missing, converted and failed values per snapshot and field under lenient casting.

    Only failed values keep their text, so valid records are aggregated before the shuffle and
    before the unpivot.
    """
    outcomes = (
        _count_rows(filter_feed(feed), "snapshot_at", *map(_unparsed_text, PARSERS))
        .unpivot(["snapshot_at", "row_count"], [*PARSERS], "field", "text")
        .groupBy("snapshot_at", "field", "text")
        .agg(F.sum("row_count").alias("n"))
    )
    return outcomes.groupBy("snapshot_at", "field").agg(
        expr("sum(n) AS record_count"),
        expr("sum(if(text = '', n, 0)) AS missing_count"),
        expr("sum(if(text IS NULL, n, 0)) AS converted_count"),
        expr("sum(if(text != '', n, 0)) AS failed_count"),
        expr("min_by(text, (-n, text)) FILTER (WHERE text != '') AS top_bad_value"),
    )
