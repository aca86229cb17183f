"""Datasets for the animated growth chart. The timeline mart has one row per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, explode, lit, sequence, struct

from chargeatlas.functions.ratios import growth_percent
from chargeatlas.operators.series import year_window, previous_year_value


def timeline_scrubber(
    over_time: DataFrame, start: int = 1998, end: int = 2028
) -> DataFrame:
    """Return the nearest timeline year and the as-of station total for each slider year.

    If two timeline years are equally near, the earlier one is used.
    """
    series = over_time.agg(
        collect_list(struct("year", "cumulative_stations")).alias("series")
    )
    return (
        series.withColumn("target_year", explode(sequence(lit(start), lit(end))))
        .selectExpr(
            "target_year",
            "array_min(transform(series.year, year -> (abs(year - target_year), year))) AS nearest",
            "array_max(filter(series, point -> point.year <= target_year)) AS reached",
        )
        .selectExpr(
            "target_year",
            "nearest.year AS nearest_year",
            "reached.year AS as_of_year",
            "reached.cumulative_stations AS total_as_of",
        )
    )


def _growth_series(over_time: DataFrame) -> DataFrame:
    return over_time.selectExpr(
        "year",
        "cumulative_l2_only",
        "cumulative_dc_fast",
        "cumulative_stations AS total_stations",
    )


def timeline_until(over_time: DataFrame, year: int) -> DataFrame:
    """Return the growth series up to and including the slider's ``year``."""
    return _growth_series(over_time).filter(col("year") <= year)


def timeline_reveal_frames(over_time: DataFrame) -> DataFrame:
    """Build one animation frame per timeline year, containing the series up to that year."""
    series = _growth_series(over_time)
    forward_window = year_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return series.withColumn(
        "shown_in", collect_list("year").over(forward_window)
    ).select(explode("shown_in").alias("frame_year"), *series.columns)


def yoy_growth(over_time: DataFrame) -> DataFrame:
    """Compute year-over-year growth in total stations; null if the prior year is missing."""
    totals = over_time.select(
        "year",
        col("cumulative_stations").alias("total_stations"),
        previous_year_value("cumulative_stations").alias("prior_total"),
    )
    return totals.withColumn("yoy_pct", growth_percent("total_stations", "prior_total"))
