"""City-level charging network metrics: geographic rollups, concentration and growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, year

from chargeatlas.functions.ratios import growth_percent, ratio_of_sums
from chargeatlas.models.marts import in_timeline
from chargeatlas.operators.series import running_total, previous_year_value
from chargeatlas.period import DEFAULT_PERIOD, Period


def geography_rollup(city_mart: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute DC fast share and ports per station at city, state, region and national grain.

    Reads the city mart so that the rollup expands pre-aggregated city rows, not station rows.
    """
    sum_cols = ("total_stations", "stations_with_dc_fast", "total_level2_ports")
    grain = "elt(1 + bit_count(grouping_id()), 'city', 'state', 'region', 'nation') AS grain"
    return (
        city_mart.join(geography.select("state", "region"), "state", "left")
        .rollup("region", "state", "city")
        .agg(
            expr(grain),
            *[F.sum(name).alias(name) for name in sum_cols],
            ratio_of_sums("stations_with_dc_fast", "total_stations", 100).alias(
                "dc_fast_pct"
            ),
            ratio_of_sums("total_level2_ports", "total_stations").alias(
                "l2_per_station"
            ),
        )
        .select(
            "grain",
            "region",
            "state",
            "city",
            *sum_cols,
            "dc_fast_pct",
            "l2_per_station",
        )
    )


def city_concentration(city_totals: DataFrame) -> DataFrame:
    """Measure how concentrated each state's stations are across its named cities.

    Cities are first grouped by station count. A state with n stations has fewer than sqrt(2n)
    distinct counts, so the running total's window partition is small even for the largest state.
    """
    sizes = (
        city_totals.filter("city != ''")
        .groupBy("state", col("total_stations").alias("size"))
        .agg(count("*").alias("cities"), F.min("city").alias("first_city"))
        .withColumn("stations", expr("size * cities"))
    )
    by_state = Window.partitionBy("state")
    preceding_sum = F.sum("stations").over(by_state.orderBy(desc("size"))) - col(
        "stations"
    )
    return (
        sizes.withColumns(
            {"total": F.sum("stations").over(by_state), "in_larger": preceding_sum}
        )
        .withColumn("short_of_half", expr("greatest((total + 1) div 2 - in_larger, 0)"))
        .groupBy("state")
        .agg(
            expr("sum(cities) AS city_count"),
            expr("sum(stations) AS total_stations"),
            expr("max_by(first_city, size) AS top_city"),
            expr("max(size / total) AS top_city_share"),
            expr("sum(cities * pow(size / total, 2)) AS concentration_index"),
            expr(
                "sum(least(cities, (short_of_half + size - 1) div size)) AS cities_for_half"
            ),
        )
    )


def city_growth_timeline(
    stations: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute yearly station openings, running totals and year-over-year growth per city."""
    city_keys = ["state", "city"]
    return (
        stations.filter(in_timeline(period))
        .groupBy(*city_keys, year("open_date").alias("year"))
        .agg(
            count("*").alias("new_stations"),
            count_if("has_dc_fast").alias("new_dc_fast_stations"),
        )
        .withColumns(
            {
                "cumulative_stations": running_total("new_stations", city_keys),
                "cumulative_dc_fast": running_total("new_dc_fast_stations", city_keys),
            }
        )
        .withColumn(
            "prior_total", previous_year_value("cumulative_stations", city_keys)
        )
        .withColumn("yoy_pct", growth_percent("cumulative_stations", "prior_total"))
        .drop("prior_total")
    )
