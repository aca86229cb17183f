"""Why the national, regional and timeline station totals differ."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from chargeatlas.models.marts import in_timeline, state_population, state_registrations
from chargeatlas.period import DEFAULT_PERIOD, Period


def reconcile_totals(
    stations: DataFrame,
    registrations: DataFrame,
    population: DataFrame,
    geography: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count the staged stations included in each mart and flag missing inputs, per state."""
    open_date = col("open_date")
    date_buckets = {
        "undated": open_date.isNull(),
        "before_timeline": open_date < period.first_day,
        "in_timeline": in_timeline(period),
        "after_timeline": open_date > period.last_day,
    }
    counts = stations.groupBy("state").agg(
        count("*").alias("total_stations"),
        *[count_if(condition).alias(name) for name, condition in date_buckets.items()],
    )
    return (
        counts.join(geography.select("state", "state_fips", "region"), "state", "full")
        .join(state_population(population, geography), "state", "left")
        .join(state_registrations(registrations, period), "state", "left")
        .fillna(0, ["total_stations", *date_buckets])
        .selectExpr(
            "state",
            "total_stations",
            "if(region IS NULL, 0, total_stations) AS in_regions",
            *date_buckets,
            "state_fips IS NOT NULL AS has_geography",
            "coalesce(population, 0) != 0 AS has_population",
            "ev_count IS NOT NULL AS has_registrations",
        )
    )
