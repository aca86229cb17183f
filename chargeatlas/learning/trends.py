"""Least-squares trends and forecasts using Spark's regression aggregate functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    year,
)

from chargeatlas.period import DEFAULT_PERIOD, Period

# Prevents rounding error from flagging a state on the regression line as underserved.
_RESIDUAL_TOLERANCE = 1e-6


def fit_adoption_density_trend(adoption_df: DataFrame) -> DataFrame:
    """Regress station density on EV adoption and flag states below the line as underserved."""
    rate = col("ev_adoption_rate")
    density = col("stations_per_100k")
    global_window = Window.partitionBy()
    rates_vary = F.min(rate).over(global_window) < F.max(rate).over(global_window)
    densities_vary = F.min(density).over(global_window) < F.max(density).over(
        global_window
    )
    regression_columns = {
        "slope": when(rates_vary, regr_slope(density, rate).over(global_window)),
        "intercept": when(
            rates_vary, regr_intercept(density, rate).over(global_window)
        ),
        "r_squared": when(
            rates_vary & densities_vary, regr_r2(density, rate).over(global_window)
        ),
    }
    expected_density = col("intercept") + col("slope") * rate
    return (
        adoption_df.filter(rate.isNotNull() & density.isNotNull())
        .withColumns(regression_columns)
        .select(
            "state",
            rate,
            density,
            expected_density.alias("expected_per_100k"),
            (expected_density - density > _RESIDUAL_TOLERANCE).alias("underserved"),
            *regression_columns,
        )
    )


def forecast_stations(
    stations_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
    lookback_years: int = 10,
    horizon_years: int = 3,
    min_years: int = 3,
) -> DataFrame:
    """Forecast each state's station count by fitting exponential growth to recent full years.

    Years before a state's first station are excluded from its fit. States with fewer than
    ``min_years`` remaining years get no forecast.
    """
    end_year = period.as_of.year - 1
    start_year = end_year - lookback_years + 1
    open_year = year("open_date")
    cumulative_df = (
        stations_df.filter(open_year.between(period.first_year, end_year))
        .groupBy("state", greatest(open_year, lit(start_year)).alias("since"))
        .count()
        .selectExpr("state", "count", f"explode(sequence(since, {end_year})) AS year")
        .groupBy("state", "year")
        .agg(F.sum("count").alias("total"))
    )
    # Measure years relative to end_year to keep the intercept small and numerically stable.
    regression_args = (log("total"), col("year") - end_year)
    return (
        cumulative_df.groupBy("state")
        .agg(
            count("*").cast("int").alias("fitted_years"),
            F.max("total").alias("latest"),
            regr_slope(*regression_args).alias("slope"),
            regr_intercept(*regression_args).alias("intercept"),
        )
        .filter(col("fitted_years") >= min_years)
        .selectExpr("*", f"explode(sequence(1, {horizon_years})) AS ahead")
        .selectExpr(
            "state",
            f"{end_year} + ahead AS forecast_year",
            "fitted_years",
            f"latest AS stations_{end_year}",
            "exp(slope) AS growth_factor",
            "exp(intercept + slope * ahead) AS forecast_stations",
        )
    )
