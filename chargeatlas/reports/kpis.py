"""National and regional KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from chargeatlas.functions.labels import compact_number
from chargeatlas.functions.ratios import rounded_quotient
from chargeatlas.models.marts import within_regions
from chargeatlas.operators.reshape import with_rollup_scopes

# A state with more EVs per station than this counts as underserved.
GAP_THRESHOLD = 50


def _national_totals() -> list[Column]:
    return [
        expr("coalesce(sum(total_stations), 0) AS total_stations"),
        expr("coalesce(sum(ev_count), 0) AS total_ev_registrations"),
    ]


def national_kpis(adoption: DataFrame) -> DataFrame:
    """Return one row with total stations, total EVs and EVs per station (0 if no stations)."""
    evs_per_station = rounded_quotient(
        "total_ev_registrations", "total_stations", 1
    ).cast("double")
    return adoption.agg(*_national_totals()).withColumn(
        "avg_evs_per_station", coalesce(evs_per_station, lit(0.0))
    )


def with_tile_labels(kpis: DataFrame) -> DataFrame:
    """Add compact dashboard tile labels to the national KPIs."""
    return kpis.withColumns(
        {
            "stations_label": compact_number("total_stations"),
            "registrations_label": compact_number("total_ev_registrations"),
            "gap_label": compact_number("avg_evs_per_station"),
        }
    )


def overview_kpis(adoption: DataFrame, threshold: float = GAP_THRESHOLD) -> DataFrame:
    """Return one row with the national totals, mean state density and underserved state count."""
    return adoption.agg(
        *_national_totals(),
        avg("stations_per_100k").alias("mean_stations_per_100k"),
        count_if(col("evs_per_station") > threshold).alias("states_over_threshold"),
    )


def region_dc_coverage(by_state: DataFrame, geography: DataFrame) -> DataFrame:
    """Count the states in each region that report at least one DC fast port."""
    return (
        within_regions(by_state, geography)
        .groupBy("region")
        .agg(
            expr("count(*) AS state_count"),
            expr("sum(total_dc_fast_ports_partial) AS total_dc_fast_ports_partial"),
            expr("count_if(total_dc_fast_ports_partial > 0) AS states_with_dc_ports"),
        )
    )


def mean_gap_by_region(adoption: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the mean of state-level EVs per station, nationally and per region.

    States are weighted equally here, whereas the marts and KPIs use ratios of sums.
    """
    gaps = adoption.join(geography.select("state", "region"), "state", "left")
    return (
        with_rollup_scopes(gaps, "region", "nation")
        .groupBy("scope", "region")
        .agg(
            count("evs_per_station").alias("states_with_gap"),
            avg("evs_per_station").alias("mean_evs_per_station"),
        )
        .filter("scope = 'nation' OR region IS NOT NULL")
    )
