"""Per-state datasets for the map, the bubble chart and the drill-down card."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from chargeatlas.functions.labels import iso_subdivision
from chargeatlas.functions.text import first_non_empty


def density_map(density: DataFrame) -> DataFrame:
    """Return the states with a known station density and their ISO codes, for the choropleth."""
    return density.filter("stations_per_100k IS NOT NULL").select(
        "state",
        iso_subdivision("state").alias("iso_code"),
        "state_name",
        "stations_per_100k",
        "total_stations",
    )


def adoption_scatter(
    adoption: DataFrame, stations_per_point: int = 200, min_marker_size: float = 8.0
) -> DataFrame:
    """Return EV adoption versus station density, with markers sized by station count."""
    marker_size = greatest(
        col("total_stations") / stations_per_point, lit(min_marker_size)
    )
    return adoption.filter("evs_per_station IS NOT NULL").select(
        "state",
        "state_name",
        "ev_adoption_rate",
        "stations_per_100k",
        "evs_per_station",
        "total_stations",
        marker_size.alias("marker_size"),
    )


def charger_breakdown(by_state: DataFrame) -> DataFrame:
    """Return two rows per state: the count and share of DC fast stations and of all others."""
    type_counts = [
        (col("total_stations") - col("stations_with_dc_fast")).alias("L2 Only"),
        col("stations_with_dc_fast").alias("DC Fast"),
    ]
    long_df = by_state.unpivot(
        ["state", "total_stations"], type_counts, "charger_type", "stations"
    )
    return long_df.selectExpr(
        "state",
        "charger_type",
        "stations",
        "try_divide(stations, total_stations) AS share",
    )


def state_detail(adoption: DataFrame) -> DataFrame:
    """Return each state's drill-down card, labelled with its code if it has no name or no rate.

    The gap mart already includes the state and density marts' metrics, so no join is needed.
    """
    has_rate = coalesce("stations_per_100k", "evs_per_station").isNotNull()
    return adoption.select(
        "state",
        first_non_empty(when(has_rate, col("state_name")), "state").alias(
            "display_name"
        ),
        "total_stations",
        "stations_with_dc_fast",
        "stations_per_100k",
        "evs_per_station",
        "infrastructure_gap_score",
    )
