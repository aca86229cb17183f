"""State, city and region rankings. Every sort uses the key as a deterministic tiebreaker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, when

from chargeatlas.functions.labels import region_label
from chargeatlas.functions.ratios import percent, ratio_or_zero
from chargeatlas.operators.ranking import position, top_n, top_n_per_key


def _ranking_order(*key_cols: str) -> list[Column]:
    return [desc("total_stations"), *[asc_nulls_last(name) for name in key_cols]]


def gap_rank(partition_col: str) -> Column:
    """Rank states by EVs per station within ``partition_col``; a null ratio gets a null rank."""
    rank = position([desc_nulls_last("evs_per_station"), "state"], [partition_col])
    return when(col("evs_per_station").isNotNull(), rank)


def gap_ranking(adoption: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` states with the most EVs per charging station."""
    gaps = adoption.filter("evs_per_station IS NOT NULL").select(
        "state", "state_name", "ev_count", "total_stations", "evs_per_station"
    )
    return top_n(gaps, [desc("evs_per_station"), "state"], n)


def top_states(by_state: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` states by station count."""
    return top_n(by_state.select("state", "total_stations"), _ranking_order("state"), n)


def top_states_charger_mix(by_state: DataFrame, n: int = 10) -> DataFrame:
    """Return the DC fast and Level 2 breakdown for the top ``n`` states by station count.

    Stations are classified by connector type while ports use the reported counts, so the two
    breakdowns may differ.
    """
    charger_mix = by_state.selectExpr(
        "state",
        "total_stations",
        "stations_with_dc_fast AS dc_fast_stations",
        "total_stations - stations_with_dc_fast AS l2_only_stations",
        "total_level2_ports AS level2_ports",
        "total_dc_fast_ports_partial AS dc_fast_ports",
        "total_level2_ports + total_dc_fast_ports_partial AS total_ports",
    )
    return top_n(charger_mix, _ranking_order("state"), n)


def top_cities(by_city: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` cities nationwide by station count."""
    cities = by_city.select("state", "city", "total_stations")
    return top_n(cities, _ranking_order("state", "city"), n)


def top_cities_per_state(
    by_city: DataFrame, n: int = 15, state: str | None = None
) -> DataFrame:
    """Return each state's top ``n`` cities by station count, optionally filtered to ``state``."""
    cities = by_city if state is None else by_city.filter(col("state") == state)
    ranked = top_n_per_key(cities, ["state"], _ranking_order("city"), n)
    return ranked.select("state", "rank", "city", "total_stations")


def dc_fast_penetration(by_state: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` states with the highest share of stations offering DC fast charging."""
    shares = by_state.select(
        "state",
        "total_stations",
        "stations_with_dc_fast",
        ratio_or_zero("stations_with_dc_fast", "total_stations", per=100).alias(
            "dc_fast_pct"
        ),
    )
    return top_n(shares, [desc("dc_fast_pct"), *_ranking_order("state")], n)


def l2_ports_per_station(by_state: DataFrame, n: int = 20) -> DataFrame:
    """Return the states with the fewest Level 2 ports per station, where new ports help most."""
    ports = by_state.select(
        "state",
        "total_stations",
        "total_level2_ports",
        ratio_or_zero("total_level2_ports", "total_stations").alias("l2_per_station"),
    )
    return top_n(ports, ["l2_per_station", *_ranking_order("state")], n)


def open_rate_by_state(by_state: DataFrame) -> DataFrame:
    """Rank all states by share of open stations, lowest first."""
    rates = by_state.select(
        "state",
        "total_stations",
        "open_stations",
        percent("open_stations", "total_stations").alias("open_rate_pct"),
    )
    return rates.select(
        position(["open_rate_pct", *_ranking_order("state")]).alias("rank"), "*"
    )


def region_rankings(by_region: DataFrame) -> DataFrame:
    """Rank regions by station count and by EVs per station, and add their full names."""
    station_count_order = _ranking_order("region")
    return by_region.select(
        "region",
        region_label("region").alias("region_label"),
        "total_stations",
        "evs_per_station",
        position(station_count_order).alias("station_rank"),
        position([desc_nulls_last("evs_per_station"), *station_count_order]).alias(
            "gap_rank"
        ),
    )
