"""Station proximity analysis: nearest-neighbour search and site clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from chargeatlas.functions.ratios import percent
from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.operators.proximity import cluster_by_distance, find_nearest_within
from chargeatlas.spatial.grid import is_open_dc_fast
from chargeatlas.storage.scratch import materialize


def _materialize_points(stations: DataFrame, *columns: str) -> DataFrame:
    valid_df = stations.filter(has_valid_coordinates() & col("station_id").isNotNull())
    return materialize(
        valid_df.selectExpr("station_id AS id", "latitude", "longitude", *columns)
    )


def nearest_dc_fast(stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Find the nearest open DC fast station for each geolocated station without DC fast charging.

    Stations with no match within the radius are kept, with nulls in the match columns.
    """
    points = _materialize_points(stations, "state", "status", "has_dc_fast")
    slow_stations = points.filter("NOT has_dc_fast").drop("status", "has_dc_fast")
    return find_nearest_within(
        slow_stations, points.filter(is_open_dc_fast()), radius_km
    ).selectExpr(
        "id AS station_id", "state", "nearest_id AS nearest_station_id", "distance_km"
    )


def fast_charge_access(
    nearest_df: DataFrame, radii_km: Sequence[int] = (5, 25, 50)
) -> DataFrame:
    """Return each state's share of slow stations with DC fast charging within each radius.

    ``nearest_df`` must come from ``nearest_dc_fast`` with a radius of at least ``max(radii_km)``.
    """
    distance = col("distance_km")
    station_count = count("*")
    pct_columns = [
        percent(count_if(distance <= km), station_count).alias(f"within_{km}km_pct")
        for km in radii_km
    ]
    return nearest_df.groupBy("state").agg(
        station_count.alias("slow_stations"),
        count_if(distance.isNull()).alias("out_of_reach"),
        *pct_columns,
    )


def charging_sites(stations: DataFrame, max_distance_km: float = 0.05) -> DataFrame:
    """Assign each geolocated station to a physical site and attach the site's totals.

    The source often lists adjacent chargers separately. A site is a connected component of
    stations linked within ``max_distance_km``, identified by its lowest station ID.
    """
    points = _materialize_points(stations, "level2_ports", "has_dc_fast")
    clusters = cluster_by_distance(
        points.select("id", "latitude", "longitude"), max_distance_km
    )
    members = materialize(
        points.join(clusters, "id").selectExpr(
            "id AS station_id", "group_id AS site_id", "level2_ports", "has_dc_fast"
        )
    )
    site_totals = members.groupBy("site_id").agg(
        count("*").alias("site_stations"),
        F.sum("level2_ports").alias("site_level2_ports"),
        bool_or("has_dc_fast").alias("site_has_dc_fast"),
    )
    return skew_safe_join(
        members.select("station_id", "site_id"), site_totals, ["site_id"]
    )
