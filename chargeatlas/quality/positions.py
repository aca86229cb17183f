"""Detect implausible station coordinates by comparison with other stations in the same area.

A *reference area* describes where an area's stations lie: a centre and a maximum distance in
degrees along either axis. Each station is checked against its city's reference area if there is
one, falling back to the state's and then the national one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.functions.text import normalize_key
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.spatial.grid import CELL, with_cell
from chargeatlas.storage.scratch import materialize

_CITY = ("state", "city")
_REFERENCE_AREAS = ("city_home", "state_home", "nation_home")
_CITY_CELLS_PER_DEGREE = 4
_CITY_DEGREES = 1
# With fewer stations an outlier cannot be identified, so the next larger area is used instead.
_MIN_STATIONS = 3


def _home(level: str, lat: Column, lon: Column, radius: Column) -> Column:
    fields = {
        "area": lit(level),
        "north": lat,
        "east": lon,
        "reach": radius.cast("double"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        f"{level}_home"
    )


def _distance_degrees(
    lat: Column, lon: Column, centre_lat: Column, centre_lon: Column
) -> Column:
    lon_delta = F.abs(lon - centre_lon)
    return greatest(F.abs(lat - centre_lat), least(lon_delta, 360 - lon_delta))


def _city_reference_areas(stations: DataFrame) -> DataFrame:
    """Return each named city's reference area, centred on its densest grid cell.

    Unlike a mean, the densest cell is robust to the outliers being detected.
    """
    cells = with_cell(stations.filter("city != ''"), _CITY_CELLS_PER_DEGREE).groupBy(
        *_CITY, *CELL
    )
    candidate_cells = cells.count().filter(col("count") >= _MIN_STATIONS)
    centre = [(col(axis) + 0.5) / _CITY_CELLS_PER_DEGREE for axis in CELL]
    return first_per_key(candidate_cells, _CITY, [desc("count"), *CELL]).select(
        *_CITY, _home("city", *centre, lit(_CITY_DEGREES))
    )


def _state_and_national_areas(stations: DataFrame) -> DataFrame:
    """Return the densest one-degree cell per ``state_key``, with a null key for the nation.

    ``spread`` is the median distance of the stations from that cell.
    """
    cells = (
        with_cell(stations, 1)
        .withColumn(
            "state_key", expr("explode(array_distinct(array(state_key, NULL)))")
        )
        .groupBy("state_key", *CELL)
        .count()
    )
    area_window = Window.partitionBy("state_key")
    centre = first(struct(*CELL)).over(area_window.orderBy(desc("count"), *CELL))
    distance = _distance_degrees(
        *map(col, CELL), *[col("centre")[axis] for axis in CELL]
    )
    return (
        cells.withColumns(
            {"centre": centre, "stations": F.sum("count").over(area_window)}
        )
        .withColumn("apart", distance)
        .withColumn("within", F.sum("count").over(area_window.orderBy("apart")))
        .filter(
            f"2 * within >= stations AND (stations >= {_MIN_STATIONS} OR state_key IS NULL)"
        )
        .groupBy("state_key", "centre")
        .agg(F.min("apart").alias("spread"))
    )


def _with_state_and_national_areas(stations: DataFrame) -> DataFrame:
    keyed = stations.withColumn("state_key", nullif(normalize_key("state"), lit("")))
    areas = materialize(_state_and_national_areas(keyed))
    # The radius is large enough to cover remote parts of a state dominated by one city, yet
    # well below the offset caused by swapped or sign-flipped coordinates.
    extent = [*[col("centre")[axis] + 0.5 for axis in CELL], 3 * col("spread") + 8]
    states = areas.select("state_key", _home("state", *extent))
    nation = areas.filter("state_key IS NULL").select(_home("nation", *extent)).scalar()
    with_areas = keyed.join(states, "state_key", "left").withColumn(
        "nation_home", nation
    )
    return with_areas.drop("state_key")


def _is_within_area(area: Column, lat: Column, lon: Column) -> Column:
    distance = _distance_degrees(lat, lon, area["north"], area["east"])
    return (
        has_valid_coordinates(lat, lon) & area.isNotNull() & (distance <= area["reach"])
    )


def with_position_faults(stations: DataFrame) -> DataFrame:
    """Add each staged station's coordinate ``fault``, if any, and its likely coordinates.

    ``swapped`` and ``wrong_sign`` (longitude) faults get corrected coordinates. Positions that
    are ``missing``, ``out_of_range`` or outside their reference area get the city centre, if known.
    ``stations`` is scanned several times.
    """
    coords = latitude, longitude = col("latitude"), col("longitude")
    repairs = {"swapped": (longitude, latitude), "wrong_sign": (latitude, -longitude)}

    def is_fixed_by(repair: tuple[Column, Column], areas: tuple[str, ...]) -> Column:
        return reduce(
            or_,
            [
                _is_within_area(a, *repair) & ~_is_within_area(a, *coords)
                for a in map(col, areas)
            ],
        )

    def build_fault(fault: Column | str, likely: tuple[Column, Column]) -> Column:
        names = ("fault", "likely_latitude", "likely_longitude")
        return struct(
            *[value.alias(name) for value, name in zip((lit(fault), *likely), names)]
        )

    area = coalesce(*_REFERENCE_AREAS)
    city_centre = (col("city_home.north"), col("city_home.east"))
    is_missing = (
        latitude.isNull() | longitude.isNull() | ((latitude == 0) & (longitude == 0))
    )
    fault_expr = when(is_missing, build_fault("missing", city_centre)).when(
        _is_within_area(area, *coords), None
    )
    for fault, repair in repairs.items():
        fault_expr = fault_expr.when(
            is_fixed_by(repair, _REFERENCE_AREAS), build_fault(fault, repair)
        )
    fault_expr = fault_expr.when(
        has_valid_coordinates(),
        build_fault(concat(lit("far_from_"), area["area"]), city_centre),
    )

    with_areas = _with_state_and_national_areas(stations)
    is_repairable = reduce(
        or_, [is_fixed_by(repair, _REFERENCE_AREAS[1:]) for repair in repairs.values()]
    )
    return (
        skew_safe_join(
            with_areas, _city_reference_areas(with_areas.filter(~is_repairable)), _CITY
        )
        .withColumn(
            "found", fault_expr.otherwise(build_fault("out_of_range", city_centre))
        )
        .select(*stations.columns, "found.*")
    )


def find_misplaced_stations(stations: DataFrame) -> DataFrame:
    """Return the staged stations flagged by ``with_position_faults``."""
    locations = stations.select("station_id", *_CITY, "latitude", "longitude")
    return with_position_faults(locations).filter("fault IS NOT NULL")
