"""Coordinate functions using a spherical Earth model. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin

from chargeatlas.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are set, in range and not the (0, 0) placeholder; never null."""
    lat = as_column(latitude)
    lon = as_column(longitude)
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return (in_range & ((lat != 0) | (lon != 0))).eqNullSafe(True)


def cartesian_km(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in kilometres.

    Cartesian coordinates have no discontinuities at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }
