"""Geometry on a spherical Earth. A position is any struct with ``latitude`` and ``longitude``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
METRES_PER_NAUTICAL_MILE = 1852.0
SEA_CELLS_PER_DEGREE = 16


def position(latitude: Column, longitude: Column) -> Column:
    """Build a position struct from coordinates in degrees."""
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def current_position() -> Column:
    """Build a position struct from the current row's ``latitude`` and ``longitude`` columns."""
    return struct("latitude", "longitude")


def distance_m(start: Column, end: Column) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_lat_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def speed_knots(metres: Column, seconds: Column) -> Column:
    """Return the speed in knots for a distance and duration, or null if the duration is zero."""
    return try_divide(metres, seconds) * 3600 / METRES_PER_NAUTICAL_MILE


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180)."""
    return pmod(degrees + 180, lit(360.0)) - 180


def offset_m(start: Column, end: Column) -> tuple[Column, Column]:
    """Return metres north and east to a nearby position, on the tangent plane at ``start``."""
    north = (end.latitude - start.latitude) * METRES_PER_DEGREE
    east = wrap_longitude(end.longitude - start.longitude) * METRES_PER_DEGREE
    return north, east * cos(radians(start.latitude))


def compass_direction(north_m: Column, east_m: Column, n_directions: int) -> Column:
    """Return the nearest of ``n_directions`` compass points, numbered clockwise from 0 (north)."""
    sector = floor(atan2(east_m, north_m) / math.tau * n_directions + 0.5)
    return pmod(sector, lit(n_directions)).cast("int")


def apply_offset(start: Column, north_m: Column, east_m: Column) -> Column:
    """Shift a position by a small offset in metres; the inverse of :func:`offset_m`."""
    latitude = start.latitude + north_m / METRES_PER_DEGREE
    longitude = start.longitude + east_m / METRES_PER_DEGREE / cos(
        radians(start.latitude)
    )
    clamped_latitude = greatest(least(latitude, lit(90.0)), lit(-90.0))
    return position(clamped_latitude, wrap_longitude(longitude))


def earth_centred_m(point: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian (ECEF) coordinates in metres.

    These coordinates have no discontinuity at the poles or the antimeridian.
    """
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    axis_distance_m = EARTH_RADIUS_M * cos(latitude)
    return (
        axis_distance_m * cos(longitude),
        axis_distance_m * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    )


def to_grid_cell(point: Column, cells_per_degree: int = SEA_CELLS_PER_DEGREE) -> Column:
    """Return the grid cell containing a position, as a struct of ``cell_y`` and ``cell_x``."""
    return struct(
        floor(point.latitude * cells_per_degree).cast("int").alias("cell_y"),
        floor(point.longitude * cells_per_degree).cast("int").alias("cell_x"),
    )


def cell_centre(
    grid_cell: Column, cells_per_degree: int = SEA_CELLS_PER_DEGREE
) -> Column:
    """Return the position at the centre of a grid cell."""
    return position(
        (grid_cell.cell_y + 0.5) / cells_per_degree,
        (grid_cell.cell_x + 0.5) / cells_per_degree,
    )
