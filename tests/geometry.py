"""Reference great-circle distance, computed with a different formula from the library's."""

import math


def _to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def distance_m(start, end) -> float:
    """Compute the distance in metres between two (latitude, longitude) points via chord length."""
    chord = math.dist(_to_unit_vector(*start), _to_unit_vector(*end))
    return 2 * 6_371_000 * math.asin(min(1, chord / 2))
