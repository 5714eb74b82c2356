"""Distance and spatial grid functions. Points are ``struct<lat, lon>`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def metres_to_degrees(metres: float) -> float:
    """Convert a distance along a meridian to degrees of latitude."""
    return math.degrees(metres / EARTH_RADIUS_M)


def distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the haversine distance between two points, in metres."""
    a, b = as_column(a), as_column(b)

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(b[axis] - a[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"]))
    half_chord = F.sqrt(haversine("lat") + cos_lat_product * haversine("lon"))
    return 2 * EARTH_RADIUS_M * F.asin(half_chord)


def to_cartesian(point: ColumnOrName) -> list[Column]:
    """Convert a point to ``x``, ``y`` and ``z`` in metres. Euclidean distance preserves great-circle ordering."""
    lat, lon = (F.radians(as_column(point)[axis]) for axis in ("lat", "lon"))
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return [(EARTH_RADIUS_M * value).alias(name) for name, value in unit_vector.items()]


def arc_to_chord_m(arc: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc / (2 * EARTH_RADIUS_M))


def chord_to_arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_M * F.asin(chord / (2 * EARTH_RADIUS_M))


def cell_index(coordinate: Column, cell_size_m: float) -> Column:
    """Return a coordinate's row or column index in a grid with cells of at most ``cell_size_m`` per side."""
    return F.floor(coordinate / metres_to_degrees(cell_size_m))


def cell_span(
    point: ColumnOrName, axis: str, radius_m: float, cell_size_m: float
) -> Column:
    """Return the grid row (``lat``) or column (``lon``) indices that a circle around the point may intersect."""
    point = as_column(point)
    radius_deg = F.lit(metres_to_degrees(radius_m) * (1 + 1e-9))
    if axis == "lon":
        radius_deg = radius_deg / F.cos(F.radians(F.abs(point["lat"]) + radius_deg))
    return F.sequence(
        cell_index(point[axis] - radius_deg, cell_size_m),
        cell_index(point[axis] + radius_deg, cell_size_m),
    )
