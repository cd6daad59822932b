"""Conversions for the 16-point compass and angles between bearings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, get, pmod, try_element_at

from stationflow.functions.documents import collection_literal
from stationflow.functions.text import fold

# Clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
DEGREES_PER_POINT = 360 / len(COMPASS_POINTS)


def nearest_point(degrees: Column) -> Column:
    """Return the name of the compass point closest to a bearing."""
    index = pmod(floor(degrees / DEGREES_PER_POINT + 0.5), len(COMPASS_POINTS))
    return get(collection_literal(COMPASS_POINTS, "array<string>"), index.cast("int"))


def point_bearing(name: Column) -> Column:
    """Return the bearing of a compass point, ignoring case and accents, or null if unknown."""

    def lookup_bearing(key: Column, point_names: list[str]) -> Column:
        bearings = {
            point: index * DEGREES_PER_POINT for index, point in enumerate(point_names)
        }
        return try_element_at(collection_literal(bearings, "map<string, double>"), key)

    # Try an exact match first: nearly all names use the standard spelling and need no normalization.
    normalized_points = [point.lower() for point in COMPASS_POINTS]
    return coalesce(
        lookup_bearing(name, COMPASS_POINTS),
        lookup_bearing(fold(name), normalized_points),
    )


def angle_between(bearing_a: Column, bearing_b: Column) -> Column:
    """Return the smallest angle between two bearings, from 0 to 180 degrees."""
    return F.abs(pmod(bearing_a - bearing_b + 180, 360) - 180)
