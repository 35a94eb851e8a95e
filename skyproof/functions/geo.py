"""Geospatial expressions on ``lat`` and ``lon`` in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0


def has_valid_position() -> Column:
    """Check whether a receiver's latitude and longitude are in range."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def grid_cell(cell_size_deg: int) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the position's grid cell."""
    return [
        (floor(col(name) / cell_size_deg) * cell_size_deg)
        .cast("int")
        .alias(f"cell_{name}")
        for name in ("lat", "lon")
    ]


def to_ecef() -> Column:
    """Convert the position to an Earth-centred, Earth-fixed (ECEF) ``x, y, z`` struct in metres."""
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def great_circle_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two ``to_ecef`` points."""
    chord = sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in "xyz"))
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
