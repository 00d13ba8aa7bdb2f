"""Geospatial expressions on 3D Cartesian coordinates.

Working in three dimensions avoids special cases at the poles and the antimeridian. The chord
(straight-line) distance between two points increases with their great-circle distance, so
searches compare chord distances and only reported distances are converted.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_ROUNDING_TOLERANCE_KM = 1e-9


def has_position(lat: str = "coord_lat", lon: str = "coord_lon") -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def to_point(
    lat: Column | str = "coord_lat", lon: Column | str = "coord_lon"
) -> Column:
    """Return ``struct(x, y, z)`` in km from the Earth's centre. Equivalent coordinates give equal points."""
    lat, lon = as_column(lat), as_column(lon)
    lon_radians = F.radians(
        F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    )
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return F.struct(
        (axis_distance * F.cos(lon_radians) + 0.0).alias("x"),
        (axis_distance * F.sin(lon_radians) + 0.0).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_KM + 0.0).alias("z"),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(add, [component * component for component in components]))


def chord_distance(a: Column | str, b: Column | str) -> Column:
    """Return the straight-line distance between two points."""
    a, b = as_column(a), as_column(b)
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord distance, both in km."""
    angle = min(arc_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def great_circle_km(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance between two points in km."""
    half_angle = F.asin(
        F.least(chord_distance(a, b) / (2 * EARTH_RADIUS_KM), F.lit(1.0))
    )
    return 2 * EARTH_RADIUS_KM * half_angle


def bounding_box(point_col: str) -> Column:
    """Aggregate points into ``struct(low, high)``, the corners of their axis-aligned bounding box."""
    low = F.struct(*[F.min(f"{point_col}.{axis}").alias(axis) for axis in AXES])
    high = F.struct(*[F.max(f"{point_col}.{axis}").alias(axis) for axis in AXES])
    return F.struct(low.alias("low"), high.alias("high"))


def _box_axis_offsets(point_col: str, box_col: str) -> list[tuple[Column, Column]]:
    point = F.col(point_col)
    low = F.col(f"{box_col}.low")
    high = F.col(f"{box_col}.high")
    return [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]


def min_chord_to_box(point_col: str, box_col: str) -> Column:
    """Return a lower bound on the chord distance from the point to any point in the box."""
    return _euclidean_norm(
        [
            F.greatest(*offsets, F.lit(0.0))
            for offsets in _box_axis_offsets(point_col, box_col)
        ]
    )


def max_chord_to_box(point_col: str, box_col: str) -> Column:
    """Return an upper bound on the chord distance from the point to any point in the box."""
    return _euclidean_norm(
        [F.least(*offsets) for offsets in _box_axis_offsets(point_col, box_col)]
    )


def _grid_index(coordinate: Column, cell_size: Column | float) -> Column:
    return F.floor((coordinate + EARTH_RADIUS_KM) / cell_size)


def grid_cell(point_col: str, cell_size: Column | float) -> Column:
    """Return the cell containing the point, in a 3D grid of cells ``cell_size`` km wide."""
    return F.struct(
        *[
            _grid_index(F.col(f"{point_col}.{axis}"), cell_size).alias(axis)
            for axis in AXES
        ]
    )


def grid_cells_around(
    point_col: str, reach: Column | float, cell_size: Column | float
) -> Column:
    """Return all cells that may be within chord distance ``reach``; at most 27 if ``reach < cell_size``."""
    reach = reach + _ROUNDING_TOLERANCE_KM
    xs, ys, zs = (
        F.sequence(
            _grid_index(coordinate - reach, cell_size),
            _grid_index(coordinate + reach, cell_size),
        )
        for coordinate in (F.col(f"{point_col}.{axis}") for axis in AXES)
    )

    def cells_at_xy(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    def cells_at_x(x: Column) -> Column:
        return F.flatten(F.transform(ys, lambda y: cells_at_xy(x, y)))

    return F.flatten(F.transform(xs, cells_at_x))
