"""Daily isotherms (temperature contours) across the station network.

Daily means are interpolated onto a latitude/longitude lattice, only at nodes near a station. Each
lattice square is split into two triangles, each yielding at most one segment per contour level
(marching triangles). Connected segments share a line number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.analytics.lookups import inverse_square_weight
from aneroid.functions import geo
from aneroid.operators.components import with_component
from aneroid.operators.readings import daily_temperatures
from aneroid.session import materialize

# A square's corners as (row, column) offsets, and its two triangles, both counter-clockwise.
_CORNERS = {"sw": (0, 0), "se": (0, 1), "ne": (1, 1), "nw": (1, 0)}
_TRIANGLES = (("sw", "se", "ne"), ("sw", "ne", "nw"))


def _lattice_to_lat_lon(
    row: Column, col: Column, nodes_per_degree: int
) -> tuple[Column, Column]:
    return row / nodes_per_degree - 90, col / nodes_per_degree - 180


def interpolate_lattice_temperatures(
    observations: DataFrame,
    stations: DataFrame,
    nodes_per_degree: int,
    radius_km: float,
) -> DataFrame:
    """Return ``(obs_date, row, col, celsius)`` for lattice nodes with a station within ``radius_km``."""
    lat, lon = F.col("coord_lat"), F.col("coord_lon")
    n_rows = 180 * nodes_per_degree
    n_cols = 360 * nodes_per_degree
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.when(F.abs(lat) + lat_delta >= 90, 180.0).otherwise(
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(lat))))
    )
    first_row = F.greatest(F.floor((lat + 90 - lat_delta) * nodes_per_degree), F.lit(0))
    last_row = F.least(F.ceil((lat + 90 + lat_delta) * nodes_per_degree), F.lit(n_rows))
    first_col = F.floor((lon + 180 - lon_delta) * nodes_per_degree)
    last_col = F.least(
        F.ceil((lon + 180 + lon_delta) * nodes_per_degree), first_col + n_cols - 1
    )
    node = geo.to_point(
        *_lattice_to_lat_lon(F.col("row"), F.col("col"), nodes_per_degree)
    )
    weights = (
        stations.where(geo.has_position())
        .withColumn("row", F.explode(F.sequence(first_row, last_row)))
        .withColumn("col", F.explode(F.sequence(first_col, last_col)))
        .withColumn("col", F.pmod("col", F.lit(n_cols)))
        .withColumns({"node": node, "point": geo.to_point()})
        .withColumn("km", geo.great_circle_km("point", "node"))
        .where(F.col("km") <= radius_km)
        .select("id", "row", "col", inverse_square_weight(F.col("km")).alias("weight"))
    )
    weighted_mean = F.sum(F.col("weight") * F.col("celsius")) / F.sum("weight")
    return (
        daily_temperatures(observations)
        .join(weights, "id")
        .groupBy("obs_date", "row", "col")
        .agg(F.round(weighted_mean, 6).alias("celsius"))
    )


def _build_lattice_squares(nodes: DataFrame, n_cols: int) -> DataFrame:
    """Pivot nodes to one row per day and lattice square, with a nullable temperature per corner."""
    corner_assignments = [
        F.struct(
            F.lit(name).alias("corner"),
            (F.col("row") - row_offset).alias("row"),
            F.pmod(F.col("col") - col_offset, F.lit(n_cols)).alias("col"),
        )
        for name, (row_offset, col_offset) in _CORNERS.items()
    ]
    corner_aggs = [
        F.max(F.when(F.col("corner") == name, F.col("celsius"))).alias(name)
        for name in _CORNERS
    ]
    return (
        nodes.select("obs_date", "celsius", F.inline(F.array(*corner_assignments)))
        .groupBy("obs_date", "row", "col")
        .agg(*corner_aggs)
    )


def _edge_crossing(
    triangle: Column, level: Column, entering: bool, n_cols: int
) -> Column:
    """Return where the triangle's counter-clockwise boundary enters or leaves the warm side of ``level``."""
    crossings = []
    for side in range(3):
        start = triangle[side]
        end = triangle[(side + 1) % 3]
        cold, warm = (start, end) if entering else (end, start)
        fraction = F.try_divide(level - cold.celsius, warm.celsius - cold.celsius)
        # Doubling an edge's midpoint gives a unique integer pair, which is encoded as the edge id.
        edge_id = (cold.row + warm.row) * (2 * n_cols) + F.pmod(
            cold.col + warm.col, F.lit(2 * n_cols)
        )
        coords = [
            (cold[axis] + fraction * (warm[axis] - cold[axis])).alias(axis)
            for axis in ("row", "col")
        ]
        crosses_level = (cold.celsius < level) & (level <= warm.celsius)
        crossings.append(
            F.when(crosses_level, F.struct(*coords, edge_id.alias("edge")))
        )
    return F.coalesce(*crossings)


def _build_contour_segments(
    squares: DataFrame, interval: float, n_cols: int
) -> DataFrame:
    def build_vertex(name: str) -> Column:
        row_offset, col_offset = _CORNERS[name]
        return F.struct(
            (F.col("row") + row_offset).alias("row"),
            (F.col("col") + col_offset).alias("col"),
            F.col(name).alias("celsius"),
        )

    triangle = F.col("triangle")
    level = F.col("level")
    triangles = F.array(*[F.array(*map(build_vertex, names)) for names in _TRIANGLES])
    first_step, last_step = (
        F.floor(agg_fn(triangle.celsius) / interval)
        for agg_fn in (F.array_min, F.array_max)
    )
    return (
        squares.select("obs_date", F.explode(triangles).alias("triangle"))
        .where(F.size(F.array_compact(triangle.celsius)) == 3)
        .withColumn("step", F.explode(F.sequence(first_step, last_step + 1)))
        .withColumn("level", F.col("step") * float(interval))
        .where(
            (F.array_min(triangle.celsius) < level)
            & (level <= F.array_max(triangle.celsius))
        )
        .select(
            "obs_date",
            "level",
            _edge_crossing(triangle, level, entering=False, n_cols=n_cols).alias(
                "start"
            ),
            _edge_crossing(triangle, level, entering=True, n_cols=n_cols).alias("end"),
        )
    )


def compute_isotherms(
    observations: DataFrame,
    stations: DataFrame,
    interval: float = 1.0,
    nodes_per_degree: int = 8,
    radius_km: float = 50,
) -> DataFrame:
    """Return each day's isotherm segments, with contour levels every ``interval`` degrees.

    A line is keyed by ``obs_date``, ``level_celsius`` and ``line_no``. Each segment starts where
    the previous one ends and has the warmer side on its left; none crosses the antimeridian.
    ``is_closed`` is true for a ring and false for a line that ends at the edge of station coverage.
    """
    n_cols = 360 * nodes_per_degree
    nodes = interpolate_lattice_temperatures(
        observations, stations, nodes_per_degree, radius_km
    )
    segments = materialize(
        _build_contour_segments(_build_lattice_squares(nodes, n_cols), interval, n_cols)
    )
    segments = segments.withColumn("segment", F.monotonically_increasing_id())

    contour_key = ["obs_date", "level"]
    ends = segments.select(
        *contour_key, F.col("end.edge").alias("edge"), F.col("segment").alias("src")
    )
    starts = segments.select(
        *contour_key, F.col("start.edge").alias("edge"), F.col("segment").alias("dst")
    )
    labelled = with_component(
        segments, "segment", ends.join(starts, [*contour_key, "edge"])
    )

    # The segment count per day and level is bounded by the lattice size, regardless of station count.
    line_window = Window.partitionBy(*contour_key, "component")
    start_lat, start_lon = _lattice_to_lat_lon(
        F.col("start.row"), F.col("start.col"), nodes_per_degree
    )
    end_lat, end_lon = _lattice_to_lat_lon(
        F.col("end.row"), F.col("end.col"), nodes_per_degree
    )
    return (
        labelled.repartition(*contour_key)
        .withColumn("first_edge", F.min("start.edge").over(line_window))
        .withColumn(
            "is_closed",
            F.sum(F.col("end.edge") - F.col("start.edge")).over(line_window) == 0,
        )
        .select(
            "obs_date",
            F.col("level").alias("level_celsius"),
            F.dense_rank()
            .over(Window.partitionBy(*contour_key).orderBy("first_edge"))
            .alias("line_no"),
            "is_closed",
            start_lon.alias("start_lon"),
            start_lat.alias("start_lat"),
            end_lon.alias("end_lon"),
            end_lat.alias("end_lat"),
        )
    )
