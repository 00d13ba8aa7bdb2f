"""Grid-based spatial joins and neighbour searches that avoid a cross join.

Input DataFrames have a ``point`` column from ``functions.geo.to_point``. Stations that share a
point form one *site*, so the search runs once per site rather than once per station.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aneroid.functions import geo
from aneroid.operators.joins import SALT_BUCKETS, skew_safe_join
from aneroid.session import materialize, ship_package

TARGETS_PER_LANE = 4096

_PERIODS_PER_BLOCK = 72
_VALUES_PER_CHUNK = 2_000_000
_PATCH_SALT_BUCKETS = 256
# Grid cell widths for the nearest-neighbour search: from under a millimetre to the whole Earth.
_SEARCH_WIDTHS_KM = [4.0**level for level in range(-10, 8)]
_COARSE_KM = 64
_COARSE_SALT_BUCKETS = 32


def geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return ``(id, point)`` for stations with a valid position."""
    return stations.where(geo.has_position()).select(
        "id", geo.to_point().alias("point")
    )


def group_into_sites(station_points: DataFrame) -> DataFrame:
    """Return one row per point, with its minimum station ``id`` and station count as ``weight``."""
    return station_points.groupBy("point").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )


class PatchIndex:
    """Spatial index over members ``(id, point[, weight])`` for searches within ``radius_km``.

    A *patch* is a grid cell small enough that all its members are within the radius of each other.
    A search prunes nearby patches by bounding box and joins to their members only where needed.
    Members are salted so that a dense patch is spread across many tasks.
    """

    def __init__(self, members: DataFrame, radius_km: float) -> None:
        self._reach = geo.arc_to_chord(radius_km)
        self._width = self._reach / 2
        self._per_axis = math.floor(2 * geo.EARTH_RADIUS_KM / self._width) + 1
        weight = F.col("weight") if "weight" in members.columns else F.lit(1)
        self._members = members.select(
            self.patch_of("point").alias("patch"),
            F.col("id").alias("neighbour_id"),
            F.col("point").alias("neighbour_point"),
            weight.alias("neighbour_weight"),
            F.pmod(F.hash("id"), F.lit(_PATCH_SALT_BUCKETS)).alias("_lane"),
        )
        self._patches = self._members.groupBy("patch").agg(
            geo.bounding_box("neighbour_point").alias("_box"),
            F.sum("neighbour_weight").alias("_patch_weight"),
            F.collect_set("_lane").alias("_lanes"),
        )

    @property
    def n_patches(self) -> int:
        """Exclusive upper bound on patch IDs."""
        return self._per_axis**3

    def patch_of(self, point: str) -> Column:
        """Return the ID of the patch containing ``point``. IDs are row-major for spatial locality."""
        cell = geo.grid_cell(point, self._width)
        return (cell.x * self._per_axis + cell.y) * self._per_axis + cell.z

    def pairs(self, locations: DataFrame) -> DataFrame:
        """Join each location to the ``neighbour_id`` and ``neighbour_point`` of members in range."""
        neighbours = self._open(self._patches_near(locations))
        return neighbours.select(*locations.columns, "neighbour_id", "neighbour_point")

    def coverage(self, locations: DataFrame) -> DataFrame:
        """Join each location to its neighbours as ``patch``, ``neighbour_id``, ``neighbour_weight``.

        A patch entirely within the radius yields one row with a null ``neighbour_id`` and its total
        weight, which avoids generating every pair in a dense cluster.
        """
        candidate_patches = self._patches_near(locations)
        is_fully_covered = geo.max_chord_to_box("point", "_box") <= self._reach
        fully_covered = candidate_patches.where(is_fully_covered).select(
            *locations.columns,
            "patch",
            F.col("_patch_weight").alias("neighbour_weight"),
        )
        partly_covered = self._open(candidate_patches.where(~is_fully_covered)).select(
            *locations.columns, "patch", "neighbour_id", "neighbour_weight"
        )
        return partly_covered.unionByName(fully_covered, allowMissingColumns=True)

    def _patches_near(self, locations: DataFrame) -> DataFrame:
        width = 4 * self._width
        cells = geo.grid_cells_around("point", self._reach, width)
        return (
            locations.withColumn("_cell", F.explode(cells))
            .join(
                self._patches.withColumn("_cell", geo.grid_cell("_box.low", width)),
                "_cell",
            )
            .where(geo.min_chord_to_box("point", "_box") <= self._reach)
        )

    def _open(self, candidate_patches: DataFrame) -> DataFrame:
        return (
            candidate_patches.withColumn("_lane", F.explode("_lanes"))
            .join(self._members, ["patch", "_lane"])
            .where(geo.chord_distance("point", "neighbour_point") <= self._reach)
        )


def _explode_grid_levels(locations: DataFrame, point: str) -> DataFrame:
    widths = F.explode(F.lit(_SEARCH_WIDTHS_KM))
    return locations.withColumn("_width", widths).withColumn(
        "_cell", geo.grid_cell(point, F.col("_width"))
    )


def _search_radii(sites: DataFrame, n_required: int) -> DataFrame:
    """Return a chord radius per site covering at least ``n_required`` stations, or all if fewer exist."""
    site_cells = _explode_grid_levels(sites, "point")
    eligible_cells = (
        site_cells.groupBy("_width", "_cell")
        .agg(geo.bounding_box("point").alias("_box"), F.sum("weight").alias("_weight"))
        .where(
            (F.col("_weight") >= n_required)
            | (F.col("_width") == _SEARCH_WIDTHS_KM[-1])
        )
    )
    # A coarse cell holds a large share of all sites, so replicate its box across salt buckets to avoid skew.
    n_buckets = F.when(F.col("_width") >= _COARSE_KM, _COARSE_SALT_BUCKETS).otherwise(1)
    salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    # Cap the radius: a bounding box corner can lie outside the Earth, farther away than any station.
    radius = F.least(
        geo.max_chord_to_box("point", "_box"), F.lit(_SEARCH_WIDTHS_KM[-1])
    )
    return (
        site_cells.withColumn("_lane", F.pmod(F.hash("id"), n_buckets))
        .join(eligible_cells.withColumn("_lane", salts), ["_width", "_cell", "_lane"])
        .groupBy("point")
        .agg(F.min(radius).alias("_radius"))
    )


def nearest_neighbours(station_points: DataFrame, k: int) -> DataFrame:
    """Return each station's ``k`` nearest neighbours at any distance, breaking ties by lowest ID.

    Counts in a multi-resolution grid give each site a radius guaranteed to contain enough stations.
    Each site searches only the grid level matching that radius: fine in dense areas, coarse in sparse ones.
    """
    n_required = k + 1
    id_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates = (
        station_points.withColumn("_rank", id_rank)
        .where(F.col("_rank") <= n_required)
        .select(
            F.col("id").alias("neighbour_id"), F.col("point").alias("neighbour_point")
        )
    )
    radius = F.col("_radius")
    cell_width = F.array_min(
        F.filter(F.lit(_SEARCH_WIDTHS_KM), lambda width: width >= radius)
    )
    by_distance = Window.partitionBy("point").orderBy("distance_km", "neighbour_id")
    nearest = (
        _search_radii(group_into_sites(station_points), n_required)
        .withColumn("_width", cell_width)
        .withColumn(
            "_cell", F.explode(geo.grid_cells_around("point", radius, F.col("_width")))
        )
        .join(_explode_grid_levels(candidates, "neighbour_point"), ["_width", "_cell"])
        .where(geo.chord_distance("point", "neighbour_point") <= radius)
        .withColumn("distance_km", geo.great_circle_km("point", "neighbour_point"))
        .withColumn("_rank", F.row_number().over(by_distance))
        .where(F.col("_rank") <= n_required)
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "neighbour_id"))).alias(
                "_nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("_nearest", lambda candidate: candidate.neighbour_id != F.col("id")),
        1,
        k,
    )
    return (
        station_points.join(nearest, "point")
        .select("id", F.posexplode(neighbours).alias("_index", "_other"))
        .select(
            "id",
            (F.col("_index") + 1).alias("place"),
            "_other.neighbour_id",
            "_other.distance_km",
        )
    )


def cogroup_within_radius(
    targets: DataFrame,
    sources: DataFrame,
    radius_km: float,
    salt_key: Column,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    station_points: DataFrame | None = None,
) -> DataFrame:
    """Cogroup each target once with all sources within ``radius_km`` and apply ``combine(targets, sources)``.

    Both inputs have a ``point`` and a time ``block``, and only rows in the same block are grouped.
    Each target is assigned to its grid cell and each source is replicated to the few cells in range,
    so target-source pairs are never shuffled. Targets in a dense cell are salted by ``salt_key``.

    Large source rows can instead provide an ``id`` whose ``point`` is looked up in ``station_points``.
    Cells are then resolved on that narrow table, so sources are replicated only to cells with targets.
    """
    ship_package(targets.sparkSession)
    reach = geo.arc_to_chord(radius_km)
    join_keys = ["cell", "block"]
    target_cells = targets.withColumn(
        "cell", F.xxhash64(geo.grid_cell("point", 2 * reach))
    )
    n_buckets = F.ceil(F.count_distinct(salt_key) / TARGETS_PER_LANE).alias("n_lanes")
    bucket_counts = materialize(target_cells.groupBy(*join_keys).agg(n_buckets))
    salt_hash = F.xxhash64(salt_key)
    salted_targets = skew_safe_join(
        target_cells, bucket_counts, join_keys, F.pmod(salt_hash, F.lit(SALT_BUCKETS))
    )
    salted_targets = salted_targets.withColumn(
        "lane", F.pmod(salt_hash, F.col("n_lanes"))
    )

    def explode_nearby_cells(points: DataFrame) -> DataFrame:
        exploded = points.withColumn(
            "cell", F.explode(geo.grid_cells_around("point", reach, 2 * reach))
        )
        return exploded.withColumn("cell", F.xxhash64("cell"))

    if station_points is None:
        replicated = explode_nearby_cells(sources).join(bucket_counts, join_keys)
    else:
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast 8x what it expects.
        station_cells = (
            explode_nearby_cells(station_points)
            .hint("merge")
            .join(bucket_counts, "cell")
        )
        replicated = sources.join(station_cells, ["id", "block"])
    replicated = replicated.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lanes") - 1))
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        side.toDF(*side.columns).groupBy(*join_keys, "lane")
        for side in (salted_targets, replicated)
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def combine_if_nonempty(target_group: pa.Table, source_group: pa.Table) -> pa.Table:
        return (
            combine(target_group, source_group)
            if len(target_group) and len(source_group)
            else empty_result
        )

    return left.cogroup(right).applyInArrow(combine_if_nonempty, schema)


def points_to_numpy(table: pa.Table) -> np.ndarray:
    """Convert the ``point`` column to an ``(n, 3)`` array of x, y and z coordinates."""
    return np.column_stack([axis.to_numpy() for axis in table["point"].flatten()])


def chord_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between the points in ``a`` and ``b``."""
    return np.sqrt(sum((a[:, None, axis] - b[:, axis]) ** 2 for axis in range(3)))


def chunk_slices(n_rows: int, row_size: int) -> Iterator[slice]:
    """Yield row slices, each small enough to process as one in-memory array."""
    step = max(1, _VALUES_PER_CHUNK // max(row_size, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _unpack_values(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the ``values`` list column into arrays of parent row index, period and temperature."""
    values = packed["values"].combine_chunks()
    period, celsius = (field.to_numpy() for field in values.flatten().flatten())
    return pc.list_parent_indices(values).to_numpy(), period, celsius


def _leave_one_out_medians(
    targets: pa.Table, sources: pa.Table, reach: float
) -> pa.Table:
    """Compute each target's neighbour median per period, excluding its own value.

    Each period's values are sorted once. A cumulative count of those within ``reach`` locates each
    site's middle values, from which the median for every station at that site is derived.
    """
    target_idx, target_period, target_value = _unpack_values(targets)
    source_idx, source_period, source_value = _unpack_values(sources)
    periods, source_period_idx = np.unique(source_period, return_inverse=True)
    value_matrix = np.full((len(periods), len(sources)), np.nan)
    value_matrix[source_period_idx, source_idx] = source_value
    order = np.argsort(value_matrix, axis=1)
    sorted_values = np.take_along_axis(value_matrix, order, axis=1)

    sites, target_to_site = np.unique(
        points_to_numpy(targets), axis=0, return_inverse=True
    )
    source_points = points_to_numpy(sources)
    neighbour_counts = np.empty((len(sites), len(periods)), np.int64)
    middle_values = np.empty((3, *neighbour_counts.shape))
    for chunk in chunk_slices(len(sites), value_matrix.size):
        in_range = (chord_distances(sites[chunk], source_points) <= reach)[
            :, order
        ] & ~np.isnan(sorted_values)
        cumulative_counts = np.cumsum(in_range, axis=2, dtype=np.int32)
        neighbour_counts[chunk] = cumulative_counts[..., -1] - 1
        for offset, middle in enumerate(middle_values):
            rank = (neighbour_counts[chunk] - 1) // 2 + offset
            sorted_idx = (cumulative_counts > rank[..., None].astype(np.int32)).argmax(
                axis=2
            )
            middle[chunk] = sorted_values[np.arange(len(periods)), sorted_idx]

    site_idx = target_to_site.ravel()[target_idx]
    period_idx = np.searchsorted(periods, target_period)
    n, (low, mid, high) = (
        neighbour_counts[site_idx, period_idx],
        middle_values[:, site_idx, period_idx],
    )
    lower = np.where(low < target_value, low, mid)
    upper = np.where(mid < target_value, mid, high)
    median = (lower + np.where(n % 2 == 1, lower, upper)) / 2
    columns = [
        targets["id"].take(target_idx),
        target_period,
        target_value,
        pa.array(median, mask=n == 0),
        n,
    ]
    return pa.table(
        columns, names=["id", "period", "celsius", "neighbour_median", "n_neighbours"]
    )


def neighbour_medians(
    values: DataFrame, station_points: DataFrame, radius_km: float, period_col: str
) -> DataFrame:
    """Add the ``neighbour_median`` of other stations within ``radius_km`` to ``(id, period, celsius)`` rows.

    ``period_col`` names an integer column. Also adds ``n_neighbours``; the median is null when that is zero.
    """
    period = F.col(period_col).cast("long")
    reach = geo.arc_to_chord(radius_km)
    packed = values.groupBy(
        "id", F.floor(period / _PERIODS_PER_BLOCK).alias("block")
    ).agg(F.collect_list(F.struct(period.alias("period"), "celsius")).alias("values"))
    packed = materialize(packed.join(station_points, "id"))
    schema = "id BIGINT, period BIGINT, celsius DOUBLE, neighbour_median DOUBLE, n_neighbours BIGINT"
    combine = partial(_leave_one_out_medians, reach=reach)
    medians = cogroup_within_radius(
        packed, packed, radius_km, F.col("point"), combine, schema
    )
    return medians.withColumnRenamed("period", period_col)
