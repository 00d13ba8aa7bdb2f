"""Spatial analytics over neighbouring stations: outliers, correlation, imputation and clustering."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.geo import arc_to_chord, great_circle_km
from aneroid.functions.measures import is_precipitation
from aneroid.functions.times import HOUR, period_number
from aneroid.operators.components import with_component
from aneroid.operators.readings import hourly_temperatures, valid_readings
from aneroid.operators.spatial import (
    PatchIndex,
    chord_distances,
    chunk_slices,
    cogroup_within_radius,
    nearest_neighbours,
    neighbour_medians,
    geolocated_stations,
    points_to_numpy,
    group_into_sites,
)
from aneroid.session import materialize

NEIGHBOUR_KM = 50
MIN_NEIGHBOURS = 3

_HOURS_PER_BLOCK = 7 * 24
# One integer bitmask flags precipitation in each hour of a block and the first hour of the next.
_HOURS_PER_MASK = 60
# Noise floor for the variance of the difference between two thermometers, in degrees squared.
_MIN_VARIANCE = 0.01


def find_nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest neighbours of each geolocated station, excluding itself."""
    return nearest_neighbours(geolocated_stations(stations), k)


def _index_hourly_temperatures(observations: DataFrame) -> DataFrame:
    hour = period_number("hour_start", HOUR).alias("hour")
    return hourly_temperatures(observations).select("id", hour, "celsius")


def compute_hourly_departures(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Compute hourly departures from the median of at least ``min_neighbours`` neighbours within ``radius_km``."""
    medians = neighbour_medians(
        _index_hourly_temperatures(observations),
        geolocated_stations(stations),
        radius_km,
        "hour",
    )
    return (
        medians.where(F.col("n_neighbours") >= min_neighbours)
        .withColumns(
            {
                "hour_start": F.timestamp_seconds(F.col("hour") * HOUR),
                "departure": F.col("celsius") - F.col("neighbour_median"),
            }
        )
        .drop("hour")
    )


def find_spatial_outliers(
    observations: DataFrame, stations: DataFrame, threshold_celsius: float = 4
) -> DataFrame:
    """Return station-hours that differ from the neighbour median by more than ``threshold_celsius``."""
    return (
        compute_hourly_departures(observations, stations)
        .where(F.abs("departure") > threshold_celsius)
        .selectExpr(
            "id",
            "hour_start",
            "celsius station_celsius",
            "neighbour_median",
            "n_neighbours",
        )
    )


def compute_correlations(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of hourly temperatures for each station pair within ``radius_km``.

    Hourly values are packed into weekly arrays, so the join produces one row per pair and week.
    """
    geolocated = geolocated_stations(stations)
    pairs = (
        PatchIndex(geolocated, radius_km)
        .pairs(geolocated)
        .where(F.col("id") < F.col("neighbour_id"))
        .select(
            F.col("id").alias("id_a"),
            F.col("neighbour_id").alias("id_b"),
            great_circle_km("point", "neighbour_point").alias("distance_km"),
        )
    )
    hour = period_number("hour_start", HOUR)
    hour_offset = F.pmod(hour, F.lit(_HOURS_PER_BLOCK)).cast("int")
    weekly_maps = (
        hourly_temperatures(observations)
        .groupBy("id", F.floor(hour / _HOURS_PER_BLOCK).alias("week"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour_offset, "celsius"))).alias(
                "by_slot"
            )
        )
    )
    hour_offsets = F.sequence(F.lit(0), F.lit(_HOURS_PER_BLOCK - 1))
    weekly_arrays = materialize(
        weekly_maps.select(
            "id",
            "week",
            F.transform(hour_offsets, lambda i: F.col("by_slot")[i]).alias("hours"),
        )
    )
    paired_hours = (
        pairs.join(weekly_arrays.toDF("id_a", "week", "a"), "id_a")
        .join(weekly_arrays.toDF("id_b", "week", "b"), ["id_b", "week"])
        .select("id_a", "id_b", "distance_km", F.inline(F.arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        paired_hours.groupBy("id_a", "id_b", "distance_km")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(
                both_vary, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
            ).alias("correlation"),
            F.avg(F.col("a") - F.col("b")).alias("mean_difference"),
        )
        .where(F.col("n_hours") >= min_hours)
    )


def impute_missing_hours(
    observations: DataFrame,
    stations: DataFrame,
    k: int = 3,
    radius_km: float = 100,
    min_shared_hours: int = 12,
) -> DataFrame:
    """Impute missing hourly temperatures from a station's ``k`` nearest neighbours within ``radius_km``.

    Each neighbour's temperature is corrected by the mean difference between the two stations over
    at least ``min_shared_hours`` hours, and weighted by the inverse variance of that difference.

    Gaps of any length are filled, but only for hours a neighbour reported between the station's
    first and last hour. This prevents a timestamp from a reset clock from generating years of rows.
    """
    hourly = materialize(_index_hourly_temperatures(observations))
    hour_ranges = hourly.groupBy("id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    neighbours = (
        find_nearest_stations(stations, k)
        .where(F.col("distance_km") <= radius_km)
        .select("id", "neighbour_id")
    )
    paired_hours = materialize(
        neighbours.join(hour_ranges, "id")
        .join(hourly.toDF("neighbour_id", "hour", "neighbour_celsius"), "neighbour_id")
        .where(F.col("hour").between(F.col("first"), F.col("last")))
        .join(hourly, ["id", "hour"], "left")
        .drop("first", "last")
    )
    difference = F.col("celsius") - F.col("neighbour_celsius")
    pair_stats = paired_hours.groupBy("id", "neighbour_id").agg(
        F.avg(difference).alias("usual"),
        (1 / (F.var_pop(difference) + _MIN_VARIANCE)).alias("weight"),
        F.count(difference).alias("n_shared"),
    )
    estimate = F.col("neighbour_celsius") + F.col("usual")
    return (
        paired_hours.where(F.col("celsius").isNull())
        .join(
            pair_stats.where(F.col("n_shared") >= min_shared_hours),
            ["id", "neighbour_id"],
        )
        .groupBy("id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_stand_ins"),
            (F.sum(F.col("weight") * estimate) / F.sum("weight")).alias(
                "estimated_celsius"
            ),
        )
    )


def cluster_stations(stations: DataFrame, radius_km: float = 30) -> DataFrame:
    """Cluster geolocated stations into connected components, linking those at most ``radius_km`` apart.

    All stations in a patch are connected, so the graph has one node per patch rather than per station.
    """
    geolocated = geolocated_stations(stations)
    sites = materialize(group_into_sites(geolocated))
    index = PatchIndex(sites, radius_km)
    site_coverage = materialize(
        index.coverage(sites)
        .groupBy("point", "id", "weight")
        .agg(
            (F.sum("neighbour_weight") - 1).alias("n_links"),
            F.collect_set("patch").alias("patches"),
        )
        .withColumn("home", index.patch_of("point"))
    )
    edges = site_coverage.select(
        F.col("home").alias("src"), F.explode("patches").alias("dst")
    )
    patch_nodes = site_coverage.groupBy("home").agg(
        F.min("id").alias("id"), F.sum("weight").alias("weight")
    )
    labelled = materialize(with_component(patch_nodes, "home", edges))
    networks = labelled.groupBy("component").agg(
        F.min("id").alias("network_id"), F.sum("weight").alias("network_size")
    )
    patch_networks = labelled.select("home", "component").join(networks, "component")
    return geolocated.join(
        site_coverage.select("point", "home", "n_links").join(patch_networks, "home"),
        "point",
    ).select("id", "network_id", "network_size", "n_links")


def _build_precipitation_edges(
    targets: pa.Table, sources: pa.Table, reach: float, n_patches: int
) -> pa.Table:
    """Build one edge per pair of patch-hours at most an hour apart with wet sites within ``reach``."""
    sources = sources.sort_by("home")
    source_patches, patch_starts = np.unique(
        sources["home"].to_numpy(), return_index=True
    )
    target_patches, patch_idx_by_row = np.unique(
        targets["home"].to_numpy(), return_inverse=True
    )
    target_points = points_to_numpy(targets)
    source_points = points_to_numpy(sources)
    target_masks = targets["wet"].to_numpy()[:, None] & (1 << _HOURS_PER_MASK) - 1
    edge_masks = np.zeros((2, len(target_patches), len(source_patches)), np.int64)
    for chunk in chunk_slices(len(targets), len(sources)):
        within_radius = chord_distances(target_points[chunk], source_points) <= reach
        neighbour_masks = np.bitwise_or.reduceat(
            within_radius * sources["wet"].to_numpy(), patch_starts, axis=1
        )
        for hour_offset, masks in enumerate(edge_masks):
            np.bitwise_or.at(
                masks,
                patch_idx_by_row[chunk],
                target_masks[chunk] & neighbour_masks >> hour_offset,
            )
    hour_offset, target_idx, source_idx, hour = np.nonzero(
        edge_masks[..., None] >> np.arange(_HOURS_PER_MASK) & 1
    )
    hour += targets["block"][0].as_py() * _HOURS_PER_MASK
    src = hour * n_patches + target_patches[target_idx]
    dst = (hour + hour_offset) * n_patches + source_patches[source_idx]
    return pa.table({"src": src, "dst": dst})


def track_precipitation_systems(
    observations: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Track rain and snow systems as connected components in space and time.

    Station-hours with precipitation are connected if they are at most ``radius_km`` and one hour apart.
    Those in the same patch and hour are always connected, so the graph has one node per patch-hour.
    Only sites with precipitation are compared, and each task emits at most one edge per node pair.
    """
    geolocated = geolocated_stations(stations)
    index = PatchIndex(geolocated, radius_km)
    hour = F.col("hour")
    wet_hours = materialize(
        valid_readings(observations.where(is_precipitation("weather_id")))
        .select("id", period_number("observed_at", HOUR).alias("hour"))
        .distinct()
        .join(geolocated, "id")
        .withColumn("home", index.patch_of("point"))
        .withColumn("node", hour * index.n_patches + F.col("home"))
    )
    blocks = F.sequence(
        F.floor((hour - 1) / _HOURS_PER_MASK), F.floor(hour / _HOURS_PER_MASK)
    )
    hour_bit = F.expr(f"shiftleft(1L, CAST(hour - block * {_HOURS_PER_MASK} AS INT))")
    masks = wet_hours.withColumn("block", F.explode(blocks)).groupBy(
        "point", "home", "block"
    )
    masks = materialize(masks.agg(F.bit_or(hour_bit).alias("wet")))
    build_edges = partial(
        _build_precipitation_edges,
        reach=arc_to_chord(radius_km),
        n_patches=index.n_patches,
    )
    edges = cogroup_within_radius(
        masks, masks, radius_km, F.col("point"), build_edges, "src BIGINT, dst BIGINT"
    )

    systems = (
        with_component(wet_hours, "node", edges)
        .groupBy("component", "id")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.count("*").alias("n"),
        )
        .groupBy("component")
        .agg(
            F.min(F.struct("first", "id")).alias("start"),
            F.max("last").alias("last"),
            F.count("*").alias("n_stations"),
            F.sum("n").alias("n_wet_hours"),
        )
    )
    return systems.select(
        F.timestamp_seconds(F.col("start.first") * HOUR).alias("first_hour"),
        F.col("start.id").alias("first_id"),
        F.timestamp_seconds(F.col("last") * HOUR).alias("last_hour"),
        "n_stations",
        "n_wet_hours",
    )
