"""K-means clustering of stations by mean temperature, temperature variability and mean humidity."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import is_plausible
from aneroid.functions.noise import DEFAULT_SEED
from aneroid.models.linear import steady
from aneroid.operators.readings import temperature_readings
from aneroid.session import materialize

CLIMATE_FEATURES = ("mean_celsius", "stddev_celsius", "mean_humidity")

_STATIONS_PER_TASK = 200_000


def station_climates(observations: DataFrame, min_readings: int = 24) -> DataFrame:
    """Compute the climate features of each station with at least ``min_readings`` valid readings."""
    aggregates = (F.avg("celsius"), F.stddev_pop("celsius"), F.avg("humidity"))
    return (
        temperature_readings(observations.where(is_plausible("humidity")))
        .groupBy("id")
        .agg(
            F.count("*").alias("n"),
            *[expr.alias(name) for name, expr in zip(CLIMATE_FEATURES, aggregates)],
        )
        .where(F.col("n") >= min_readings)
        .drop("n")
    )


def _standardise_features(climates: DataFrame) -> tuple[DataFrame, int]:
    """Return the stations with a z-scored ``features`` vector, and the station count.

    Partitioning and row order are deterministic across runs.
    """
    stats = climates.agg(
        F.count("*").alias("n"),
        *[F.array(F.avg(c), F.stddev_pop(c)).alias(c) for c in CLIMATE_FEATURES],
    ).first()
    z_scores = {}
    for feature in CLIMATE_FEATURES:
        mean, stddev = map(steady, stats[feature])
        z_score = (F.round(feature, 9) - mean) / stddev if stddev else F.lit(0.0)
        z_scores[f"{feature}_score"] = z_score
    n_partitions = max(1, math.ceil(stats["n"] / _STATIONS_PER_TASK))
    partitioned = (
        climates.withColumns(z_scores)
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    return materialize(assembler.transform(partitioned)), stats["n"]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return ``struct(distance, group)`` for the centroid nearest to a station's z-scores."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(f"{feature}_score") - coord) ** 2
            for feature, coord in zip(CLIMATE_FEATURES, centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _assign_clusters(
    points: DataFrame, centroids: list[list[float]], n_groups: int
) -> DataFrame:
    """Assign each station to one of ``n_groups`` non-empty clusters, in the ``group`` column.

    While there are too few clusters, the station farthest from its centroid seeds a new one, and
    Lloyd's algorithm runs to convergence. Each step lowers the sum of squared distances, so the
    loop terminates.
    """
    score_cols = [f"{feature}_score" for feature in CLIMATE_FEATURES]
    has_reseeded = False
    while True:
        assigned = points.select(
            "*", _nearest_centroid(centroids).alias("nearest")
        ).select("*", "nearest.*")
        means = assigned.groupBy("group").agg(
            F.array(*(F.round(F.avg(c), 9) for c in score_cols))
        )
        new_centroids = [mean for _, mean in sorted(means.collect())]
        if len(new_centroids) < n_groups:
            farthest = (
                assigned.orderBy(F.desc("distance"), "id").select(*score_cols).first()
            )
            centroids = [*new_centroids, list(farthest)]
            has_reseeded = True
        elif has_reseeded and new_centroids != centroids:
            centroids = new_centroids
        else:
            return assigned


def cluster(observations: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Group stations into ``k`` clusters and return their climate features with ``cluster_no``.

    Clusters are numbered from 0 in order of their lowest station id.
    """
    climates = materialize(station_climates(observations))
    points, n_stations = _standardise_features(climates)
    if n_stations == 0:
        return climates.withColumn("cluster_no", F.lit(0))
    n_groups = points.select("features").distinct().limit(k).count()
    model = KMeans(k=k, seed=seed, initSteps=4, maxIter=200, tol=1e-6).fit(points)
    assigned = _assign_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], n_groups
    )
    min_station_ids = dict(assigned.groupBy("group").min("id").collect())
    sorted_clusters = sorted(min_station_ids, key=min_station_ids.get)
    cluster_no = (
        F.array_position(F.lit(sorted_clusters), F.col("group")).cast("int") - 1
    )
    return assigned.select("id", *CLIMATE_FEATURES, cluster_no.alias("cluster_no"))
