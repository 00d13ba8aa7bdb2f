"""Tests for operators that partition large groups, checked against brute-force reference results."""

from __future__ import annotations

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aneroid.analytics import neighbours
from aneroid.operators import history, spatial
from aneroid.operators.components import connected_components
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.quantiles import exact_quantiles
from aneroid.operators.readings import valid_readings, temperature_series
from aneroid.operators.series import MergeableAggregate, running_totals, find_runs
from tests.builders import (
    at,
    make_df,
    reading,
    collect_sorted,
    station,
    make_station_df,
)


def _series(seed: int, values: list[float]) -> list[tuple]:
    rng = random.Random(seed)
    seconds = accumulate(
        rng.choice([1, 600, 43_200, 86_400, 400_000]) for _ in range(300)
    )
    return [(at(second), rng.choice(values)) for second in seconds]


def _make_series_df(spark, series):
    rows = [
        reading(station_id, timestamp, value)
        for timestamp, value in series
        for station_id in (1, 2)
    ]
    return temperature_series(make_df(spark, rows))


def test_running_totals_span_day_boundaries_in_both_directions(spark):
    series = _series(1, [-2.0, 0.5, 7.0, 9.0])
    values = [value for _, value in series]
    totals_df = running_totals(
        _make_series_df(spark, series),
        earlier={"before": MergeableAggregate(F.sum, F.col("celsius"))},
        later={"after": MergeableAggregate(F.min, F.col("celsius"))},
        overall={"n": MergeableAggregate(F.sum, F.lit(1))},
    )
    assert collect_sorted(
        totals_df.where("id = 2"), "observed_at", "before", "after", "n"
    ) == [
        (
            timestamp,
            sum(values[:i]) if i else None,
            min(values[i + 1 :], default=None),
            len(series),
        )
        for i, (timestamp, _) in enumerate(series)
    ]


def test_runs_span_day_boundaries_and_empty_days(spark):
    series = _series(2, [1.0] * 5 + [2.0])
    expected_runs = [
        list(run) for _, run in groupby(series, key=lambda entry: entry[1])
    ]
    runs_df = find_runs(_make_series_df(spark, series), ["celsius"]).where("id = 1")
    assert collect_sorted(runs_df, "first_at", "last_at", "n_readings") == [
        (run[0][0], run[-1][0], len(run)) for run in expected_runs
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [-1e30, 1e30],
        "constant": [0.1] * 500,
        "around zero": [
            rng.choice([-0.0, 0.0, 1e-300, rng.gauss(0, 0.01)]) for _ in range(400)
        ],
        None: [rng.gauss(15, 30) for _ in range(2001)],
    }
    levels = {"low": 0.0, "p05": 0.05, "median": 0.5, "high": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name STRING, value DOUBLE")
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(df, ["name"], "value", levels).collect()
    }
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            (len(values), *np.quantile(values, list(levels.values())))
        )


@pytest.mark.parametrize("max_broadcast_values", [0, 1000])
def test_skew_safe_join_returns_same_rows_with_and_without_broadcast(
    spark, max_broadcast_values
):
    skewed_df = spark.range(90).selectExpr("id AS n", "least(id DIV 10, 3) AS key")
    lookup_df = spark.range(1, 6).selectExpr("id AS key", "id * 10 AS fact")
    joined_df = skew_safe_join(
        skewed_df, lookup_df, ["key"], F.col("n") % 7, max_broadcast_values
    )
    assert collect_sorted(joined_df, "n", "fact") == [
        (n, min(n // 10, 3) * 10) for n in range(10, 90)
    ]


def _groups(node_labels) -> set[frozenset]:
    by_label = {}
    for node, label in node_labels:
        by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, by_label.values()))


def _connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


@pytest.mark.parametrize("edges_per_task", [150, 100_000])
def test_connected_components_of_chains_stars_and_random_graphs(spark, edges_per_task):
    rng = random.Random(4)
    chain = [rng.getrandbits(63) - 2**62 for _ in range(400)]
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(5001, 5200)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [
        (9999, 9999)
    ]
    edges_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    assert _groups(
        connected_components(edges_df, edges_per_task).collect()
    ) == _connected_components(edges)


def _haversine_km(a: dict, b: dict) -> float:
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(s[c]) for s in (a, b) for c in ("coord_lat", "coord_lon")
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def _scattered_stations(seed: int, n_clustered: int) -> list[dict]:
    """Generate clustered, co-located and isolated stations, including some near the antimeridian and North Pole."""
    rng = random.Random(seed)
    coords = [(rng.gauss(48, 0.03), rng.gauss(2, 0.03)) for _ in range(n_clustered)]
    coords += [(48.2, 2.1)] * 30 + [
        (rng.gauss(48, 0.4), rng.gauss(2, 0.4)) for _ in range(40)
    ]
    coords += [
        (rng.gauss(-17, 0.2), (rng.gauss(180, 0.3) + 180) % 360 - 180)
        for _ in range(25)
    ]
    coords += [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(15)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(12)]
    return [
        station(station_id, lat, lon) for station_id, (lat, lon) in enumerate(coords)
    ]


@pytest.mark.parametrize(
    "stations",
    [
        _scattered_stations(5, 100),
        [station(1, 45.0, 45.0), station(2, -45.0, -135.0), station(3, -35.0, 100.0)],
        [station(i, 54.7 * (-1) ** i, 45.0 + 91 * i - 180) for i in range(4)],
        [station(1, 0.0, 0.0)],
    ],
    ids=["scattered", "three", "opposite corners", "alone"],
)
def test_nearest_stations_at_any_distance(spark, stations):
    actual = collect_sorted(
        neighbours.find_nearest_stations(make_station_df(spark, stations))
    )
    distances = {
        a["id"]: sorted((_haversine_km(a, b), b["id"]) for b in stations if b is not a)
        for a in stations
    }
    expected = [
        (station_id, rank, neighbour_id, pytest.approx(km, abs=1e-3))
        for station_id, by_distance in distances.items()
        for rank, (km, neighbour_id) in enumerate(by_distance[:3], 1)
    ]
    assert actual == expected


def test_pairs_and_networks_with_spatial_skew(spark):
    stations = _scattered_stations(6, 700)
    edges = [
        (a["id"], b["id"])
        for a in stations
        for b in stations
        if _haversine_km(a, b) <= 30
    ]
    stations_df = make_station_df(spark, stations)

    geolocated_df = spatial.geolocated_stations(stations_df)
    assert (
        collect_sorted(
            spatial.PatchIndex(geolocated_df, 30).pairs(geolocated_df),
            "id",
            "neighbour_id",
        )
        == edges
    )

    n_neighbours = {
        station_id: len(list(group)) - 1
        for station_id, group in groupby(a for a, _ in edges)
    }
    networks = {station_id: {station_id} for station_id in n_neighbours}
    for a, b in edges:
        if networks[a] is not networks[b]:
            networks[a] |= networks[b]
            networks.update(dict.fromkeys(networks[b], networks[a]))
    assert collect_sorted(neighbours.cluster_stations(stations_df)) == [
        (station_id, min(network), len(network), n_neighbours[station_id])
        for station_id, network in networks.items()
    ]


@pytest.mark.parametrize("per_lane", [spatial.TARGETS_PER_LANE, 40])
def test_neighbour_medians_in_and_around_dense_cluster(spark, monkeypatch, per_lane):
    monkeypatch.setattr(spatial, "TARGETS_PER_LANE", per_lane)
    rng = random.Random(7)
    isolated_cluster = [
        station(1000 + n, rng.gauss(-40, 0.02), rng.gauss(60, 0.02)) for n in range(300)
    ]
    stations = _scattered_stations(7, 100) + isolated_cluster
    station_hours = [
        (s["id"], hour) for s in stations for hour in (0, 1) if rng.random() < 0.8
    ]
    values = {key: float(rng.randrange(40)) for key in station_hours}
    rows = [(*key, value) for key, value in values.items()]
    readings_df = spark.createDataFrame(rows, "id BIGINT, hour INT, celsius DOUBLE")
    geolocated_df = spatial.geolocated_stations(make_station_df(spark, stations))

    expected = []
    for target in stations:
        nearby_ids = [
            other["id"]
            for other in stations
            if other is not target and _haversine_km(target, other) <= 50
        ]
        for hour in (hour for hour in (0, 1) if (target["id"], hour) in values):
            nearby_values = [
                values[other, hour] for other in nearby_ids if (other, hour) in values
            ]
            expected.append(
                (
                    target["id"],
                    hour,
                    np.median(nearby_values) if nearby_values else None,
                    len(nearby_values),
                )
            )
    medians_df = spatial.neighbour_medians(readings_df, geolocated_df, 50, "hour")
    assert (
        collect_sorted(medians_df, "id", "hour", "neighbour_median", "n_neighbours")
        == expected
    )


def test_cogroup_shuffle_size_scales_linearly_with_station_count(spark):
    def count_shuffled_rows(n_stations: int) -> int:
        rng = random.Random(n_stations)
        stations = [
            station(n, rng.uniform(10, 10.9), rng.uniform(20, 20.9))
            for n in range(n_stations)
        ]
        geolocated_df = spatial.geolocated_stations(
            make_station_df(spark, stations)
        ).withColumn("block", F.lit(0))
        sizes_df = spatial.cogroup_within_radius(
            geolocated_df,
            geolocated_df,
            50,
            F.col("point"),
            lambda a, b: pa.table({"n": [len(a) + len(b)]}),
            "n BIGINT",
        )
        return sizes_df.agg(F.sum("n")).first()[0]

    assert count_shuffled_rows(2000) < 4.4 * count_shuffled_rows(500)


def test_order_by_time_sorts_by_station_and_timestamp(spark):
    keys = [
        (station_id, at(second)) for station_id in (1, 2, 3) for second in range(40)
    ]
    rows = [reading(*key) for key in random.Random(1).sample(keys, len(keys))]
    ordered = history.order_by_time(
        valid_readings(make_df(spark, rows).repartition(5))
    ).toArrow()
    assert (
        list(zip(ordered["id"].to_pylist(), ordered["observed_at"].to_pylist())) == keys
    )
