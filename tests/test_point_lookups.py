"""Tests for point temperature estimates: invalid and duplicate rows, and shuffling of the readings."""

from __future__ import annotations

import re

from aneroid import schema
from aneroid.analytics import lookups
from aneroid.session import setting
from tests.builders import (
    at,
    make_df,
    reading,
    collect_sorted,
    station,
    make_station_df,
)


def _request(lookup_id: int, wanted_at, lat: float | None = 10.0) -> dict:
    return {
        "lookup_id": lookup_id,
        "coord_lat": lat,
        "coord_lon": 20.0,
        "wanted_at": wanted_at,
    }


def _at_point(spark, requests: list[dict], readings: list[dict], stations: list[dict]):
    input_dfs = (
        make_df(spark, requests, schema.LOOKUP_SCHEMA),
        make_df(spark, readings),
        make_station_df(spark, stations),
    )
    return lookups.estimate_point_temperatures(*input_dfs)


def test_packed_readings_are_shuffled_only_for_the_request_join(spark, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        _at_point(
            spark,
            [_request(1, at())],
            [reading(1, at(), 1.0)],
            [station(1, 10.0, 20.0)],
        ).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput .*\nArguments: .*", capsys.readouterr().out
    )
    [readings_shuffle] = [shuffle for shuffle in shuffles if "readings#" in shuffle]
    assert re.search(r"hashpartitioning\(cell#\w+, block#\w+, lane#", readings_shuffle)


def test_ignores_invalid_rows_and_keeps_duplicate_stations_and_requests(spark):
    stations = [
        station(station_id, 10.0, 20.0) for station_id in (1, 2, 2, 3, None)
    ] + [station(4, None, 20.0)]
    readings = [
        reading(1, at(), 1.0),
        reading(1, at(), 4.0),
        reading(2, at(), 7.0),
        reading(2, at(), 7.0),
    ]
    readings += [reading(station_id, at(), 50.0) for station_id in (None, 4, 5)]
    readings += [
        reading(3, None, 9.0),
        reading(3, "", 9.0),
        reading(3, at()),
        reading(3, at(1), float("nan")),
    ]
    requests = [_request(1, at(5)), _request(2, at(5)), _request(2, at(5))]
    requests += [
        _request(3, None),
        _request(4, at(5), None),
        _request(5, at(5), 60.0),
        _request(6, at(days=9)),
    ]
    unmatched = [(lookup_id, 0, None) for lookup_id in (3, 4, 5, 6)]
    assert collect_sorted(_at_point(spark, requests, readings, stations)) == [
        (1, 3, 6.0),
        *[(2, 3, 6.0)] * 4,
        *unmatched,
    ]
    assert collect_sorted(_at_point(spark, requests[:1], [], stations)) == [
        (1, 0, None)
    ]
    assert collect_sorted(_at_point(spark, requests[:1], readings, [])) == [
        (1, 0, None)
    ]
