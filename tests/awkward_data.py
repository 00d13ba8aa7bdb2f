"""Synthetic tables covering edge cases: ties, boundary values, midnights, poles and malformed data.

The malformed messages and error pages here are invented for the tests.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from aneroid.sources.datasets import TABLES
from tests.builders import (
    at,
    document,
    dt,
    land_parquet,
    message,
    reading,
    response,
    station,
)

HOT_STATION_ID = 1
HUGE_ID = 2**62 + 1

_BAD_TIMES = (
    "1712100000",
    "2024-04-03T10:00:00",
    "2024-04-03 10:00:00 ",
    "2024-04-03 10:00:00\n",
    "2024-4-3 10:00:00",
    "2023-02-29 10:00:00",
    "2024-04-03 24:00:00",
    "2024-04-03 10:00:60",
    "0000-01-01 00:00:00",
    "",
)
_EDGE_CASE_TIMES = (
    "1969-12-31 23:59:59",
    "2001-03-11 02:30:00",
    "2024-03-10 02:30:00",
    "2024-02-29 00:00:00",
)
_CONDITIONS = (
    (800, "Clear"),
    (800, "clear "),
    (500, "Rain"),
    (699, "SNOW"),
    (700, "Mist"),
    (None, " "),
)


def _stations() -> list[dict]:
    coords = [(10 + 0.07 * i, 20 + 0.05 * (i % 3) + 0.001 * i * i) for i in range(6)]
    coords += [coords[2]] * 2
    coords += [
        (0.1, 179.9),
        (0.0, -179.95),
        (-0.1, 180.0),
        (-0.1, -180.0),
        (-0.5, -179.7),
    ]
    coords += [(90.0, 0.0), (90.0, 77.0), (89.9, 130.0), (89.85, -45.0)]
    coords += [(-40.0, 60 + 0.3 * i + 0.001 * i * i) for i in range(7)]
    coords += [(-75.0, -100.0), (95.0, 10.0), (None, 5.0), (5.0, math.nan)]
    countries = ("XA", "XA", "xa", None, "XB")
    intervals = (1800, 3600, None, 0, -5)
    stations = [
        station(
            station_id,
            lat,
            lon,
            country=countries[station_id % 5],
            poll_seconds=intervals[station_id % 5],
        )
        for station_id, (lat, lon) in enumerate(coords, start=1)
    ]
    return [
        *stations,
        station(HUGE_ID, 10.2, 20.21, country="XA"),
        station(999, 10.3, 20.0),
    ]


def _times(rng: random.Random, station_id: int) -> list[datetime]:
    if station_id == HOT_STATION_ID:
        around_midnight = [at(s, days=5) for s in range(-5400, 5400, 9)]
        return sorted(
            {*around_midnight, *(at(hours=h) for h in range(-24 * 12, 24 * 7, 3))}
        )
    steps = (
        [1800] * 8
        + [3600] * 16
        + [1, 7200, 7201, 10800, 14400, 14401, 21600, 21601, 90000]
    )
    timestamp, timestamps = at(days=1), []
    while timestamp < at(days=7, hours=2):
        timestamps.append(timestamp)
        timestamp += timedelta(seconds=rng.choice(steps))
    return timestamps[:1] if station_id == 26 else timestamps


def _series(rng: random.Random, station_row: dict) -> list[dict]:
    station_id, rows = station_row["id"], []
    base_celsius = {0: 1.0, 1: 31.0}.get(station_id % 4, 12.0)
    celsius = base_celsius
    repeats_left = 0
    condition = _CONDITIONS[0]
    name = "Alpha"
    utc_offset = 3600
    for observed_at in _times(rng, station_id):
        if repeats_left:
            repeats_left -= 1
        else:
            daily_cycle = 3 * math.sin(2 * math.pi * observed_at.timestamp() / 86400)
            celsius = round((base_celsius + daily_cycle + rng.gauss(0, 0.6)) * 8) / 8
            repeats_left = rng.choice([0] * 25 + [3, 14])
        condition = rng.choice([condition] * 20 + list(_CONDITIONS))
        name = rng.choice([name] * 150 + ["Alpha", "alpha", "Ålpha 🌧"])
        utc_offset = rng.choice([utc_offset] * 150 + [3600, -39600, 20700])
        midnight = int(observed_at.timestamp()) // 86400 * 86400
        edge_case_celsius = [
            None,
            math.nan,
            math.inf,
            -273.15,
            60.0,
            60.5,
            -90.0,
            -0.0,
            celsius + 8,
            celsius + 20,
        ]
        values = {
            "coord_lat": station_row["coord_lat"],
            "coord_lon": station_row["coord_lon"],
            "weather_id": condition[0],
            "weather_main": condition[1],
            "weather_icon": f"icon-{condition[0]}",
            "temp": rng.choice([celsius + 273.15] * 30 + [math.nan]),
            "feels_like": celsius + 273.15 + rng.gauss(0, 0.5),
            "pressure": rng.choice(
                [rng.randint(990, 1030)] * 30 + [849, 850, 1100, 1101]
            ),
            "humidity": rng.choice([rng.randint(20, 99)] * 30 + [-1, 0, 1, 100, 101]),
            "visibility": rng.choice([10000] * 30 + [-3, 0, 100001]),
            "wind_speed": rng.choice(
                [0, 0.125, 0.5, 2.675, 4, 8, 8, 120] * 4 + [-0.004, 121, math.nan]
            ),
            "wind_deg": rng.choice(
                [0, 22, 23, 67, 68, 180, 337, 338, 360] * 4 + [-1, 361]
            ),
            "clouds_all": rng.choice([rng.randint(0, 100)] * 30 + [101]),
            "sys_country": station_row.get("country"),
            "sys_sunrise": rng.choice([midnight + 21600] * 20 + [0, midnight + 64800]),
            "sys_sunset": rng.choice([midnight + 64800] * 20 + [0]),
            "timezone": utc_offset,
            "name": name,
        }
        sampled_values = {
            column: value for column, value in values.items() if rng.random() > 0.02
        }
        rows.append(
            reading(
                station_id,
                observed_at,
                rng.choice([celsius] * 150 + edge_case_celsius),
                **sampled_values,
            )
        )
    return rows


def _observations(rng: random.Random, stations: list[dict]) -> list[dict]:
    reporting_stations = [*stations[:-1], station(-7, 1.0, 1.0)]
    rows = [
        row for station_row in reporting_stations for row in _series(rng, station_row)
    ]
    rows += [
        {**rows[i], "dt": text} for i, text in enumerate(_BAD_TIMES + _EDGE_CASE_TIMES)
    ]
    rows += [reading(500, "never", 5.0), reading(501, at(), None)]
    rows += [reading(502, at(hours=h), 7.25) for h in range(40)]
    rng.shuffle(rows)
    return rows


def _to_document(row: dict) -> dict:
    def finite_or_none(name: str):
        value = row.get(name)
        return value if value is None or math.isfinite(value) else None

    primary_condition = {
        "id": row.get("weather_id"),
        "main": row.get("weather_main"),
        "icon": "01d",
    }
    return document(
        row["id"],
        row["dt"],
        main={
            name: finite_or_none(name)
            for name in ("temp", "feels_like", "pressure", "humidity")
        },
        wind={"speed": finite_or_none("wind_speed"), "deg": row.get("wind_deg")},
        weather=[primary_condition]
        + [{"id": 701, "icon": "50d"}] * (row["id"] % 3 == 0),
        name=row.get("name"),
    )


def _malformed_payloads(timestamp: str | int) -> list[str]:
    """Return synthetic payloads that each deviate from the expected document format in one way."""
    valid_json = json.dumps(document(2, timestamp))
    overrides = [
        {"weather": []},
        {"weather": [None]},
        {"weather": None},
        {"weather": {"id": 800}},
        {"weather": [5, {"id": "x", "icon": "10n"}]},
        {"id": None},
        {"id": "2"},
        {"id": 2**63},
        {"dt": None},
        {"dt": 1712100000},
        {"dt": 2**32},
        {"dt": -1},
        {"dt": True},
        {"name": {"en": "x"}, "base": False},
        {"name": "true", "base": 7},
        {"main": {"temp": "290.1", "humidity": 35.0, "pressure": 2**31, "Temp": 1}},
        {"main": [1], "wind": "calm", "rain": {"1h": 0.5}},
        {"temp_celsius": 99.5, "Visibility": None, "cod": "200"},
    ]
    malformed = [
        "",
        " ",
        "null",
        "7",
        "{}",
        "<p>made-up error page</p>",
        f"[{valid_json}]",
        f"{valid_json} x",
    ]
    malformed += [
        valid_json[:-1],
        valid_json[:150],
        f"{valid_json},{valid_json}",
        '{"cod": 429, "message": "made up"}',
    ]
    return (
        [json.dumps({**document(2, timestamp), **override}) for override in overrides]
        + malformed
        + [f" {valid_json}\n"]
    )


def _arrivals(rng: random.Random, observations: list[dict]) -> list[dict]:
    """Return recent rows in arrival order, including duplicates, corrections and late rows."""
    recent = [
        row
        for row in observations
        if row["dt"] >= "2024-04-05 22" or row["dt"] < "2024"
    ]
    timeline = []
    for position, row in enumerate(
        sorted(recent, key=lambda row: (row["dt"], row["id"]))
    ):
        timeline.append((position + rng.choice([0] * 12 + [5, 900]), row))
        if rng.random() < 0.1:
            correction = {
                "temp_celsius": rng.choice([-3.0, 4.0, 99.0, None]),
                "temp": 280.5,
            }
            timeline.append(
                (
                    position + rng.choice([1, 400]),
                    {**row, **rng.choice([{}, correction])},
                )
            )
    return [row for _, row in sorted(timeline, key=lambda entry: entry[0])]


def _messages(rng: random.Random, arrivals: list[dict]) -> list[dict]:
    values = [_to_document(row) for row in arrivals]
    malformed = [text.encode() for text in _malformed_payloads("2024-04-07 01:00:00")]
    invalid_utf8 = json.dumps(document(2)).encode().replace(b"Testville", b"\xff\xfe")
    for value in [*malformed, None, invalid_utf8]:
        values.insert(rng.randrange(len(values)), value)
    offsets, rows = [99_990, 0], []
    for position, value in enumerate(values):
        partition = position % 2
        offsets[partition] += rng.choice([1] * 60 + [2, 250_000])
        received_at = at(days=4, hours=22 + 70 * position / len(values))
        row = message(position * 3 - 50, value, received_at)
        rows.append(
            {**row, "topic_partition": partition, "topic_offset": offsets[partition]}
        )
    return rows


def _responses(rng: random.Random, arrivals: list[dict]) -> list[dict]:
    bodies = [
        {**_to_document(row), "dt": 1712100000 + i // 40 * 600}
        for i, row in enumerate(arrivals[::6])
    ]
    rows = [
        response(
            seq,
            body,
            at(seq * 150.4 // 300 * 300.25),
            station_id=seq % 4,
            attempt=seq % 3 + 1,
        )
        for seq, body in enumerate([*bodies, *_malformed_payloads(1712100000), None])
    ]
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def _writes(rng: random.Random, arrivals: list[dict]) -> list[dict]:
    rows = []
    for seq, row in enumerate([*arrivals, reading(None, at()), reading(3, None)]):
        rows.append({**row, "seq": seq * 7, "pos": 0, "batch": seq // 50})
        if rng.random() < 0.1:
            rows.append({**rows[-1], "pos": 1, "weather_id": 701})
    return rows + rows[100:200]


def _polls(rng: random.Random, observations: list[dict]) -> list[dict]:
    rows = []
    for step, poll in enumerate([2, 3, 7, 8]):
        window = dt(at(days=5, hours=1 + 6 * step)), dt(at(days=5, hours=16 + 6 * step))
        for row in observations:
            if (
                window[0] <= row["dt"] < window[1] or row["dt"] < "2024"
            ) and rng.random() < 0.9:
                change = rng.choice(
                    [{}] * 10 + [{"temp_celsius": float(step)}, {"name": None}]
                )
                rows.append(
                    {
                        **row,
                        **change,
                        "poll": poll,
                        "id": row["id"] + 40 * (row["id"] == 5),
                    }
                )
    return rows


def _lookups(rng: random.Random, stations: list[dict]) -> list[dict]:
    rows = []
    for lookup_id in range(600):
        station_row = rng.choice(stations[:1] * 12 + stations)
        offset = rng.choice([0, 0, 0.000001, -0.000001, 17.5])
        near_half_hour = at(rng.randrange(48, 7 * 48) * 1800 + offset)
        lat = station_row["coord_lat"] and station_row["coord_lat"] - rng.choice(
            [0, 0.004, 0.2, 0.6]
        )
        request = {
            "station_id": station_row["id"],
            "coord_lat": lat,
            "coord_lon": station_row["coord_lon"],
        }
        request["wanted_at"] = rng.choice(
            [near_half_hour] * 5 + [at(rng.uniform(-99, 99), days=5)]
        )
        rows.append(
            {
                "lookup_id": lookup_id,
                **{k: v for k, v in request.items() if rng.random() > 0.03},
            }
        )
    return rows + [{**rows[0], "lookup_id": -i} for i in range(1, 200)]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    rng = random.Random(seed)
    stations = _stations()
    observations = _observations(rng, stations)
    arrivals = _arrivals(rng, observations)
    return {
        "stations": stations,
        "observations": [
            row for row in observations if row["id"] != 6 or row["dt"] < "2024-04-07"
        ],
        "topic_messages": _messages(rng, arrivals),
        "api_responses": _responses(rng, arrivals),
        "sink_writes": _writes(rng, arrivals),
        "table_polls": _polls(rng, observations),
        "weather_lookups": _lookups(rng, stations),
    }


def write(rows_by_table: dict[str, list[dict]], folder: Path) -> str:
    """Write each table under ``folder`` as a directory of three Parquet files."""
    for name, schema in TABLES.items():
        for part in range(3):
            land_parquet(
                folder / f"{name}.parquet", rows_by_table.get(name, [])[part::3], schema
            )
    return str(folder)
