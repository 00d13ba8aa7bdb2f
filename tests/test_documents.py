"""Tests for parsing, transforming and flattening the JSON document. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from aneroid.functions.documents import parse_observation
from aneroid.operators import ingest
from aneroid.schema import (
    FLAT_COLUMNS,
    FLOAT,
    INT,
    MESSAGE_SCHEMA,
    MESSAGE_DOCUMENT_SCHEMA,
    RESPONSE_SCHEMA,
    STATION_KEY,
    TEXT,
)
from tests.builders import at, document, make_df, message, response, collect_sorted

VALID_JSON = json.dumps(document())

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    f"[{VALID_JSON}]",
    f"{VALID_JSON} trailing",
    f"{VALID_JSON}{VALID_JSON}",
    f"{VALID_JSON},{VALID_JSON}",
    f'{VALID_JSON},"id":2',
    '{"id":1}],"x":[1',
    f'{VALID_JSON}],"closed":true}} junk',
    f'{VALID_JSON},{{"seal":"forged"}}]}} junk',
    f'1],"documents":[{{}},{VALID_JSON}',
    "{'id': 1}",
    '{"id": 1,}',
    '{"main": {"temp": NaN}, "id": 1}',
    '{"name": "line\nbreak"}',
    "﻿{}",
    *[VALID_JSON[:length] for length in range(1, len(VALID_JSON))],
    *[VALID_JSON[start:] for start in range(1, len(VALID_JSON))],
]

EXPECTED_PARSES = {
    "{}": {},
    ' {"id": 1}\n': {"id": 1},
    '{"id": 1, "ID": 2, "gust": {"id": 3}}': {"id": 1},
    '{"id": 4294967296, "cod": 4294967296}': {"id": 4294967296},
    '{"id": 1.0, "cod": "200", "timezone": 1e2, "visibility": 5}': {"visibility": 5},
    '{"main": {"temp": "290", "feels_like": 3, "humidity": 3.5}}': {
        "main": {"feels_like": 3.0}
    },
    '{"main": {"temp": "NaN"}}': {"main": {}},
    '{"main": [1], "wind": "calm", "id": 1}': {"id": 1},
    '{"dt": 1700000000}': {"dt": "1700000000"},
    '{"name": true, "base": {"a": 1}, "dt": [1]}': {},
    '{"name": "true", "base": "{not json", "id": 1}': {
        "name": "true",
        "base": "{not json",
        "id": 1,
    },
    '{"weather": {"id": 800}}': {},
    '{"weather": [5, null, {"id": "x", "icon": "01d"}]}': {
        "weather": [None, None, {"icon": "01d"}]
    },
    '{"id": 1, "id": 2, "cod": "x"}': {"id": 2},
    '{"id":1,"name":true,"base":{"a":1,"a":2},"x":1,"x":2}': {"id": 1},
    '{"id":1,"weather":[5,{"id":800}],"x":1,"x":2}': {
        "id": 1,
        "weather": [None, {"id": 800}],
    },
    '{"dt":1712345678.5}': {"dt": "1712345678.5"},
    '{"dt":1712345678.5,"cod":"x"}': {"dt": "1712345678.5"},
    '{"seal": [1], "name": "a:\\"5\\" \\\\", "base": "", "id": -1}': {
        "name": 'a:"5" \\',
        "base": "",
        "id": -1,
    },
    '{"name": "Ålesund \\ud83c\\udf27"}': {"name": "Ålesund 🌧"},
}

MIXED_TYPE_VALUES = [
    None,
    True,
    7,
    -2.5,
    2**31,
    2**63,
    "",
    "12",
    "NaN",
    "-INF",
    "[x",
    [],
    [1],
    [{}],
    {},
    {"id": 1},
]


def _parse(spark, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    rows = df.select("text", F.to_json(parse_observation("text"))).collect()
    return {text: parsed and json.loads(parsed) for text, parsed in rows}


def test_invalid_json_objects_parse_to_null(spark):
    assert {
        text: parsed
        for text, parsed in _parse(spark, INVALID_JSON_OBJECTS).items()
        if parsed is not None
    } == {}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    assert _parse(spark, EXPECTED_PARSES) == EXPECTED_PARSES


def _corrupt_randomly(value, rng: random.Random):
    """Recursively corrupt a JSON value by randomly dropping keys and substituting mixed-type values."""
    if rng.random() < 0.04:
        return rng.choice(MIXED_TYPE_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_randomly(item, rng)
            for key, item in value.items()
            if rng.random() > 0.02
        }
    return (
        [_corrupt_randomly(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def _conform_to_type(value, data_type: DataType):
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            {f.name: _conform_to_type(value.get(f.name), f.dataType) for f in data_type}
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [_conform_to_type(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if data_type == TEXT:
        return str(value) if type(value) in (str, int, float) else None
    if data_type == FLOAT:
        return float(np.float32(value)) if type(value) in (int, float) else None
    limit = 2**31 if data_type == INT else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def test_corrupted_documents_are_parsed_field_by_field(spark):
    rng = random.Random(3)
    base_document = document(weather=document()["weather"] * 2)
    documents = [_corrupt_randomly(base_document, rng) for _ in range(3000)]
    messages = [
        message(seq, json.dumps(value).encode()) for seq, value in enumerate(documents)
    ]
    parsed = (
        ingest.parse_messages(make_df(spark, messages, MESSAGE_SCHEMA))
        .orderBy("seq")
        .toArrow()["document"]
        .to_pylist()
    )
    for source, actual in zip(documents, parsed, strict=True):
        assert actual == _conform_to_type(source, MESSAGE_DOCUMENT_SCHEMA), source


def test_flattening_emits_one_row_per_weather_condition(spark):
    conditions = [{"id": 500, "icon": "10d"}, {"id": 701, "icon": "50d"}]
    messages = [
        message(1, document(weather=conditions, temp_celsius=99.0)),
        message(2, document(weather=[None])),
        message(3, document(weather=[])),
        message(4, document(weather=None)),
        message(5, VALID_JSON.encode().replace(b"Testville", b"\xff")),
        message(6, document(None)),
    ]
    flat_df = ingest.parse_flat_conditions(make_df(spark, messages, MESSAGE_SCHEMA))
    assert flat_df.columns == ["seq", "pos", *FLAT_COLUMNS]
    assert collect_sorted(flat_df, "seq", "pos", "weather_id") == [
        (1, 0, 500),
        (1, 1, 701),
        (2, 0, None),
        (6, 0, 800),
    ]
    assert flat_df.first().temp_celsius == pytest.approx(22.22, abs=1e-4)
    assert collect_sorted(ingest.filter_storable(flat_df, STATION_KEY), "seq") == [
        (1,),
        (2,),
    ]
    assert collect_sorted(ingest.filter_storable(flat_df, ["dt"]), "seq") == [
        (1,),
        (2,),
        (6,),
    ]


def test_to_messages_rewrites_only_timestamp_and_icon_url(spark):
    conditions = [{"id": 500, "icon": "10d"}, None, {"id": 701, "icon": "50d"}]
    body = document(
        time=1711972800, temp=290.123456789012, weather=conditions, name="Ålesund 🌧"
    )
    responses_df = make_df(
        spark, [response(9, body, at(59.999, hours=13))], RESPONSE_SCHEMA
    )
    [(seq, value)] = collect_sorted(
        ingest.to_messages(ingest.parse_responses(responses_df))
    )
    with_icon_url = {"id": 500, "icon": "https://openweathermap.org/img/wn/10d@2x.png"}
    assert seq == 9
    assert json.loads(value) == {
        **body,
        "dt": "2024-04-01 13:00:59",
        "weather": [with_icon_url, *conditions[1:]],
    }


def test_call_outcome_classifies_each_response(spark):
    bodies = {
        "complete": [document(), document(None, cod=500)],
        "no_body": [None],
        "malformed": ["", "<p>made-up error page</p>"],
        "refused": [{"cod": 429}, {"cod": "200"}],
        "incomplete": [
            document(visibility=None),
            document(weather=[]),
            document(temp="hot"),
        ],
    }
    cases = [(outcome, body) for outcome, group in bodies.items() for body in group]
    responses_df = make_df(
        spark,
        [response(seq, body) for seq, (_, body) in enumerate(cases)],
        RESPONSE_SCHEMA,
    )
    outcomes_df = ingest.parse_responses(responses_df).select(
        "seq", ingest.call_outcome().alias("outcome")
    )
    assert [outcome for _, outcome in collect_sorted(outcomes_df)] == [
        outcome for outcome, _ in cases
    ]
