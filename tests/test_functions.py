"""Tests for timestamp handling, rounding and label formatting."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from aneroid.functions import labels, measures, times
from aneroid.operators.readings import valid_readings
from aneroid.operators.summary import build_cards, labelled_summary, temperature_chart
from tests.builders import at, make_df, reading, collect_sorted


def _evaluate(spark, expression):
    return collect_sorted(spark.range(1).select(expression.alias("value")))[0][0]


def test_valid_readings_require_valid_timestamps_in_canonical_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-04-01 24:00:00",
        "2024-04-01 12:00:60",
    ]
    invalid += [
        "2024-04-01T12:00:00",
        " 2024-04-01 12:00:00",
        "2024-04-01 12:00:00\n",
        "1711972800",
        "",
    ]
    valid_df = valid_readings(
        make_df(spark, [reading(1, text) for text in valid + invalid])
    )
    formatted_df = valid_df.select(
        "dt", times.format_timestamp("observed_at").alias("again")
    )
    assert collect_sorted(formatted_df) == [(text, text) for text in sorted(valid)]


def test_dates_and_hours_round_down_before_the_epoch(spark):
    timestamp = times.utc_time("1969-12-31 23:59:59.5")
    assert _evaluate(spark, times.calendar_date(timestamp)) == date(1969, 12, 31)
    assert _evaluate(spark, times.calendar_date(timestamp, 1)) == date(1970, 1, 1)
    assert (
        _evaluate(spark, times.format_timestamp(times.hour_start(timestamp)))
        == "1969-12-31 23:00:00"
    )


def test_format_local_time_uses_given_time_zone(spark):
    assert _evaluate(spark, times.format_local_time(F.lit(59))) == "00:00"
    assert (
        _evaluate(spark, times.format_local_time(F.lit(0), "Asia/Kolkata")) == "05:30"
    )


def test_rounding_matches_numpy_and_average_label_matches_python_formatting(spark):
    thousandths_df = spark.range(-60_000, 60_001).select(
        (F.col("id") / 1000).alias("x")
    )
    result_df = thousandths_df.select(
        "x", measures.round_measures("x"), labels.format_average_label("x")
    )
    values, rounded, average_labels = zip(*result_df.collect())
    assert list(rounded) == np.round(values, 2).tolist()
    assert list(average_labels) == [f"Avg Temp: {value:.2f}°C" for value in values]


def test_freezing_point_rounds_to_positive_zero(spark):
    celsius = measures.kelvin_to_celsius(F.lit(273.15).cast("float"))
    assert math.copysign(1, _evaluate(spark, measures.round_measures(celsius))) == 1


def test_cards_use_latest_reading_and_preserve_nulls(spark):
    rows = [
        reading(
            1, at(1), 21.5, humidity=None, wind_speed=3.0, wind_deg=0, sys_sunrise=0
        ),
        reading(1, at(0), 5.0, humidity=40),
        reading(2, at(0), 12345678.0, wind_speed=math.nan),
    ]
    cards_df = build_cards(valid_readings(make_df(spark, rows)))
    columns = [
        "temp_label",
        "humidity_label",
        "wind_speed_label",
        "wind_deg_label",
        "sunrise_label",
    ]
    assert collect_sorted(cards_df, "id", *columns) == [
        (1, "21.5°C", None, "3.0 m/s", "0°", "00:00"),
        (2, "12345678.0°C", None, None, None, None),
    ]


def test_late_arriving_reading_updates_mean_but_not_latest_value(spark):
    rows = [
        reading(1, at(10), 10.004),
        reading(1, at(20), math.nan),
        reading(1, at(0), -10.016),
    ]
    summary_df = labelled_summary(valid_readings(make_df(spark, rows)))
    assert collect_sorted(summary_df) == [
        (1, 3, at(0), at(20), None, -0.01, "Avg Temp: -0.01°C")
    ]


def test_chart_is_sorted_by_station_and_point_number(spark):
    rows = [
        reading(station_id, at(hours=7 * step), 1.0)
        for step in range(20, 0, -1)
        for station_id in (2, 1)
    ]
    history_df = valid_readings(make_df(spark, rows).repartition(3))
    points = [(row.id, row.point_no) for row in temperature_chart(history_df).collect()]
    assert points == [
        (station_id, point) for station_id in (1, 2) for point in range(1, 21)
    ]
    single_city_df = temperature_chart(history_df.where("id = 1"), by=())
    assert [row.point_no for row in single_city_df.collect()] == list(range(1, 21))
