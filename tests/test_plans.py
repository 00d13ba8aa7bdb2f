"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from aneroid.plans.catalog import named_queries

QUERIES = named_queries()


def _executed_plan(spark, data_dir: str, name: str) -> str:
    return (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


def test_flattening_parses_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = _executed_plan(spark, sample_dir, "project_flat")
    assert plan.count("from_json(StructField(documents") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_summary_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = _executed_plan(spark, sample_dir, "dashboard_summary")
    assert "ReadSchema: struct<id:bigint,dt:string,temp_celsius:float>" in plan
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Sort" not in plan
    )
    assert plan.count("RLIKE") == 1


def test_range_filters_are_pushed_down_to_parquet_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(temp_celsius,-90.0)" in _executed_plan(
        spark, sample_dir, "derived_measures"
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        _executed_plan(spark, sample_dir, "dedup_last_write"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "temperature_spikes",
        "time_weighted_mean",
        "rolling_day_temperature",
        "resample_hourly",
        "pressure_tendency",
        "weather_at_time",
    ],
)
def test_first_shuffle_partitions_by_station_and_time_bucket(spark, sample_dir, name):
    lines = _executed_plan(spark, sample_dir, name).splitlines()
    first_shuffle = next(
        line for line in reversed(lines) if "Exchange hashpartitioning" in line
    )
    assert re.search(
        r"hashpartitioning\(\w+#\d+L?, (_day|period|_second)#", first_shuffle
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "neighbour_check",
        "neighbour_correlation",
        "precipitation_systems",
        "temperature_at_point",
    ],
)
def test_spatial_queries_use_equi_joins_before_and_after_checkpoints(
    spark, empty_dir, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, *args)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    plans.append(_executed_plan(spark, empty_dir, name))
    assert any("Join" in plan for plan in plans)
    assert not re.search("CartesianProduct|NestedLoop", "".join(plans))


def test_weather_at_time_uses_salted_join_key(spark, sample_dir):
    assert re.search(
        r"Join \[station_id.*pmod\(xxhash64",
        _executed_plan(spark, sample_dir, "weather_at_time"),
    )
