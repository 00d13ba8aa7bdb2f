"""Tests that compare named queries with their reference SQL."""

from __future__ import annotations

import pytest

from aneroid.plans import learning, live, places, stages
from aneroid.plans.catalog import expected_sql, named_queries
from tests.comparison import assert_matches_sql

QUERIES = named_queries()
SQL = expected_sql()
ORDERED_REPLAY_QUERIES = {
    "live_table_chart",
    "live_summary_updates",
    "bounded_history_report",
    "stream_settled_readings",
}


def _query_names_in(*modules) -> list[str]:
    module_names = {module.__name__ for module in modules}
    return [name for name, query in QUERIES.items() if query.__module__ in module_names]


def test_every_sql_statement_has_a_documented_query():
    assert set(SQL) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), SQL[name], sample_dir)


# test_streaming.py checks the remaining streaming jobs against the edge-case tables, batch by batch.
@pytest.mark.parametrize(
    "name",
    sorted(set(SQL) - set(_query_names_in(stages, live)) | ORDERED_REPLAY_QUERIES),
)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        *_query_names_in(learning, places),
        "responses_to_dashboard",
        "single_city_summary",
        "dashboard_live_summary",
        "ingest_progress_log",
        "ingest_dead_letters",
        "redrive_dead_letters",
        "stations_in_sql",
        *sorted(ORDERED_REPLAY_QUERIES),
        "archive_old_observations",
        "country_day_rollup",
        "clipped_mean_temperature",
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
