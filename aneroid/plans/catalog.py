"""Discovery of the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from aneroid.plans import (
    audits,
    climate,
    dashboard,
    learning,
    live,
    pipeline,
    places,
    stages,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (pipeline, dashboard, live, audits, climate, places, learning, stages)


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the reference DuckDB statement for each query expressible in SQL, keyed by name.

    The statements read views named after the tables and favour readability over speed. They share
    the definitions in ``sql/shared/inputs.sql`` and require the session time zone to be UTC.
    """
    sql_dir = resources.files(__package__) / "sql"
    shared_sql = (sql_dir / "shared" / "inputs.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
