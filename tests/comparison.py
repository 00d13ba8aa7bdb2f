"""Comparing a query's rows with those that DuckDB gets from plain SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aneroid.sources.datasets import TABLES, table_path

TOLERANCE = 1e-9


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """A connection with one view per table of the data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(table_path(str(data_dir), table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return pa.string() if pa.types.is_large_string(kind) else kind


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    columns = [
        table[name].cast(_normalize_type(table[name].type)).to_pylist()
        for name in names
    ]
    exact_first = sorted(
        range(len(names)), key=lambda i: pa.types.is_float64(table[names[i]].type)
    )

    def sortable(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, round(value, 6) if isinstance(value, float) else value)

    return sorted(
        zip(*columns), key=lambda row: [sortable(row[i]) for i in exact_first]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows in any order; doubles may differ in their last digits."""
    types = [
        {f.name: _normalize_type(f.type) for f in table.schema}
        for table in (actual, expected)
    ]
    assert types[0] == types[1]
    assert actual.num_rows == expected.num_rows
    names = actual.column_names
    for got, wanted in zip(_sorted_rows(actual, names), _sorted_rows(expected, names)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{names}\n   got {got}\nwanted {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """``actual`` holds just what ``sql`` gives over the data folder."""
    assert_same_table(
        actual.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
