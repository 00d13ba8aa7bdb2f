"""Test data builders. All stations, readings and messages are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aneroid.schema import OBSERVATION_SCHEMA, STATION_SCHEMA

START = datetime(2024, 4, 1, tzinfo=timezone.utc)


def at(seconds: float = 0, *, hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours, seconds=seconds)


def dt(timestamp: datetime) -> str:
    """Format a timestamp for the ``dt`` column."""
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def reading(
    station: int | None, timestamp: datetime | str | None, celsius=None, **values
) -> dict:
    """Build a flattened observation row. Unspecified columns are null."""
    dt_str = dt(timestamp) if isinstance(timestamp, datetime) else timestamp
    return {"id": station, "dt": dt_str, "temp_celsius": celsius, **values}


def station(station_id: int, lat: float | None, lon: float | None, **values) -> dict:
    """Build a station row."""
    return {
        "id": station_id,
        "name": f"s{station_id}",
        "coord_lat": lat,
        "coord_lon": lon,
        **values,
    }


def document(
    station_id: int | None = 1, time="2024-04-01 12:00:00", temp=295.37, **overrides
) -> dict:
    """Build a complete weather document, applying ``overrides`` to its top-level fields."""
    return {
        "coord": {"lon": -8.0, "lat": 31.5},
        "weather": [
            {"id": 800, "main": "Clear", "description": "open sky", "icon": "01d"}
        ],
        "base": "stations",
        "main": {"temp": temp, "feels_like": 294.5, "pressure": 1018, "humidity": 35},
        "visibility": 10000,
        "wind": {"speed": 2.125, "deg": 310},
        "clouds": {"all": 0},
        "dt": dt(time) if isinstance(time, datetime) else time,
        "sys": {"country": "XA", "sunrise": 1711953060, "sunset": 1711997940},
        "timezone": 3600,
        "id": station_id,
        "name": "Testville",
        "cod": 200,
        **overrides,
    }


def message(
    seq: int, value: dict | bytes | None, received_at: datetime = START
) -> dict:
    """Build a topic message row."""
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    topic_position = {"topic_partition": 0, "topic_offset": seq}
    return {"seq": seq, **topic_position, "received_at": received_at, "value": encoded}


def response(
    seq: int, body: dict | str | None, fetched_at: datetime = START, **values
) -> dict:
    """Build a raw API response row."""
    body_text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    request_metadata = {
        "seq": seq,
        "station_id": 1,
        "attempt": 1,
        "fetched_at": fetched_at,
    }
    return {**request_metadata, "body": body_text, **values}


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = OBSERVATION_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_station_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the station schema."""
    return make_df(spark, rows, STATION_SCHEMA)


def land_parquet(
    folder: Path, rows: Iterable[dict] | pa.Table, schema: StructType | None = None
) -> str:
    """Write one Parquet file atomically, as streaming sources require, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    name = uuid.uuid4().hex
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow_table(rows, schema),
        folder / f".{name}",
    )
    (folder / f".{name}").rename(folder / f"{name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
