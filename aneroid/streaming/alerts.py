"""Frost alerts with hysteresis to prevent flapping and duplicate alerts.

An alert opens at the frost threshold and clears only at a higher thaw threshold. Writes must arrive
in increasing ``seq`` order. A reading is accepted only if its event time is later than that of all
previous readings from its station, so late, corrected and duplicate rows are ignored.

The logic is sequential per station, but uses running aggregates so that a high-volume station can
be split across tasks. Each station's previous state is added to the micro-batch as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.operators.readings import temperature_readings
from aneroid.operators.series import MergeableAggregate, running_totals
from aneroid.schema import FLOAT, LONG, TIMESTAMP, build_struct
from aneroid.session import cached
from aneroid.sources.snapshots import SnapshotTable
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.runner import RETAINED_VERSIONS, Job, for_each_batch

_MIN_SEQ = -(2**63)
_ALERT_SCHEMA = build_struct(
    id=LONG,
    opened_at=TIMESTAMP,
    cleared_at=TIMESTAMP,
    n_readings=LONG,
    min_celsius=FLOAT,
    batch_id=LONG,
)
# Per-station state: the time of the last accepted reading and the open alert, if any.
_STATE_SCHEMA = build_struct(
    id=LONG, observed_at=TIMESTAMP, frozen_at=TIMESTAMP, weight=LONG, temp_celsius=FLOAT
)


def alert_table(folder: str) -> KeyedTable:
    """Return the alert table, with one row per alert. ``cleared_at`` is null while an alert is open."""
    return KeyedTable(
        f"{folder}/alerts",
        _ALERT_SCHEMA,
        ["id", "opened_at"],
        version="batch_id",
        time="opened_at",
    )


def _drop_out_of_order(df: DataFrame) -> DataFrame:
    """Drop rows that arrived after a row from the same station with an equal or later event time."""
    value_columns = ["frozen_at", "weight", "temp_celsius"]
    deduplicated_df = df.groupBy("id", "observed_at").agg(
        F.min("seq").alias("seq"),
        *[F.min_by(name, "seq").alias(name) for name in value_columns],
    )
    min_seq_aggregate = {"overtaken_by": MergeableAggregate(F.min, F.col("seq"))}
    return running_totals(deduplicated_df, later=min_seq_aggregate).where(
        F.col("overtaken_by").isNull() | (F.col("seq") < F.col("overtaken_by"))
    )


def _segment_by_thaw(accepted_df: DataFrame, is_thawed: Column) -> DataFrame:
    """Split each series after every thaw and aggregate the segments. Each contains at most one alert."""
    totals_df = running_totals(
        accepted_df,
        earlier={
            "last_thaw": MergeableAggregate(
                F.max, F.when(is_thawed, F.col("observed_at"))
            ),
            "n_before": MergeableAggregate(F.sum, F.col("weight")),
        },
    )
    n_before = F.coalesce("n_before", F.lit(0))
    n_before_frost = F.min(F.when(F.col("frozen_at").isNotNull(), n_before))
    n_before_thaw = F.max(
        F.when(is_thawed, n_before).otherwise(n_before + F.col("weight"))
    )
    return totals_df.groupBy("id", "last_thaw").agg(
        F.min("frozen_at").alias("opened_at"),
        F.max(F.when(is_thawed, F.col("observed_at"))).alias("cleared_at"),
        (n_before_thaw - n_before_frost).alias("n_readings"),
        F.min("temp_celsius").alias("min_celsius"),
        F.max("observed_at").alias("observed_at"),
        (F.max("seq") > _MIN_SEQ).alias("changed"),
    )


def _build_next_state(segments_df: DataFrame) -> DataFrame:
    is_open = F.col("opened_at").isNotNull() & F.col("cleared_at").isNull()
    state_to_alert_columns = {
        "frozen_at": "opened_at",
        "weight": "n_readings",
        "temp_celsius": "min_celsius",
    }
    return segments_df.groupBy("id").agg(
        F.max("observed_at").alias("observed_at"),
        *[
            F.max(F.when(is_open, F.col(source))).alias(target)
            for target, source in state_to_alert_columns.items()
        ],
    )


def start_frost_alerts(
    writes: DataFrame,
    folder: str,
    every: float | None = None,
    open_at: float = 0.0,
    clear_at: float = 2.0,
) -> Job:
    """Start a job that opens alerts at or below ``open_at`` Celsius and clears them at or above ``clear_at``."""
    if clear_at <= open_at:
        raise ValueError("clear_at must be above open_at")
    alerts = alert_table(folder)
    state_table = SnapshotTable(
        f"{folder}/stations", _STATE_SCHEMA, keep=RETAINED_VERSIONS
    )
    valid_df = temperature_readings(
        writes.where((F.col("pos") == 0) & F.col("id").isNotNull())
    )
    readings_df = valid_df.select(
        "id",
        "observed_at",
        F.when(F.col("temp_celsius") <= open_at, F.col("observed_at")).alias(
            "frozen_at"
        ),
        F.lit(1).alias("weight"),
        "temp_celsius",
        "seq",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = state_table.read(batch_df.sparkSession, before=batch_id)
        series_df = batch_df.unionByName(
            previous_state_df.withColumn("seq", F.lit(_MIN_SEQ))
        )
        with (
            cached(_drop_out_of_order(series_df)) as accepted_df,
            cached(
                _segment_by_thaw(accepted_df, F.col("temp_celsius") >= clear_at)
            ) as segments_df,
        ):
            changed_alerts_df = segments_df.where(
                F.col("changed") & F.col("opened_at").isNotNull()
            )
            alerts.upsert(
                changed_alerts_df.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            state_table.publish(_build_next_state(segments_df), version=batch_id)

    return for_each_batch(
        readings_df, process_batch, f"{folder}/progress", every, compacts=[alerts]
    )
