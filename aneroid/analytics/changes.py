"""Change tracking for the stored table: overwritten rows, diffs between polls and station history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import is_finite
from aneroid.operators.history import first_per_key
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.readings import valid_readings
from aneroid.operators.series import MergeableAggregate, running_totals, find_runs
from aneroid.schema import FLAT_COLUMNS, STATION_KEY
from aneroid.session import materialize

_VALUE_COLUMNS = [name for name in FLAT_COLUMNS if name not in STATION_KEY]
_STATION_ATTRIBUTES = ["name", "coord_lon", "coord_lat", "timezone"]
_POLLS_PER_BLOCK = 100_000
_POLL_BUCKETS = 1024


def find_overwritten_readings(writes: DataFrame) -> DataFrame:
    """Return the keys written more than once, flagging whether their first and last versions differ.

    When they differ, a dashboard that stayed open shows different values from one opened later.
    """
    keyed_writes = writes.dropna(subset=list(STATION_KEY))
    distinct_writes = first_per_key(keyed_writes, [*STATION_KEY, "seq"], ["pos"])
    value_struct = F.struct(*_VALUE_COLUMNS)
    return (
        distinct_writes.groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("n_writes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by(value_struct, "seq").alias("first"),
            F.max_by(value_struct, "seq").alias("last"),
        )
        .where(F.col("n_writes") > 1)
        .withColumns(
            {
                "first_temp_celsius": F.col("first.temp_celsius"),
                "last_temp_celsius": F.col("last.temp_celsius"),
                "differs": ~F.col("first").eqNullSafe(F.col("last")),
            }
        )
        .drop("first", "last")
    )


def build_change_feed(polls: DataFrame) -> DataFrame:
    """Return the rows added, changed or removed in each poll relative to the previous poll."""
    poll = F.col("poll")
    adjacent_polls = running_totals(
        polls.select("poll").distinct(),
        earlier={"previous_poll": MergeableAggregate(F.max, poll)},
        later={"next_poll": MergeableAggregate(F.min, poll)},
        by=[],
        order="poll",
        block=F.floor(poll / _POLLS_PER_BLOCK),
    )
    salt = F.pmod(F.hash(*STATION_KEY), F.lit(_POLL_BUCKETS))
    rows = skew_safe_join(polls, adjacent_polls, ["poll"], salt).withColumn(
        "row", F.struct(*_VALUE_COLUMNS)
    )
    new_rows = rows.where(F.col("previous_poll").isNotNull()).selectExpr(
        "poll", *STATION_KEY, "row new"
    )
    old_rows = rows.where(F.col("next_poll").isNotNull()).selectExpr(
        "next_poll poll", *STATION_KEY, "row old"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        new_rows.join(old_rows, ["poll", *STATION_KEY], "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "poll",
            *STATION_KEY,
            change_type.alias("change_type"),
            F.col("old.temp_celsius").alias("old_temp_celsius"),
            F.col("new.temp_celsius").alias("new_temp_celsius"),
        )
    )


def build_attribute_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, position and UTC offset."""
    complete_observations = observations.dropna(subset=["name", "timezone"]).where(
        is_finite("coord_lon") & is_finite("coord_lat")
    )
    versions = running_totals(
        materialize(
            find_runs(valid_readings(complete_observations), _STATION_ATTRIBUTES)
        ),
        earlier={"n_earlier": MergeableAggregate(F.sum, F.lit(1))},
        later={"valid_to": MergeableAggregate(F.min, F.col("first_at"))},
        order="first_at",
    )
    return versions.select(
        "id",
        (F.coalesce("n_earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
        *_STATION_ATTRIBUTES,
        F.col("first_at").alias("valid_from"),
        "valid_to",
        "n_readings",
    )
