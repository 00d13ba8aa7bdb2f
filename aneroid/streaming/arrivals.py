"""Telling which readings of a stream are new, and which come from a clock that runs ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.times import parse_time, add_seconds


def deduplicate_stream(
    rows: DataFrame, key: Sequence[str], *kept: Column, horizon: int | None = None
) -> DataFrame:
    """A stream, for the ``update`` mode, of each ``key`` with the aggregates ``kept`` of its first batch.

    ``dropDuplicates`` would send all copies of a key to one task; here each task sends one row.
    An aggregate is emitted whenever a batch touches it, so it is new if only one batch ever has.
    With a ``horizon`` the key must include ``observed_at``. Keys that many seconds before the latest
    are then forgotten, and passed over if they come again.

    Do not coalesce the result lightly: a task then asks only for its state's host, and on another
    executor there it has to load the whole state again.
    """
    stamped = rows.withColumn("batch_time", F.current_timestamp())
    if horizon is not None:
        stamped = stamped.withWatermark("observed_at", f"{horizon} seconds")
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return stamped.groupBy(*key).agg(*kept, is_new).where("is_new").drop("is_new")


def exceeds_max_lead(time: Column, max_lead: int | None) -> Column:
    """Whether the time lies over ``max_lead`` seconds after its batch's start; with None, never.

    A replayed batch keeps its first start, and so its verdicts.
    """
    if max_lead is None:
        return F.lit(False)
    return F.nvl(time > add_seconds(F.current_timestamp(), max_lead), F.lit(False))


def drop_future_rows(rows: DataFrame, max_lead: int | None) -> DataFrame:
    """The flat rows whose ``dt`` does not run ahead. The others are counted as the observed ``n_ahead``.

    A watermark follows the latest time of any station and never goes back, so one reading dated
    years ahead would make all others late for good. Keep ``max_lead`` well below the job's horizon.
    """
    if max_lead is None:
        return rows
    judged = rows.withColumn("is_ahead", exceeds_max_lead(parse_time("dt"), max_lead))
    return (
        judged.observe("clocks", F.count_if("is_ahead").alias("n_ahead"))
        .where("NOT is_ahead")
        .drop("is_ahead")
    )
