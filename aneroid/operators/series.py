"""Window operations on time series that may be too large for a single task.

Partitioning a window by station alone would put a high-volume station's entire history in one
task. These operators partition by station and day (at most 86,400 readings) and handle day
boundaries with one summary row per day or by replicating boundary rows into adjacent days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions.times import DAY, period_number, seconds_between


class MergeableAggregate(NamedTuple):
    """An aggregate that can also merge its partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    merge: Callable[[str], Column]
    value: Column


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    df: DataFrame,
    *,
    earlier: Mapping[str, MergeableAggregate] | None = None,
    later: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
    by: Sequence[str] = ("id",),
    order: str = "observed_at",
    block: Column | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding (``earlier``), following (``later``) or all rows of a series.

    An aggregate over no rows is null. ``order`` must be unique within a series. ``block`` splits
    the series into bounded partitions and must be non-decreasing in ``order``; it defaults to
    the day. Each block gets one seed row carrying the aggregates from the other blocks.

    ``in_order`` range-partitions by block, so the result is also sorted with no extra shuffle.
    """
    earlier, later, overall = earlier or {}, later or {}, overall or {}
    aggregates = {**earlier, **later, **overall}
    block = period_number(order, DAY) if block is None else block
    values_df = df.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggregates.items()}}
    )

    series_window = Window.partitionBy(*by)
    cross_block_windows = {
        **dict.fromkeys(earlier, _preceding_rows(series_window.orderBy("_block"))),
        **dict.fromkeys(
            later, _preceding_rows(series_window.orderBy(F.desc("_block")))
        ),
        **dict.fromkeys(overall, series_window),
    }
    seed_rows = (
        values_df.groupBy(*by, "_block")
        .agg(*[agg.merge(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(
            {
                name: aggregates[name].merge(name).over(w)
                for name, w in cross_block_windows.items()
            }
        )
        .withColumn("_seed", F.lit(True))
    )

    block_window = Window.partitionBy(*by, "_block")
    preceding_window = _preceding_rows(block_window.orderBy(F.desc("_seed"), order))
    following_window = _preceding_rows(
        block_window.orderBy(F.desc("_seed"), F.desc(order))
    )
    result_cols = {
        **{
            name: agg.merge(name).over(preceding_window)
            for name, agg in earlier.items()
        },
        **{name: agg.merge(name).over(following_window) for name, agg in later.items()},
        **{
            name: F.max(F.when(F.col("_seed"), F.col(name))).over(block_window)
            for name in overall
        },
    }
    seeded_df = values_df.withColumn("_seed", F.lit(False)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    if in_order:
        seeded_df = seeded_df.repartitionByRange(*by, "_block")
    result_df = seeded_df.withColumns(result_cols).where(~F.col("_seed"))
    return (result_df.orderBy(*by, "_block", order) if in_order else result_df).drop(
        "_seed", "_block"
    )


def overlapping_days(epoch_second: Column, back: int = 0, ahead: int = 0) -> Column:
    """Return the days that contain ``epoch_second`` when padded by ``back`` and ``ahead`` seconds."""
    return F.sequence(
        F.floor((epoch_second - ahead) / DAY), F.floor((epoch_second + back) / DAY)
    )


def with_bounded_window(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    time: str = "observed_at",
) -> DataFrame:
    """Add per-station window columns with ``back`` seconds of lookback and ``ahead`` of lookahead.

    The window passed to ``build_columns`` is ordered by epoch seconds. It contains every row
    within those bounds and possibly some outside them, so callers must check the time difference.
    """
    epoch_second = F.col("_second")
    return (
        df.withColumn("_second", F.unix_seconds(time))
        .withColumn("_day", F.explode(overlapping_days(epoch_second, back, ahead)))
        .withColumns(
            dict(build_columns(Window.partitionBy("id", "_day").orderBy(epoch_second)))
        )
        .where(F.floor(epoch_second / DAY) == F.col("_day"))
        .drop("_second", "_day")
    )


def merge_spans(
    spans: DataFrame, by: Sequence[str], merge_condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge adjacent ``(first_at, last_at, n_readings)`` spans within each ``by`` group.

    ``merge_condition`` determines whether a span continues the preceding one, which is available
    as the ``previous`` struct. ``extra_aggs`` are additional aggregates over the merged spans.
    """
    ordered_window = Window.partitionBy(*by).orderBy("first_at")
    new_span_flag = F.when(
        F.col("previous").isNotNull() & merge_condition, 0
    ).otherwise(1)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn(
            "previous", F.lag(F.struct(*spans.columns)).over(ordered_window)
        )
        .withColumn("_span", F.sum(new_span_flag).over(cumulative_window))
        .groupBy(*by, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_readings").alias("n_readings"),
            *extra_aggs,
        )
        .drop("_span")
    )


def find_runs(
    df: DataFrame,
    value_cols: Sequence[str],
    max_gap: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find each station's maximal runs of readings with equal ``value_cols`` (gaps and islands).

    Returns ``id``, those columns, ``first_at``, ``last_at`` and ``n_readings``. A gap of more
    than ``max_gap`` seconds also ends a run, and runs that fail the ``keep`` predicate are dropped.

    Runs are first computed per day. Only a day's first and last runs can cross a day boundary,
    so only those are shuffled to a single task per station.
    """
    keep = F.lit(True) if keep is None else keep
    continues_run = F.col("previous._value").eqNullSafe(F.col("_value"))
    if max_gap is not None:
        continues_run &= seconds_between("previous.last_at", "first_at") <= max_gap
    run_value = F.first("_value").alias("_value")

    day_window = Window.partitionBy("id", "_day").orderBy("first_at")
    initial_spans = df.select(
        "id",
        period_number("observed_at", DAY).alias("_day"),
        F.struct(*value_cols).alias("_value"),
        F.col("observed_at").alias("first_at"),
        F.col("observed_at").alias("last_at"),
        F.lit(1).alias("n_readings"),
    ).withColumn(
        "_at_edge",
        F.lag("first_at").over(day_window).isNull()
        | F.lead("first_at").over(day_window).isNull(),
    )
    daily_runs = merge_spans(
        initial_spans,
        ["id", "_day"],
        continues_run,
        run_value,
        F.max("_at_edge").alias("_edge"),
    )

    salted_runs = daily_runs.where(F.col("_edge") | keep).withColumn(
        "_lane", F.when(~F.col("_edge"), F.col("_day"))
    )
    crosses_day = F.col("previous._day") != F.col("_day")
    return (
        merge_spans(
            salted_runs, ["id", "_lane"], crosses_day & continues_run, run_value
        )
        .where(keep)
        .select("id", "_value.*", "first_at", "last_at", "n_readings")
    )
