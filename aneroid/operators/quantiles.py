"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` buffers all of a group's values in one task's memory. This module uses a
per-group histogram to locate the few bins containing the target ranks, and sorts only those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BINS_PER_E_FOLD = 32


def value_bin(value_col: str) -> Column:
    """Return a bin index that is monotonic in the value. Log scaling keeps the bin count small."""
    magnitude = F.floor(F.log1p(F.abs(value_col)) * _BINS_PER_E_FOLD)
    return F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude)


def _count_before(count_col: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(count_col).over(cumulative_window) - F.col(count_col)


def _contains_rank(rank: Column, start_col: str, count_col: str) -> Column:
    return (F.col(start_col) <= rank) & (rank < F.col(start_col) + F.col(count_col))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``n_values`` and one column per entry in ``quantiles`` for each ``by`` group.

    Quantile q of n sorted values lies at position ``q * (n - 1)``, interpolated linearly. Values
    must be finite or null; nulls are skipped. ``weight_col`` is an optional frequency weight.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).cast("double").alias("_value"))
        .agg(F.sum(F.col(weight_col) if weight_col else F.lit(1)).alias("_count"))
        .withColumn("_bin", value_bin("_value"))
    )
    positions = {name: (F.col("n_values") - 1) * q for name, q in quantiles.items()}
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*by)
    bin_key = [*by, "_bin"]
    target_bins = (
        value_counts.groupBy(*bin_key)
        .agg(F.sum("_count").alias("_bin_count"))
        .withColumn(
            "_bin_rank", _count_before("_bin_count", group_window.orderBy("_bin"))
        )
        .withColumn("n_values", F.sum("_bin_count").over(group_window))
        .where(
            reduce(
                or_,
                [
                    _contains_rank(rank, "_bin_rank", "_bin_count")
                    for rank in target_ranks
                ],
            )
        )
        .select(F.struct(*bin_key).alias("_wanted"), "_bin_rank", "n_values")
    )
    join_condition = reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"_wanted.{name}")) for name in bin_key]
    )
    rank_in_bin = _count_before(
        "_count", Window.partitionBy(*bin_key).orderBy("_value")
    )
    ranked_df = value_counts.join(target_bins, join_condition).withColumn(
        "_rank", F.col("_bin_rank") + rank_in_bin
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(_contains_rank(rank, "_rank", "_count"), F.col("_value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked_df.groupBy(*by, "n_values").agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )
