"""Date filters and an append-only table partitioned by date."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.functions.times import calendar_date, parse_time
from aneroid.schema import DATE, build_struct
from aneroid.sources import folders

# Dates as yyyy-MM-dd strings, with None for null dates. Strings are used because Python's date
# type cannot represent the out-of-range years that bad records may contain.
Dates = Collection[str | None]


def distinct_dates(df: DataFrame, date_col: Column) -> Dates:
    """Collect the distinct values of ``date_col``. Result size depends on the date range, not the row count."""
    distinct_df = df.select(date_col.alias("day")).distinct()
    return {
        row.day for row in distinct_df.select(F.col("day").cast("string")).collect()
    }


def obs_date_in(dates: Dates) -> Column:
    """Build a predicate that checks whether ``obs_date`` is in ``dates``."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    # Parquet filters miss the days skipped in October 1582. Adding 0 prevents predicate pushdown.
    column = "obs_date + 0" if "1582-10" in literals else "obs_date"
    predicate = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return (predicate | F.col("obs_date").isNull()) if None in dates else predicate


def filter_by_dates(df: DataFrame, dates: Dates) -> DataFrame:
    """Keep rows whose ``dt`` starts with one of ``dates``, using a filter that supports pushdown."""
    predicates = [f"dt LIKE '{day} %'" for day in sorted(filter(None, dates))]
    return df.where(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class DatePartitionedTable:
    """Flattened rows partitioned by the UTC date of ``dt``, so each date can be read independently."""

    path: str
    schema: StructType

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing to avoid small or skewed files."""
        dated_df = df.select(
            *self.schema.names, calendar_date(parse_time("dt")).alias("obs_date")
        )
        dated_df.hint("rebalance", "obs_date").write.mode("append").partitionBy(
            "obs_date"
        ).parquet(self.path)

    def scan(self, spark: SparkSession, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing the other partitions."""
        partition_paths = folders.glob_paths(
            spark, f"{self.path}/{folders.partition_pattern('obs_date', dates)}"
        )
        df = folders.read_partitions(
            spark, self.path, partition_paths, build_struct(self.schema, obs_date=DATE)
        )
        return df.select(*self.schema.names)

    def scan_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        spark = df.sparkSession
        if not folders.exists(spark, self.path):
            return folders.empty_df(spark, self.schema)
        return self.scan(spark, distinct_dates(df, calendar_date(parse_time("dt"))))
