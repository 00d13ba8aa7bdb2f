"""Rain and snow totals, parsed from raw messages because the stored table has no columns for them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.times import calendar_date, hour_start
from aneroid.operators.history import first_per_key
from aneroid.operators.ingest import parse_messages
from aneroid.operators.readings import valid_readings
from aneroid.schema import DOUBLE, build_struct

# "1h" is the upstream service's field for precipitation in the past hour, in millimetres.
_PRECIPITATION_SCHEMA = build_struct(**{"1h": DOUBLE})


def _precipitation_mm(column_name: str) -> Column:
    amount = F.col(column_name)["1h"]
    return (
        F.when((amount > 0) & (amount < math.inf), amount)
        .otherwise(0.0)
        .alias(column_name)
    )


def compute_daily_totals(messages: DataFrame) -> DataFrame:
    """Sum rain and snow per station and UTC date, deduplicating to the latest message per hour.

    More frequent polling therefore does not inflate the totals. Missing, wrongly typed, negative or
    non-finite amounts count as 0, and hours without a message are not imputed.
    """
    parsed = parse_messages(
        messages, "id", "dt", rain=_PRECIPITATION_SCHEMA, snow=_PRECIPITATION_SCHEMA
    ).select("seq", "document.*")
    amounts = valid_readings(parsed.where(F.col("id").isNotNull())).select(
        "id", "observed_at", "seq", _precipitation_mm("rain"), _precipitation_mm("snow")
    )
    latest_per_hour = first_per_key(
        amounts.withColumn("hour_start", hour_start("observed_at")),
        ["id", "hour_start"],
        [F.desc("observed_at"), F.desc("seq")],
    )
    total_mm = F.col("rain") + F.col("snow")
    return latest_per_hour.groupBy(
        "id", calendar_date("hour_start").alias("obs_date")
    ).agg(
        F.count("*").alias("n_hours"),
        F.sum("rain").alias("rain_mm"),
        F.sum("snow").alias("snow_mm"),
        F.count_if(total_mm > 0).alias("wet_hours"),
        F.max(total_mm).alias("peak_hour_mm"),
    )
