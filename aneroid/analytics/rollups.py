"""Aggregations of readings by hour, day, country, grid cell and wind direction.

All of these use partial aggregation before the shuffle, so high-volume stations do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions.geo import has_position
from aneroid.functions.measures import is_plausible, plausible_or_null
from aneroid.functions.times import calendar_date, hour_start, format_local_time
from aneroid.operators.readings import valid_readings, temperature_readings

DEGREE_DAY_BASE = 18
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
# Exclusive upper speed bound of each wind class, in m/s.
WIND_CLASSES = {"calm": 0.5, "light": 4, "moderate": 8, "strong": float("inf")}

# A net wind speed below this value (m/s) is rounding error and has no direction.
_WIND_SPEED_EPSILON = 1e-6


def local_date() -> Column:
    """Return a reading's date in its station's time zone."""
    return calendar_date("observed_at", F.col("timezone")).alias("local_date")


def _obs_date() -> Column:
    return calendar_date("observed_at").alias("obs_date")


def _min_temp_with_time() -> Column:
    return F.min(F.struct("celsius", "observed_at"))


def _negated_max_temp_with_time() -> Column:
    """Return an aggregate of the negated maximum temperature and the earliest time it was observed."""
    return F.min(F.struct((-F.col("celsius")).alias("negated"), "observed_at"))


def hourly(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity, pressure, peak wind and most frequent condition by station and hour."""
    celsius = plausible_or_null("temp_celsius")
    return (
        valid_readings(observations)
        .groupBy("id", hour_start("observed_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(celsius).alias("avg_celsius"),
            F.min(celsius).alias("min_celsius"),
            F.max(celsius).alias("max_celsius"),
            F.avg(plausible_or_null("humidity")).alias("avg_humidity"),
            F.avg(plausible_or_null("pressure")).alias("avg_pressure"),
            F.max(plausible_or_null("wind_speed")).alias("max_wind_speed"),
            F.mode("weather_id", deterministic=True).alias("top_weather_id"),
        )
    )


def summarise_local_days(
    observations: DataFrame, base_celsius: float = DEGREE_DAY_BASE
) -> DataFrame:
    """Return temperature extremes, their timestamps and degree days per station and local date."""
    daily = (
        temperature_readings(observations.dropna(subset=["timezone"]))
        .groupBy("id", local_date())
        .agg(
            F.count("*").alias("n_readings"),
            _min_temp_with_time().alias("low"),
            _negated_max_temp_with_time().alias("high"),
        )
    )
    low = F.col("low.celsius")
    high = -F.col("high.negated")
    midpoint = (low + high) / 2
    return daily.select(
        "id",
        "local_date",
        "n_readings",
        low.alias("min_celsius"),
        F.col("low.observed_at").alias("min_at"),
        high.alias("max_celsius"),
        F.col("high.observed_at").alias("max_at"),
        F.greatest(base_celsius - midpoint, F.lit(0.0)).alias("heating_degree_days"),
        F.greatest(midpoint - base_celsius, F.lit(0.0)).alias("cooling_degree_days"),
    )


def get_sun_times(observations: DataFrame) -> DataFrame:
    """Return sunrise, sunset and day length per station and local date; null in polar day or night."""
    required_columns = ["timezone", "sys_sunrise", "sys_sunset"]
    daily = (
        valid_readings(observations.dropna(subset=required_columns))
        .groupBy("id", local_date())
        .agg(
            *[
                F.max_by(F.col(name).cast("long"), "observed_at").alias(name)
                for name in required_columns
            ]
        )
    )
    offset, sunrise, sunset = map(F.col, required_columns)
    columns = {
        "sunrise_local": format_local_time(sunrise + offset),
        "sunset_local": format_local_time(sunset + offset),
        "daylight_seconds": sunset - sunrise,
    }
    return daily.select(
        "id",
        "local_date",
        *[F.when(sunset > sunrise, expr).alias(name) for name, expr in columns.items()],
    )


def rollup_by_country(observations: DataFrame) -> DataFrame:
    """Roll up temperatures by country and day, by country and overall, weighting station-days equally."""
    station_days = (
        temperature_readings(observations)
        .groupBy("id", F.col("sys_country").alias("country"), _obs_date())
        .agg(
            F.count("*").alias("n"),
            F.avg("celsius").alias("mean"),
            F.min("celsius").alias("low"),
            F.max("celsius").alias("high"),
        )
    )
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("obs_date") == 1, "country")
        .otherwise("country_day")
    )
    metrics = {
        "n_stations": F.count_distinct("id"),
        "n_readings": F.sum("n"),
        "avg_celsius": F.avg("mean"),
        "min_celsius": F.min("low"),
        "max_celsius": F.max("high"),
    }
    return (
        station_days.rollup("country", "obs_date")
        .agg(
            level.alias("grouping_level"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .select("grouping_level", "country", "obs_date", *metrics)
    )


def rank_warmest_by_country(
    observations: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` warmest stations per country and day, breaking ties by lowest id."""
    daily_highs = (
        temperature_readings(observations)
        .groupBy("id", _obs_date())
        .agg(_negated_max_temp_with_time().alias("high"))
    )
    rank_window = Window.partitionBy("country", "obs_date").orderBy(
        "high.negated", "id"
    )
    return (
        daily_highs.join(stations.dropna(subset=["country"]), "id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "country",
            "obs_date",
            "place",
            "id",
            "name",
            (-F.col("high.negated")).alias("max_celsius"),
            F.col("high.observed_at").alias("max_at"),
        )
    )


def aggregate_by_grid_cell(observations: DataFrame) -> DataFrame:
    """Return the daily mean temperature per one-degree grid cell, weighting stations equally."""
    cell_lat = F.least(F.floor("coord_lat"), F.lit(89)).cast("int").alias("cell_lat")
    cell_lon = (
        (F.pmod(F.floor("coord_lon") + 180, F.lit(360)) - 180)
        .cast("int")
        .alias("cell_lon")
    )
    return (
        temperature_readings(observations.where(has_position()))
        .groupBy(_obs_date(), cell_lat, cell_lon, "id")
        .agg(F.count("*").alias("n"), F.avg("celsius").alias("mean"))
        .groupBy("obs_date", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n").alias("n_readings"),
            F.avg("mean").alias("avg_celsius"),
        )
    )


def compute_wind_frequencies(observations: DataFrame) -> DataFrame:
    """Compute each station's wind frequencies by compass sector and speed class."""
    speed = F.col("wind_speed")
    speed_class = F.coalesce(
        *[
            F.when(speed < upper_bound, name)
            for name, upper_bound in WIND_CLASSES.items()
        ]
    )
    n_sectors = len(COMPASS_SECTORS)
    sector_index = (
        F.floor(F.col("wind_deg") * n_sectors / 360 + 0.5).cast("int") % n_sectors
    )
    sector = F.when(speed_class == "calm", "calm").otherwise(
        F.lit(list(COMPASS_SECTORS))[sector_index]
    )
    share = F.col("n_readings") / F.sum("n_readings").over(Window.partitionBy("id"))
    return (
        observations.where(is_plausible("wind_speed") & is_plausible("wind_deg"))
        .groupBy("id", sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(F.count("*").alias("n_readings"), F.avg(speed).alias("avg_wind_speed"))
        .select(
            "id",
            "sector",
            "speed_class",
            "n_readings",
            share.alias("share"),
            "avg_wind_speed",
        )
    )


def compute_daily_winds(observations: DataFrame) -> DataFrame:
    """Compute the vector mean wind per station and UTC date, so 350 and 10 degrees average to north.

    ``steadiness`` ranges from 0 (winds cancel out) to 1 (constant direction).
    """
    speed = F.col("wind_speed").cast("double")
    angle = F.radians("wind_deg")
    daily = (
        valid_readings(
            observations.where(is_plausible("wind_speed") & is_plausible("wind_deg"))
        )
        .groupBy("id", _obs_date())
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(speed).alias("avg_wind_speed"),
            F.avg(speed * F.sin(angle)).alias("east"),
            F.avg(speed * F.cos(angle)).alias("north"),
        )
    )
    net_speed = F.hypot("east", "north")
    direction = (F.round(F.degrees(F.atan2("east", "north")), 3) + 360) % 360
    return daily.withColumns(
        {
            "net_wind_speed": net_speed,
            "net_wind_deg": F.when(net_speed >= _WIND_SPEED_EPSILON, direction),
            "steadiness": F.try_divide(net_speed, F.col("avg_wind_speed")),
        }
    ).drop("east", "north")


def compute_day_night_means(observations: DataFrame) -> DataFrame:
    """Compute each station's mean daytime and night-time temperatures, excluding polar day and night."""
    sunrise = F.col("sys_sunrise")
    sunset = F.col("sys_sunset")
    epoch_seconds = F.unix_seconds("observed_at")
    is_day = (sunrise <= epoch_seconds) & (epoch_seconds < sunset)
    return (
        temperature_readings(observations.where(sunset > sunrise))
        .groupBy("id")
        .agg(
            F.count_if(is_day).alias("n_day"),
            F.count_if(~is_day).alias("n_night"),
            F.avg(F.when(is_day, F.col("celsius"))).alias("day_celsius"),
            F.avg(F.when(~is_day, F.col("celsius"))).alias("night_celsius"),
        )
        .withColumn("contrast_celsius", F.col("day_celsius") - F.col("night_celsius"))
    )
