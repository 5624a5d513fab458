"""Daily station weather to an hourly weather table with a heat index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.formulas import diurnal_temperature, heat_index_c, round_half_even
from wattline.functions.times import hour_grid
from wattline.operators.ordered import forward_fill, interpolate_linear
from wattline.sources.tables import WEATHER_DAILY, read_table
from wattline.sources.weather import current_weather
from wattline.streaming.tables import write_partitions

INTERPOLATED = ("humidity", "precip", "windspeed", "uvindex")
WEATHER_HOURLY_COLUMNS = ("station_id", "ts", "temp", "humidity", "precip", "windspeed", "uvindex",
                          "conditions", "heat_index")


def upsample_weather(daily: DataFrame) -> DataFrame:
    """Hourly grid per station from its first day 00:00 to its last day 23:00.

    Each day's values sit at 00:00; humidity, precipitation, wind and UV
    are interpolated by position (trailing values carried, leading ones
    null); ``conditions`` is carried forward; temperature follows the
    diurnal curve of the day's own extremes.  Numbers round half-even to 2
    decimals and the heat index uses the rounded temperature and humidity.
    """
    ext = daily.groupBy("station_id").agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi"))
    grid = ext.select("station_id", "lo", F.explode(hour_grid(
        F.col("lo").cast("timestamp_ntz"),
        F.timestamp_add("HOUR", F.lit(23), F.col("hi").cast("timestamp_ntz")))).alias("ts"))
    grid = grid.withColumns({
        "obs_date": F.to_date("ts"),
        "pos": F.timestamp_diff("HOUR", F.col("lo").cast("timestamp_ntz"), F.col("ts")),
        "at_midnight": F.hour("ts") == 0,
    })
    day_vals = daily.select("station_id", "obs_date", "tempmin", "tempmax", *INTERPOLATED, "conditions")
    joined = grid.join(day_vals, ["station_id", "obs_date"], "left")
    joined = joined.withColumns({c: F.when(F.col("at_midnight"), F.col(c)) for c in (*INTERPOLATED, "conditions")})
    filled = interpolate_linear(joined, ["station_id"], INTERPOLATED, pos_col="pos")
    filled = forward_fill(filled, ["station_id"], "pos", ["conditions"])
    rounded = filled.withColumns({
        "temp": round_half_even(diurnal_temperature("tempmin", "tempmax", F.hour("ts")), 2),
        **{c: round_half_even(c, 2) for c in INTERPOLATED},
    })
    return rounded.withColumn("heat_index", heat_index_c("temp", "humidity")).select(*WEATHER_HOURLY_COLUMNS)


def prepare_weather_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly weather with heat index for every station of the landed table."""
    daily = current_weather(read_table(spark, base_dir, WEATHER_DAILY), "essential")
    return upsample_weather(daily)


def write_weather_hourly(hourly: DataFrame, path: str) -> None:
    """Write the hourly weather table, one folder per station."""
    write_partitions(hourly, path, "station_id")
