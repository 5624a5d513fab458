"""Resampling 15-minute channels to a dense hourly (or daily) grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import floor_hour, hour_grid


def dense_hours(df: DataFrame, keys: Sequence[str], ts_col: str = "ts") -> DataFrame:
    """Every hour from each key's first to last ``ts`` (both floored)."""
    ext = df.groupBy(*keys).agg(F.min(floor_hour(ts_col)).alias("lo"), F.max(floor_hour(ts_col)).alias("hi"))
    return ext.select(*keys, F.explode(hour_grid("lo", "hi")).alias("ts"))


def resample_hourly(current: DataFrame, catalog=ch.UNIT_CATALOG) -> DataFrame:
    """Hourly value of every site channel on a dense grid.

    Channels whose unit is additive (kWh, m3 - not m3/h) sum the hour's
    non-null values (0 for an empty or all-null hour); others take the mean
    of non-null values (null when none).  One map-side-combined aggregate
    per (site, channel, hour) feeds both the grid extents and the values, so
    a site with a third of all rows still shuffles one row per channel-hour;
    the unit rule is a function of the channel name, evaluated on the grid.
    """
    hourly = current.groupBy("site_code", "channel", floor_hour("ts").alias("ts")).agg(
        F.sum("value").alias("s"), F.avg("value").alias("m"))
    ext = hourly.groupBy("site_code", "channel").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = ext.select("site_code", "channel", F.explode(hour_grid("lo", "hi")).alias("ts"))
    additive = F.coalesce(ch.channel_unit("channel", catalog).isin(*ch.ADDITIVE_UNITS), F.lit(False))
    out = grid.join(hourly, ["site_code", "channel", "ts"], "left").withColumn("additive", additive)
    return out.select("site_code", "channel", "ts",
                      F.when(F.col("additive"), F.coalesce("s", F.lit(0.0))).otherwise(F.col("m")).alias("value"),
                      "additive")
