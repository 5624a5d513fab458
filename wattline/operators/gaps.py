"""Filling the gaps of many channels that share their site's reading times.

A site's *positions* are its distinct reading times, numbered.  Gaps are filled
linearly by position.  No grid of all channels and positions is laid out for a
site: each known value spreads over the positions up to the next one of its
channel, so the work is dealt by site and channel, however large a site is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Position behind every other.
END = 2_000_000_000


def span(first, last):
    """An array of one range of positions, both ends included."""
    return F.array(F.struct(first.cast("int").alias("first"), last.cast("int").alias("last")))


def spread_values(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """The value of every wanted position of every channel: site_code, channel, pos, value, filled.

    ``known`` has non-null values as (site_code, channel, pos, value); ``wanted``
    has one row per channel with ``spans``, the ranges of positions to return.
    Positions before a channel's first value are null, those after the last keep it.
    """
    start = wanted.select("site_code", "channel", F.lit(-1).alias("pos"), F.lit(None).cast("double").alias("value"), "spans")
    rows = known.select("site_code", "channel", "pos", "value").unionByName(start, allowMissingColumns=True)
    ordered = Window.partitionBy("site_code", "channel").orderBy("pos")
    rows = rows.select("site_code", "channel", "pos", "value", F.first("spans").over(ordered).alias("spans"),
                       F.lead("pos", 1, END).over(ordered).alias("next_pos"), F.lead("value").over(ordered).alias("next_value"))
    met = F.filter("spans", lambda s: (s["last"] >= F.col("pos")) & (s["first"] < F.col("next_pos")))
    at = F.flatten(F.transform(met, lambda s: F.sequence(F.greatest(s["first"], "pos"), F.least(s["last"], F.col("next_pos") - 1))))
    between = (F.col("value") + (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("pos"))
               / (F.col("next_pos") - F.col("pos")))
    filled = (F.col("at") > F.col("pos")) & F.col("value").isNotNull()
    return rows.select("site_code", "channel", "pos", "value", "next_pos", "next_value", F.explode(at).alias("at")).select(
        "site_code", "channel", F.col("at").alias("pos"),
        F.when(filled & F.col("next_value").isNotNull(), between).otherwise(F.col("value")).alias("value"), filled.alias("filled"))


def fill_channels(current: DataFrame, positions: DataFrame) -> DataFrame:
    """Every channel of a site at every position of the site, gaps filled: site_code, channel, ts, pos, value, filled.

    ``current`` has one row per site_code, channel and ts; ``positions`` numbers
    the times of each site from 0 in ``pos``.  Both are read more than once.
    """
    ends = positions.groupBy("site_code").agg(F.max("pos").alias("last"))
    wanted = current.select("site_code", "channel").distinct().join(ends, "site_code").select(
        "site_code", "channel", span(F.lit(0), F.col("last")).alias("spans"))
    known = current.where(F.col("value").isNotNull()).join(positions, ["site_code", "ts"])
    return spread_values(known, wanted).join(positions, ["site_code", "pos"])
