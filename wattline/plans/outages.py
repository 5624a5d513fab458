"""Outages of meters, and what gap filling put in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import floor_hour
from wattline.operators.asof import join_as_of
from wattline.operators.gaps import fill_channels
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.site_hourly import DEFAULT_CUTOFF, interval_kwh, site_positions
from wattline.session import materialize
from wattline.sources.meters import current_readings
from wattline.sources.tables import METER_READINGS, read_table

QUARTER_MINUTES = 15
CHANNEL = ["site_code", "channel"]


def _epoch():
    return F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")


def quarter_of(ts):
    """Number of the quarter-hour that a time lies in."""
    return F.floor(F.timestamp_diff("MINUTE", _epoch(), F.col(ts)) / F.lit(QUARTER_MINUTES)).cast("int")


def quarter_start(quarter):
    return F.timestamp_add("MINUTE", F.col(quarter) * F.lit(QUARTER_MINUTES), _epoch())


def missing_runs(current: DataFrame, positions: DataFrame) -> DataFrame:
    """Unbroken runs of quarter-hours without a value, per channel.

    A run lies between two neighbouring values of a channel, or a value and the
    site's first or last position.  ``seen`` numbers the quarter-hours in which the
    site was read at all, so that those of a run follow from its two ends.
    """
    in_order = Window.partitionBy("site_code").orderBy("quarter")
    read = materialize(positions.select("site_code", quarter_of("ts").alias("quarter")).distinct()
                       .withColumn("seen", F.row_number().over(in_order)))
    ends = read.groupBy("site_code").agg(F.min("quarter").alias("first"), F.max("quarter").alias("last"), F.max("seen").alias("all"))
    outside = F.array(F.struct((F.col("first") - 1).alias("quarter"), F.lit(0).alias("seen")),
                      F.struct((F.col("last") + 1).alias("quarter"), (F.col("all") + 1).alias("seen")))
    borders = current.select(*CHANNEL).distinct().join(ends, "site_code").select(*CHANNEL, F.inline(outside))
    known = (current.where("value is not null").select(*CHANNEL, quarter_of("ts").alias("quarter")).distinct()
             .join(read, ["site_code", "quarter"]))
    ordered = Window.partitionBy(*CHANNEL).orderBy("quarter")
    pairs = known.unionByName(borders).select(*CHANNEL, "quarter", "seen", F.lead("quarter").over(ordered).alias("next_quarter"),
                                              F.lead("seen").over(ordered).alias("next_seen"))
    quarters = F.col("next_quarter") - F.col("quarter") - 1
    return pairs.where(quarters > 0).select(
        *CHANNEL, (F.col("quarter") + 1).alias("from_quarter"), (F.col("next_quarter") - 1).alias("to_quarter"),
        quarters.cast("long").alias("quarters"),
        (quarters - (F.col("next_seen") - F.col("seen") - 1)).cast("long").alias("unread_quarters"))


def outages(current: DataFrame, positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every outage of every channel, with the energy and cost filled in for it.

    ``current`` and ``positions`` are read more than once, as by :func:`fill_channels`.
    """
    runs = materialize(missing_runs(current, positions))
    filled = fill_channels(current, positions).where("filled").select(
        *CHANNEL, quarter_of("ts").alias("quarter"), floor_hour("ts").alias("hour"), interval_kwh().alias("kwh"))
    priced = filled.join(prices.select(F.col("ts").alias("hour"), "price1"), "hour", "left").withColumn(
        "cost", F.coalesce(F.col("kwh") * F.col("price1") / F.lit(1000.0), F.lit(0.0)))
    within = join_as_of(priced, runs, CHANNEL, "quarter", "from_quarter", ("from_quarter", "to_quarter"))
    energy = within.where("quarter <= to_quarter").groupBy(*CHANNEL, "from_quarter").agg(
        F.sum("kwh").alias("filled_kwh"), F.sum("cost").alias("filled_cost"))
    return runs.join(energy, [*CHANNEL, "from_quarter"], "left").fillna(0.0, ["filled_kwh", "filled_cost"]).select(
        *CHANNEL, quarter_start("from_quarter").alias("from_ts"), quarter_start("to_quarter").alias("to_ts"),
        "quarters", "unread_quarters", "filled_kwh", "filled_cost")


def meter_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of every meter whose consumption counts, with their estimated energy and cost."""
    raw = read_table(spark, base_dir, METER_READINGS)
    current = materialize(current_readings(raw.where(ch.is_load("channel")), DEFAULT_CUTOFF).select(*CHANNEL, "ts", "value"))
    return outages(current, site_positions(raw), prepare_price_archive(spark, base_dir))
