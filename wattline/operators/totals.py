"""Row-wise totals over channels: by unit, by zone, and per-meter power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import floor_hour


def unit_totals(named: DataFrame) -> DataFrame:
    """Per site, time and unit: sum of non-main channels with that unit.

    Units are matched as whole tokens, so kW never mixes with kWh nor m3
    with m3/h.  Nulls are skipped; an all-null total is 0.
    """
    rows = named.where(F.col("unit").isNotNull() & ~F.col("meter").contains("General"))
    return rows.groupBy("site_code", "ts", "unit").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count("*").alias("channels"))


def zone_totals(named: DataFrame) -> DataFrame:
    """Hourly energy per zone ``Z<n>`` and the share of its AC meters."""
    power = (named.where(F.col("measure") == "Active Power")
             .withColumn("zone", ch.zone_of("meter"))
             .where(F.col("zone").isNotNull())
             .withColumns({"kwh": F.col("value") * F.lit(ch.INTERVAL_HOURS),
                           "is_ac": ch.has_word("meter", "AC"),
                           "hour": floor_hour("ts")}))
    return power.groupBy("site_code", "zone", F.col("hour").alias("ts")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("zone_kwh"),
        F.coalesce(F.sum(F.when(F.col("is_ac"), F.col("kwh"))), F.lit(0.0)).alias("ac_kwh"),
        F.count_distinct("meter").alias("meters"))


def apparent_power(named: DataFrame) -> DataFrame:
    """Interval energy and apparent power of each meter.

    Active Power and Power Factor of the same meter and time meet in one
    aggregate (no self-join): ``kva = kw / |pf|``, null when pf is 0/null.
    """
    rows = named.where(F.col("measure").isin("Active Power", "Power Factor"))
    per = rows.groupBy("site_code", "meter", "ts").agg(
        F.count_if(F.col("measure") == "Active Power").alias("n_kw"),
        F.max_by(F.col("value"), F.when(F.col("measure") == "Active Power", F.col("channel"))).alias("kw"),
        F.max_by(F.abs("value"), F.when(F.col("measure") == "Power Factor", F.col("channel"))).alias("pf"))
    return (per.where(F.col("n_kw") > 0)
            .select("site_code", "meter", "ts", "kw",
                    (F.col("kw") * F.lit(ch.INTERVAL_HOURS)).alias("kwh"), "pf",
                    F.try_divide(F.col("kw"), F.nullif(F.col("pf"), F.lit(0.0))).alias("kva")))
