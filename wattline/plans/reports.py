"""Reports over the hourly site table: costs by day, month and band, peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import day_grid, floor_month, hour_band
from wattline.operators.align import align_tables
from wattline.operators.ordered import log_difference, scale_by_max
from wattline.operators.profile import first_rows
from wattline.plans.models import SubsystemInputs
from wattline.plans.site_hourly import LOADS, SITE_HOURLY_COLUMNS, prepare_site_hourly
from wattline.sources import operations as ops

#: Evaluation period of the savings report: [start, end).
EVAL_START = "2023-06-01"
EVAL_END = "2023-07-01"


def daily_cost(hourly: DataFrame, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """Actual daily cost per site over ``[start, end)`` on a dense day grid.

    Missing days inside a site's first and last day appear with 0 cost and
    0 kWh; ``priced_hours`` counts the hours with a cost.
    """
    rows = hourly.where((F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("ts") < F.lit(end).cast("timestamp_ntz")))
    per_day = rows.groupBy("site_code", F.to_date("ts").alias("day")).agg(
        F.sum(F.coalesce("kwh", F.lit(0.0))).alias("kwh"),
        F.sum(F.coalesce("energy_cost", F.lit(0.0))).alias("energy_cost"),
        F.count("energy_cost").alias("priced_hours"))
    days = (per_day.groupBy("site_code").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select("site_code", F.explode(day_grid("lo", "hi")).alias("day")))
    return (days.join(per_day, ["site_code", "day"], "left")
            .select("site_code", "day", F.coalesce("kwh", F.lit(0.0)).alias("kwh"),
                    F.coalesce("energy_cost", F.lit(0.0)).alias("energy_cost"),
                    F.coalesce("priced_hours", F.lit(0)).cast("bigint").alias("priced_hours")))


def actual_cost_ground_truth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual daily electricity cost of each site over the evaluation period."""
    return daily_cost(prepare_site_hourly(spark, base_dir))


def write_ground_truth(hourly: DataFrame, daily: DataFrame, path: str) -> None:
    """Write the hourly and daily ground-truth tables, by site."""
    hourly.write.mode("overwrite").partitionBy("site_code").parquet(f"{path}/hourly")
    daily.write.mode("overwrite").partitionBy("site_code").parquet(f"{path}/daily")


def monthly_cost(hourly: DataFrame) -> DataFrame:
    """Energy and cost per site and calendar month, with unpriced hours."""
    return hourly.groupBy("site_code", floor_month("ts").alias("month")).agg(
        F.sum(F.coalesce("kwh", F.lit(0.0))).alias("kwh"),
        F.sum(F.coalesce("energy_cost", F.lit(0.0))).alias("energy_cost"),
        F.count("*").alias("hours"), F.count_if(F.col("price_mwh").isNull()).alias("unpriced_hours"))


def monthly_site_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy and cost per site and calendar month."""
    return monthly_cost(prepare_site_hourly(spark, base_dir))


def band_cost_profile(hourly: DataFrame) -> DataFrame:
    """Per site, month and tariff band: energy, cost and average price."""
    priced_kwh = F.sum(F.when(F.col("price_mwh").isNotNull(), F.col("kwh")))
    return (hourly.groupBy("site_code", floor_month("ts").alias("month"), hour_band("ts").alias("band"))
            .agg(F.sum(F.coalesce("kwh", F.lit(0.0))).alias("kwh"),
                 F.sum(F.coalesce("energy_cost", F.lit(0.0))).alias("energy_cost"),
                 priced_kwh.alias("priced_kwh"))
            .select("site_code", "month", "band", "kwh", "energy_cost",
                    F.try_divide(F.col("energy_cost") * F.lit(1000.0),
                                 F.nullif(F.col("priced_kwh"), F.lit(0.0))).alias("avg_price")))


def price_band_cost_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and month, energy, cost and average price by tariff band."""
    return band_cost_profile(prepare_site_hourly(spark, base_dir))


def peak_demand_top_hours(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-consumption hours of each site (a top-n report)."""
    hourly = prepare_site_hourly(spark, base_dir)
    top = first_rows(hourly, ["site_code"], [F.col("kwh").desc_nulls_last(), F.col("ts")], n)
    return top.select("site_code", F.col("rank").cast("int"), "ts", "kwh", "price_mwh")


def log_difference_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ln(kwh + 1)`` and its first difference per site, first hour dropped."""
    hourly = prepare_site_hourly(spark, base_dir).select("site_code", "ts", "kwh")
    out = log_difference(hourly, ["site_code"], "ts", "kwh", plus_one=True)
    return out.select("site_code", "ts", F.col("log_value").alias("log_kwh"), "diff")


def scale_consumption_by_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly consumption of each site divided by the site's maximum."""
    hourly = prepare_site_hourly(spark, base_dir).select("site_code", "ts", "kwh")
    return scale_by_max(hourly, ["site_code"], "kwh").select("site_code", "ts", "scaled")


def ground_truth_hourly(spark: SparkSession, base_dir: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """What each site used, paid and logged in every hour of the evaluation period.

    Aligns the priced hourly table, the metered loads and the operations log.
    """
    inputs = SubsystemInputs(spark, base_dir)
    tables = [
        inputs.site_hourly().select(*SITE_HOURLY_COLUMNS),
        inputs.loads.select("site_code", "ts", *[F.col(g).alias(f"{g}_kwh") for g in LOADS]),
        inputs.drivers.select("site_code", F.col("hour_start").alias("ts"), *ops.FIGURES)]
    inside = (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    # hours that are only logged have no energy
    return align_tables([t.where(inside) for t in tables], ["site_code", "ts"]).where(F.col("kwh").isNotNull())
