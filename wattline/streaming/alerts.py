"""Alerts while readings arrive: a site draws more power than it has contracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.sources.meters import with_parsed_time
from wattline.streaming.readings import DAY, SLOT_SCHEMA, read_deliveries
from wattline.streaming.tables import merge_partitions, read_or_empty, start_available_now, write_partitions

#: Decimals of a kW to which demand is compared, so that the order of a sum doesn't matter.
DECIMALS = 6

ALERT = "site_code string, ts timestamp_ntz, contracted_kw double, alerted_at timestamp_ntz, alert_kw double"
ISSUED_SCHEMA = f"{ALERT}, batch_id long"
ALERTS_SCHEMA = f"{ALERT}, final_kw double, confirmed boolean, day date"


def power_alerts(deliveries: DataFrame, sites: DataFrame) -> DataFrame:
    """Quarter-hours whose demand was above the contracted power after any delivery.

    Each delivery changes the demand by the difference to its channel's value
    before, so one running sum in order of arrival gives the demand after each.
    """
    arrival = ["received_at", "reading_id"]
    kw = F.coalesce("value", F.lit(0.0))
    before = F.lag(kw, 1, 0.0).over(Window.partitionBy("site_code", "channel", "ts").orderBy(*arrival))
    so_far = Window.partitionBy("site_code", "ts").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    demand = (deliveries.withColumn("change", kw - before)
              .withColumn("demand", F.round(F.sum("change").over(so_far), DECIMALS))
              .join(sites.where("contracted_kw is not null").select("site_code", "contracted_kw"), "site_code"))
    above = F.col("demand") > F.col("contracted_kw")
    order = F.struct(*arrival)
    rows = demand.groupBy("site_code", "day", "ts", "contracted_kw").agg(
        F.min(F.when(above, F.struct(*arrival, "demand"))).alias("first"), F.max_by("demand", order).alias("final_kw"))
    return rows.where("first is not null").select(
        "site_code", "ts", "contracted_kw", F.col("first.received_at").alias("alerted_at"), F.col("first.demand").alias("alert_kw"),
        "final_kw", (F.col("final_kw") > F.col("contracted_kw")).alias("confirmed"), "day")


def power_alerts_sink(sites: DataFrame, state_dir: str):
    """foreachBatch sink that issues each alert once and keeps all alerts current.

    ``issued`` only grows, by one folder per micro-batch: a batch that runs again
    after a stop replaces its own folder and no other.  ``alerts`` holds the days
    touched, as all deliveries so far have them; a day without alerts has one row
    without a time, which readers drop.
    """
    deliveries_path, alerts_path, issued_path = f"{state_dir}/deliveries", f"{state_dir}/alerts", f"{state_dir}/issued"
    limited = sites.where("contracted_kw is not null").select("site_code")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        power = (with_parsed_time(batch).where(F.col("ts").isNotNull() & ch.is_load("channel"))
                 .withColumn("day", F.to_date("ts")).join(limited, "site_code", "left_semi").select(*SLOT_SCHEMA.fieldNames()))
        known = merge_partitions(power, deliveries_path, DAY, lambda rows: rows.dropDuplicates(["reading_id"]))
        # the merge returns whole days, so each day's demand is complete
        days = known.select(*DAY).distinct()
        alerts = days.join(power_alerts(known, sites), DAY, "left").checkpoint(eager=True)
        earlier = read_or_empty(spark, issued_path, ISSUED_SCHEMA).where(F.col("batch_id") < batch_id)
        new = alerts.where("ts is not null").join(earlier.select("site_code", "ts"), ["site_code", "ts"], "left_anti")
        write_partitions(new.select("site_code", "ts", "contracted_kw", "alerted_at", "alert_kw",
                                    F.lit(batch_id).cast("long").alias("batch_id")).checkpoint(eager=True), issued_path, "batch_id")
        write_partitions(alerts, alerts_path, *DAY)

    return sink


def run_power_alerts(spark: SparkSession, landing_dir: str, sites: DataFrame, state_dir: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process the landed deliveries and return every alert with its latest demand."""
    start_available_now(read_deliveries(spark, landing_dir, files_per_batch), power_alerts_sink(sites, state_dir), checkpoint)
    return read_or_empty(spark, f"{state_dir}/alerts", ALERTS_SCHEMA).where("ts is not null").select(
        "site_code", "ts", "contracted_kw", "alerted_at", "alert_kw", "final_kw", "confirmed")
