"""Streaming jobs over arriving meter deliveries.

``site_hourly_energy`` keeps the hourly energy of every site current while
deliveries arrive, ignoring deliveries that come more than two hours after
their hour ended; ``reading_quality`` keeps running counts of delivered,
repeated and rejected readings per site and arrival day.  Both write to
partitioned Parquet tables through idempotent merges, so a restart from the
stream checkpoint neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions import channels as ch
from wattline.functions.times import floor_hour
from wattline.sources.meters import delivery_status, latest_slot, with_parsed_time
from wattline.sources.tables import METER_READINGS, SCHEMAS
from wattline.streaming.tables import merge_partitions, read_or_empty, start_available_now, write_partitions

#: Deliveries later than this after the end of their hour are not used.
LATENESS_LIMIT_HOURS = 2

SITE_DAY = ["site_code", "day"]
#: State tables have one folder a day, not one a site and day: a micro-batch brings
#: all sites of a few days, and its files would otherwise grow with the number of sites.
DAY = ["day"]

SLOT_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("channel", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("hour", T.TimestampNTZType()), T.StructField("reading_id", T.LongType()),
])


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of delivery files (Parquet) landing in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[METER_READINGS])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _power_deliveries(batch: DataFrame) -> DataFrame:
    parsed = with_parsed_time(batch).where(F.col("ts").isNotNull() & ~ch.is_junk("channel"))
    power = parsed.where((ch.measure("channel") == "Active Power") & ~ch.is_main_meter("channel"))
    hour = floor_hour("ts")
    limit = F.timestamp_add("HOUR", F.lit(1 + LATENESS_LIMIT_HOURS), hour)
    return power.withColumns({"hour": hour, "day": F.to_date(hour), "is_late": F.col("received_at") > limit})


def hourly_from_state(slots: DataFrame, late: DataFrame) -> DataFrame:
    """Hourly kWh, current slots and late deliveries per site and hour."""
    used = slots.groupBy("site_code", "day", floor_hour("ts").alias("ts")).agg(
        F.coalesce(F.sum(F.col("value") * F.lit(ch.INTERVAL_HOURS)), F.lit(0.0)).alias("kwh"),
        F.count("*").alias("slots"))
    lates = late.groupBy("site_code", "day", F.col("hour").alias("ts")).agg(
        F.count_distinct("reading_id").alias("late"))
    return (used.join(lates, ["site_code", "day", "ts"], "full")
            .select("site_code", "day", "ts", F.coalesce("kwh", F.lit(0.0)).alias("kwh"),
                    F.coalesce("slots", F.lit(0)).cast("bigint").alias("slots"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


def site_hourly_energy_sink(state_dir: str):
    """foreachBatch sink that merges a micro-batch into the hourly table."""
    slots_path, late_path, hourly_path = (f"{state_dir}/slots", f"{state_dir}/late", f"{state_dir}/hourly")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the parsed micro-batch feeds three writes; keep it for the batch only
        rows = _power_deliveries(batch).persist()
        try:
            used = rows.where(~F.col("is_late")).select(*SLOT_SCHEMA.fieldNames())
            late = rows.where(F.col("is_late")).select(*LATE_SCHEMA.fieldNames())
            merge_partitions(used, slots_path, DAY, latest_slot)
            merge_partitions(late, late_path, DAY,
                             lambda df: df.dropDuplicates(["site_code", "hour", "reading_id"]))
            touched = rows.select(*DAY).distinct()
            slots = read_or_empty(spark, slots_path, SLOT_SCHEMA).join(touched, DAY, "left_semi")
            lates = read_or_empty(spark, late_path, LATE_SCHEMA).join(touched, DAY, "left_semi")
            hourly = hourly_from_state(slots, lates).checkpoint(eager=True)
            write_partitions(hourly, hourly_path, *DAY)
        finally:
            rows.unpersist()

    return sink


def run_site_hourly_energy(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process the landed deliveries and return the hourly energy table."""
    stream = read_deliveries(spark, landing_dir, files_per_batch)
    start_available_now(stream, site_hourly_energy_sink(state_dir), checkpoint)
    hourly = "site_code string, day date, ts timestamp_ntz, kwh double, slots long, late long"
    return spark.read.schema(hourly).parquet(f"{state_dir}/hourly").select("site_code", "ts", "kwh", "slots", "late")


LEDGER_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()), T.StructField("reading_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("copies", T.LongType()),
])


STATUSES = ("ok", "bad_time", "junk_channel", "no_value")


def quality_from_ledger(ledger: DataFrame) -> DataFrame:
    """Rows, repeats and first-arrival status counts per site and arrival day."""
    # a number, since Spark sorts all rows to aggregate text
    status = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
    per_id = ledger.groupBy("site_code", "day", "reading_id").agg(
        F.sum("copies").alias("copies"), F.first(status).alias("status"))
    counts = {s: F.count_if(F.col("status") == i).alias(s) for i, s in enumerate(STATUSES, 1)}
    return per_id.groupBy("site_code", "day").agg(
        F.sum("copies").alias("rows"), (F.sum("copies") - F.count("*")).alias("repeats"), *counts.values())


def reading_quality_sink(state_dir: str):
    """foreachBatch sink that records a micro-batch and refreshes its days.

    Each batch writes its own ledger rows tagged with ``batch_id``; a replay
    of the same batch replaces exactly those rows.
    """
    ledger_path, out_path = f"{state_dir}/ledger", f"{state_dir}/quality"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_time(batch).withColumns({"status": delivery_status(),
                                                      "day": F.to_date("received_at")})
        rows = (parsed.groupBy("site_code", "day", "reading_id", "status").agg(F.count("*").alias("copies"))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .select(*LEDGER_SCHEMA.fieldNames()))
        merged = merge_partitions(rows, ledger_path, DAY, lambda df: df.distinct())
        quality = quality_from_ledger(merged).checkpoint(eager=True)
        write_partitions(quality, out_path, *DAY)

    return sink


def run_reading_quality(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process the landed deliveries and return the quality counts table."""
    stream = read_deliveries(spark, landing_dir, files_per_batch)
    start_available_now(stream, reading_quality_sink(state_dir), checkpoint)
    counts = "site_code string, day date, rows long, repeats long, ok long, bad_time long, junk_channel long, no_value long"
    return spark.read.schema(counts).parquet(f"{state_dir}/quality").select(
        "site_code", "day", "rows", "repeats", "ok", "bad_time", "junk_channel", "no_value")
