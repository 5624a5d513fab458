"""Jobs over the landed meter deliveries: current values, cleaning, profiles.

Every job reads ``meter_readings`` from a base folder and returns a lazy
DataFrame; the ``write_*`` / ``*_job`` functions persist results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import is_unpadded, parse_reading_time
from wattline.operators import cleaning, profile, totals
from wattline.operators.gaps import fill_channels
from wattline.operators.ordered import add_positions
from wattline.operators.resample import resample_hourly as resample_channels
from wattline.session import materialize
from wattline.streaming.tables import merge_partitions
from wattline.sources import meters
from wattline.sources.tables import METER_READINGS, read_table

CHANNEL_KEYS = ["site_code", "channel"]


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, METER_READINGS)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return meters.current_readings(_raw(spark, base_dir))


def _current_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings checkpointed for plans that read them more than once.

    A plan that joins two aggregates of the same current table would
    otherwise recompute the whole merge for each branch.
    """
    return materialize(_current(spark, base_dir))


# -- landing -----------------------------------------------------------------

def upsert_latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current value per site, channel and interval, with delivery count."""
    return _current(spark, base_dir)


def ingest_meter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivery with its parsed time and validation status."""
    return meters.classify_deliveries(_raw(spark, base_dir))


def write_ingested_readings(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Add ok rows to the clean table by site and day, and others to quarantine by site.

    Rows already landed stay; a delivery that arrives again replaces itself, so
    running once more after a stop neither loses nor repeats rows.
    """
    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["reading_id"])

    ok = classified.where(F.col("status") == "ok").withColumn("day", F.to_date("ts"))
    merge_partitions(ok, clean_path, ["site_code", "day"], once)
    bad = (classified.where(F.col("status") != "ok")
           .withColumnRenamed("status", "reason").withColumn("site", F.coalesce("site_code", F.lit("unknown"))))
    merge_partitions(bad, quarantine_path, ["site"], once)


# -- time parsing ----------------------------------------------------------

def parse_reading_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: stored rows, parsed, unparseable, unpadded and the time range."""
    raw = _raw(spark, base_dir).withColumn("ts", parse_reading_time("time_text"))
    parsed = F.col("ts").isNotNull()
    return raw.groupBy("site_code").agg(
        F.count("*").alias("rows"), F.count_if(parsed).alias("parsed"),
        F.count_if(~parsed).alias("unparseable"),
        F.count_if(parsed & is_unpadded("time_text")).alias("unpadded"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def site_date_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest parsed time of each site, and its distinct days."""
    raw = _raw(spark, base_dir).withColumn("ts", parse_reading_time("time_text"))
    return profile.time_extent(raw.where(F.col("ts").isNotNull()), ["site_code"])


# -- resampling and gaps -----------------------------------------------------

def resample_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly channels: sums for energy and volume, means for the rest."""
    return resample_channels(_current_shared(spark, base_dir))


def interpolate_channel_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every channel on every position of its site, gaps filled by position."""
    current = _current_shared(spark, base_dir)
    positions = materialize(add_positions(current.select("site_code", "ts").distinct(), ["site_code"]))
    return fill_channels(current, positions).select("site_code", "channel", "ts", "value", "filled")


# -- power-factor cleaning -------------------------------------------------

def _power_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    return meters.power_factor_readings(_current(spark, base_dir))


def fix_negative_values(spark: SparkSession, base_dir: str, strategy: str = "abs") -> DataFrame:
    """Power factors made positive (``abs``) or negatives dropped (``remove``)."""
    return cleaning.fix_negatives(_power_factor(spark, base_dir), strategy)


def impute_channel_median(spark: SparkSession, base_dir: str, method: str = "median") -> DataFrame:
    """Missing power factors replaced by the channel median (or mean)."""
    if method not in ("median", "mean"):
        raise ValueError(f"unknown imputation method {method!r}; use 'median' or 'mean'")
    return cleaning.impute_statistic(_power_factor(spark, base_dir), CHANNEL_KEYS, method)


def iqr_outliers(spark: SparkSession, base_dir: str, strategy: str = "median") -> DataFrame:
    """Power-factor outliers and gaps replaced by the channel median."""
    out = cleaning.replace_outliers(_power_factor(spark, base_dir), CHANNEL_KEYS, strategy,
                                    flag_col="is_changed")
    return out.select("site_code", "channel", "ts", "value", "is_changed")


def clean_power_factor_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute values, then outliers and gaps replaced by the median."""
    out = cleaning.clean_values(_power_factor(spark, base_dir), CHANNEL_KEYS,
                                negative="abs", outliers="median", missing="median")
    return out.select("site_code", "channel", "ts", "value")


def winsorize_power_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power factors clamped to the channel's interquartile fences."""
    out = cleaning.winsorize(_power_factor(spark, base_dir), CHANNEL_KEYS)
    return out.select("site_code", "channel", "ts", "value")


# -- names and units -------------------------------------------------------

def channel_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct channel with its catalog unit and unit-suffixed name."""
    names = _raw(spark, base_dir).select("channel").distinct()
    unit = ch.channel_unit("channel")
    return names.select("channel", unit.alias("unit"), ch.annotated("channel", unit).alias("annotated"))


def channels_by_unit_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's channels classed as energy, power, temperature or other."""
    pairs = (_raw(spark, base_dir).select("site_code", "channel").distinct()
             .where(~ch.is_junk("channel")))
    unit = ch.channel_unit("channel")
    return pairs.select("site_code", "channel", unit.alias("unit"), ch.unit_class(unit).alias("unit_class"))


def apparent_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """kW, interval kWh, |power factor| and kVA per site, meter and time."""
    return totals.apparent_power(meters.readings_with_names(_current(spark, base_dir)))


def site_unit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, time and unit: total of the non-main channels."""
    return totals.unit_totals(meters.readings_with_names(_current(spark, base_dir)))


def zone_consumption_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy per building zone and its air-conditioning share."""
    return totals.zone_totals(meters.readings_with_names(_current(spark, base_dir)))


# -- profiles --------------------------------------------------------------

def site_schema_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-by-channel matrix of which channels each export has."""
    return profile.schema_presence(_raw(spark, base_dir))


def site_null_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and channel: no, some or only missing current values."""
    return profile.null_status(_current(spark, base_dir), CHANNEL_KEYS)


def describe_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each site channel."""
    return profile.describe(_current(spark, base_dir), CHANNEL_KEYS)


def preview_sites(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current readings of each site by time, then channel."""
    top = profile.first_rows(_current(spark, base_dir), ["site_code"], [F.col("ts"), F.col("channel")], n)
    return top.select("site_code", F.col("rank").cast("int"), "ts", "channel", "value")


def approx_channel_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each Active Power channel."""
    power = _current(spark, base_dir).where(~ch.is_junk("channel") & (ch.measure("channel") == "Active Power"))
    q = profile.approx_quantiles(power, CHANNEL_KEYS, "value", (0.5, 0.95))
    return q.select(*CHANNEL_KEYS, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_channels(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Rows, and approximate distinct channels and meters per site."""
    raw = _raw(spark, base_dir)
    return raw.groupBy("site_code").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("channel", rsd).alias("channels"),
        F.approx_count_distinct(ch.meter("channel"), rsd).alias("meters"))


# -- delivery behaviour ----------------------------------------------------

def reading_latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day: deliveries, late ones, maximum and median delay.

    The median is the lower median, an exact order statistic computed
    with ``percentile_disc`` semantics over each site-day's delays.
    """
    deliveries = (_raw(spark, base_dir).dropDuplicates(["reading_id"])
                  .withColumn("ts", parse_reading_time("time_text")).where(F.col("ts").isNotNull()))
    interval_end = F.timestamp_add("MINUTE", F.lit(15), F.col("ts"))
    micros = F.timestamp_diff("MICROSECOND", interval_end, F.col("received_at"))
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    d = deliveries.withColumns({"day": F.to_date("ts"), "delay": delay})
    return d.groupBy("site_code", "day").agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("delay") > 3600).alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("bigint").alias("median_delay_s"))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day: stored rows, repeats, corrected and changed slots."""
    raw = (_raw(spark, base_dir).withColumn("ts", parse_reading_time("time_text"))
           .where(F.col("ts").isNotNull()).withColumn("value", ch.nan_to_null("value")))
    # Whether values differ needs no list of them; a second distinct count would shuffle every row again.
    value = F.xxhash64(F.coalesce(F.col("value").cast("string"), F.lit("<null>")))
    slot = raw.groupBy("site_code", "channel", "ts").agg(
        F.count("*").alias("rows"), F.count_distinct("reading_id").alias("ids"), (F.min(value) != F.max(value)).alias("differ"))
    return (slot.groupBy("site_code", F.to_date("ts").alias("day")).agg(
        F.sum("rows").alias("rows"), (F.sum("rows") - F.sum("ids")).alias("repeats"),
        F.count_if(F.col("ids") > 1).alias("corrected_slots"),
        F.count_if((F.col("ids") > 1) & F.col("differ")).alias("changed_slots")))
