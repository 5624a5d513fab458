"""Indicator JSON payloads fetched from the system operator's API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([T.StructField("indicators", T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_name", T.StringType()),
])))])

VALUES_SCHEMA = T.StructType([T.StructField("indicator", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("datetime_utc", T.StringType()),
        T.StructField("geo_id", T.IntegerType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]))),
]))])


def utc_wall_clock(instant):
    """UTC wall-clock time of an instant, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def _is_price(name):
    return F.lower(name).contains("price")


def indicator_catalog(payloads: DataFrame) -> DataFrame:
    """Distinct indicators of the catalog bodies; the latest fetch wins."""
    cat = (payloads.select("payload_id", "fetched_at",
                           F.from_json("body", CATALOG_SCHEMA).alias("j"))
           .where(F.col("j.indicators").isNotNull())
           .select("payload_id", "fetched_at", F.inline("j.indicators"))
           .where(F.col("id").isNotNull()))
    latest = F.max_by(F.struct("name", "short_name"), F.struct("fetched_at", "payload_id"))
    return (cat.groupBy(F.col("id").alias("indicator_id")).agg(latest.alias("c"))
            .select("indicator_id", "c.name", "c.short_name", _is_price("c.name").alias("is_price")))


def indicator_values(payloads: DataFrame, geo_id: int | None = 3, price_only: bool = True) -> DataFrame:
    """Hourly values of the indicator bodies, one per indicator and time.

    ``datetime_utc`` is read as UTC and kept without a zone.  Repeated
    fetches resolve to the latest ``fetched_at``, then largest payload id.
    """
    vals = (payloads.select("payload_id", "fetched_at", F.from_json("body", VALUES_SCHEMA).alias("j"))
            .where(F.col("j.indicator").isNotNull())
            .select("payload_id", "fetched_at", F.col("j.indicator.id").alias("indicator_id"),
                    F.col("j.indicator.name").alias("name"), F.explode("j.indicator.values").alias("v"))
            .select("payload_id", "fetched_at", "indicator_id", "name", F.col("v.geo_id").alias("geo_id"),
                    utc_wall_clock(F.try_to_timestamp(F.col("v.datetime_utc"))).alias("ts"),
                    F.col("v.value").alias("value")))
    if price_only:
        vals = vals.where(_is_price("name"))
    if geo_id is not None:
        vals = vals.where(F.col("geo_id") == geo_id)
    latest = F.max_by(F.struct("name", "geo_id", "value"), F.struct("fetched_at", "payload_id"))
    return (vals.groupBy("indicator_id", "ts").agg(latest.alias("r"))
            .select("indicator_id", "r.name", "r.geo_id", "ts", "r.value"))
