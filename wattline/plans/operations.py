"""Jobs over the operations log, daily weather, indicators and model store."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.formulas import DATA_CENTER_RATES, chiller_count, chiller_set_point, data_center_kwh
from wattline.functions.times import by_band, hour_band
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.sources import indicators as ind
from wattline.sources import operations as ops
from wattline.sources.models import models_in_force
from wattline.sources.tables import (INDICATOR_PAYLOADS, LOAD_MODELS, OPERATIONS_LOG, WEATHER_DAILY,
                                     read_table)
from wattline.sources.weather import current_weather

# Fewest data-centre units in service at peak, regular and off-peak hours.
MINIMUM_UNITS = {
    "servers": (50, 40, 30),
    "poe_switches": (10, 8, 6),
    "non_poe_switches": (5, 4, 3),
    "hdds": (100, 80, 60),
    "ssds": (50, 40, 30),
}


def ingest_operations_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One validated entry per site and hour; later entries correct earlier."""
    return ops.latest_entries(read_table(spark, base_dir, OPERATIONS_LOG))


def nulled_negative_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per figure, how many current entries had a negative value nulled."""
    return ops.negative_figure_counts(read_table(spark, base_dir, OPERATIONS_LOG))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the stored log, and entries with any null."""
    return ops.null_counts(read_table(spark, base_dir, OPERATIONS_LOG))


def data_center_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly data-centre energy of the logged equipment counts."""
    log = ingest_operations_log(spark, base_dir)
    return log.select("site_code", "hour_start",
                      data_center_kwh("servers", "poe_switches", "non_poe_switches", "hdds", "ssds").alias("kwh"))


def data_center_minimum_hardware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest data-centre units of each hour's tariff band, and the energy of logged units beyond them."""
    band = hour_band("hour_start")
    least = {c: by_band(band, *units).cast("bigint") for c, units in MINIMUM_UNITS.items()}
    surplus = [F.lit(rate) * F.when(F.col(c) > n, F.col(c) - n).when(F.col(c).isNotNull(), 0)
               for rate, (c, n) in zip(DATA_CENTER_RATES, least.items(), strict=True)]
    return ingest_operations_log(spark, base_dir).select(
        "site_code", "hour_start", *[n.alias(c) for c, n in least.items()],
        reduce(add, least.values()).alias("total_units"), reduce(add, surplus).alias("surplus_kwh"))


def ingest_weather_daily(spark: SparkSession, base_dir: str, profile: str = "essential") -> DataFrame:
    """Current daily observation per station with the chosen column profile."""
    return current_weather(read_table(spark, base_dir, WEATHER_DAILY), profile)


def chiller_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set point and active chillers implied by each hour's heat index."""
    hourly = prepare_weather_hourly(spark, base_dir)
    return hourly.select("station_id", "ts", "heat_index",
                         chiller_set_point("heat_index").alias("set_point"),
                         chiller_count("heat_index").alias("num_chillers"))


def indicator_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct indicators offered by the catalog payloads."""
    return ind.indicator_catalog(read_table(spark, base_dir, INDICATOR_PAYLOADS))


def read_indicator_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly home-zone values of the price indicators."""
    return ind.indicator_values(read_table(spark, base_dir, INDICATOR_PAYLOADS), geo_id=3, price_only=True)


def model_store_current(spark: SparkSession, base_dir: str, as_of: str = "2023-06-15") -> DataFrame:
    """Stored load models in force on ``as_of``."""
    return models_in_force(read_table(spark, base_dir, LOAD_MODELS), as_of)


def distinct_indicator_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct indicator names in the value payloads, any zone."""
    vals = ind.indicator_values(read_table(spark, base_dir, INDICATOR_PAYLOADS), geo_id=None,
                                price_only=False)
    return vals.select("name").distinct()
