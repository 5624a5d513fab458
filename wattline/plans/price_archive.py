"""Landed market files to the hourly day-ahead price table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import hour_band
from wattline.sources import prices as P
from wattline.sources.tables import MARKET_FILE_LINES, read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MARKET_FILE_LINES)


def prepare_price_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly prices (ts, year, period, price1, price2, file_name)."""
    return P.parse_price_archive(_lines(spark, base_dir)).select(*P.PRICE_COLUMNS)


def write_price_archive(prices: DataFrame, path: str) -> None:
    """Write the price table partitioned by calendar year (dynamic overwrite).

    Re-running replaces only the years present in ``prices``.
    """
    (prices.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def hourly_price_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense hourly price series from the first to the last priced hour."""
    return P.dense_hourly_prices(prepare_price_archive(spark, base_dir))


def hour_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every priced hour with its tariff band and price1."""
    prices = prepare_price_archive(spark, base_dir)
    return prices.select("ts", hour_band("ts").alias("band"), F.col("price1").alias("price_mwh"))


def price_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between the first and last price file without day-ahead prices."""
    lines = _lines(spark, base_dir)
    return P.price_calendar_gaps(lines, P.parse_price_archive(lines))


def read_market_reports(spark: SparkSession, base_dir: str, start: str = "2023-04-01",
                        end: str = "2023-06-30") -> DataFrame:
    """Home-zone hourly price from the daily market reports of a date range."""
    return P.read_market_reports(_lines(spark, base_dir), start, end)
