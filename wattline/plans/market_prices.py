"""One hourly price series out of all that publish a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import hour_grid
from wattline.operators.align import align_tables
from wattline.session import materialize
from wattline.sources import indicators
from wattline.sources import prices as P
from wattline.sources.files import read_file_lines
from wattline.sources.tables import INDICATOR_PAYLOADS, MARKET_FILE_LINES, read_table
from wattline.streaming.tables import write_partitions

#: Sources of a price, the most trusted first.
SOURCES = ("day_ahead", "report", "indicator")
#: The indicator that repeats the day-ahead price, and where its hours are local.
PRICE_INDICATOR, TIME_ZONE = 1001, "Europe/Madrid"


def combine_prices(lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every hour from the first to the last with a price: ts, price_mwh, source, spread_mwh.

    The price is that of the first source that has one; ``spread_mwh`` is how far
    the sources are apart, null if fewer than two have a price.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(TIME_ZONE), F.col("ts"))
    indicator = (indicators.indicator_values(payloads).where(F.col("indicator_id") == PRICE_INDICATOR)
                 .groupBy(local.alias("local")).agg(F.min_by("value", "ts").alias("indicator")).withColumnRenamed("local", "ts"))
    known = materialize(align_tables([
        P.parse_price_archive(lines).select("ts", F.col("price1").alias("day_ahead")),
        P.read_market_reports(lines, "0001-01-01", "9999-12-31").select("ts", F.col("price_mwh").alias("report")),
        indicator], ["ts"]).where(F.coalesce(*SOURCES).isNotNull()))
    hours = known.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(F.explode(hour_grid("first", "last")).alias("ts"))
    several = sum((F.col(s).isNotNull().cast("int") for s in SOURCES), F.lit(0)) > 1
    return hours.join(known, "ts", "left").select(
        "ts", F.coalesce(*SOURCES).alias("price_mwh"), F.coalesce(*[F.when(F.col(s).isNotNull(), s) for s in SOURCES]).alias("source"),
        F.when(several, F.greatest(*SOURCES) - F.least(*SOURCES)).alias("spread_mwh"))


def complete_market_prices(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """The hourly price series, from the landed table of lines or straight from the folder ``landing_dir`` of market files."""
    lines = read_file_lines(spark, landing_dir) if landing_dir else read_table(spark, base_dir, MARKET_FILE_LINES)
    return combine_prices(lines, read_table(spark, base_dir, INDICATOR_PAYLOADS))


def write_market_prices(prices: DataFrame, path: str) -> None:
    """Write the series by calendar year; years that ``prices`` lacks stay as they are."""
    write_partitions(prices.withColumn("year", F.year("ts")), path, "year")
