"""Streaming jobs over the market landing folder and the operations log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sources import operations as ops
from wattline.sources import prices as P
from wattline.sources.tables import MARKET_FILE_LINES, OPERATIONS_LOG, SCHEMAS
from wattline.streaming.tables import merge_partitions, read_or_empty, start_available_now, write_partitions

VERSION_SCHEMA = T.StructType([T.StructField("file_day", T.DateType()), T.StructField("version", T.IntegerType())])
PRICE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("period", T.IntegerType()),
    T.StructField("price1", T.DoubleType()), T.StructField("price2", T.DoubleType()),
    T.StructField("file_name", T.StringType()), T.StructField("file_day", T.DateType()),
    T.StructField("year", T.IntegerType()),
])


def price_files_sink(state_dir: str):
    """foreachBatch sink that upserts newly landed price files by day.

    A day's rows come from its highest version seen so far; a later, higher
    version replaces them, a lower one is ignored, and a replay of the same
    version rewrites the same rows.
    """
    prices_path, versions_path = f"{state_dir}/prices", f"{state_dir}/versions"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = P.price_files(batch)
        batch_top = files.groupBy("file_day").agg(F.max("version").alias("version"))
        known = read_or_empty(spark, versions_path, VERSION_SCHEMA).groupBy("file_day").agg(F.max("version").alias("known"))
        winners = (batch_top.join(known, "file_day", "left")
                   .where(F.col("known").isNull() | (F.col("version") >= F.col("known")))
                   .select("file_day", "version"))
        chosen = files.join(winners, ["file_day", "version"], "left_semi")
        rows = P.parse_price_archive(chosen).withColumn("file_day", F.to_date("ts"))
        fresh = rows.select(*PRICE_SCHEMA.fieldNames())

        def rebuild(df: DataFrame) -> DataFrame:
            replaced = df.join(winners.select("file_day"), "file_day", "left_semi")
            kept = df.join(winners.select("file_day"), "file_day", "left_anti")
            new = replaced.join(fresh.select("ts", "file_name"), ["ts", "file_name"], "left_semi")
            return kept.unionByName(new).dropDuplicates(["ts"])

        winner_years = winners.select(F.year("file_day").cast("int").alias("year"))
        merge_partitions(fresh, prices_path, ["year"], rebuild, touched=winner_years, tombstone_col="ts")
        # only added to, so that a stop at any time leaves what was known before
        winners.coalesce(1).write.mode("append").parquet(versions_path)

    return sink


def read_landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[MARKET_FILE_LINES])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_price_files(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Process landed market-file lines and return the hourly price table."""
    start_available_now(read_landed_lines(spark, landing_dir, files_per_batch), price_files_sink(state_dir),
                        checkpoint)
    prices = spark.read.parquet(f"{state_dir}/prices")
    return prices.where(F.col("ts").isNotNull()).select(*P.PRICE_COLUMNS)


def operations_sink(state_dir: str):
    """foreachBatch sink keeping the per-hour operating figures current.

    Entries land in a ledger de-duplicated by ``entry_id``; the current
    entry of each touched day is recomputed from the ledger, so an
    older entry arriving late never replaces a newer one.
    """
    ledger_path, current_path = f"{state_dir}/entries", f"{state_dir}/current"
    schema = SCHEMAS[OPERATIONS_LOG]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("hour_start"))
        merged = merge_partitions(rows.select(*schema.fieldNames(), "day"), ledger_path,
                                  ["day"], lambda df: df.dropDuplicates(["entry_id"]))
        current = ops.latest_entries(merged.drop("day")).withColumn("day", F.to_date("hour_start"))
        write_partitions(current.checkpoint(eager=True), current_path, "day")

    return sink


def run_operations_upsert(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Process landed log entries and return the current operations table."""
    reader = spark.readStream.schema(SCHEMAS[OPERATIONS_LOG])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    start_available_now(reader.parquet(landing_dir), operations_sink(state_dir), checkpoint)
    figures = [f for f in SCHEMAS[OPERATIONS_LOG].fields if f.name in ("site_code", "hour_start", "entry_id", *ops.FIGURES)]
    current = T.StructType([*figures, T.StructField("entries", T.LongType()), T.StructField("day", T.DateType())])
    return spark.read.schema(current).parquet(f"{state_dir}/current").select(
        "site_code", "hour_start", "entry_id", "entries", *ops.FIGURES)
