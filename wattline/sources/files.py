"""File connectors: meter CSV exports, price CSVs, weather CSV, forecast files.

Readers scan each folder once per distinct header (columns bind by name,
not by position) and return long tables that the rest of the library
consumes; file names become keys through ``_metadata.file_name``, which is
URL-encoded, so it is decoded first.  Listing a folder and reading each
file's header line is plan-time metadata work on the driver.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.channels import nan_to_null
from wattline.sources.tables import require_columns
from wattline.sources.weather import WEATHER_PROFILES

_JUNK_HEADER = re.compile(r"^(Unnamed.*|_c\d+|\s*)$")


def _fs_and_path(spark: SparkSession, directory: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_files(spark: SparkSession, directory: str, name_pattern: str) -> list[str]:
    """Files directly in ``directory`` whose name matches; none if it is absent."""
    fs, path = _fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    rx = re.compile(name_pattern)
    return sorted(st.getPath().toString() for st in fs.listStatus(path)
                  if st.isFile() and rx.search(st.getPath().getName()))


def header_line(spark: SparkSession, file_path: str) -> str:
    """First line of a file (the CSV header)."""
    jvm = spark.sparkContext._jvm
    fs, path = _fs_and_path(spark, file_path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def file_stem(suffix_pattern: str = r"\.[^.]*$"):
    """Decoded file name of each row, without the matched suffix."""
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    return F.regexp_replace(name, suffix_pattern, "")


def read_file_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Every line of every file of a folder: file_name, line_no (from 1) and line, without the line feed.

    Files are read by the tasks, large ones in several; the driver opens none.
    """
    rows = spark.read.option("lineSep", "\n").text(directory).select(
        file_stem("$").alias("file_name"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    return rows.select("file_name", F.row_number().over(Window.partitionBy("path").orderBy("block", "row")).alias("line_no"), "line")


def _by_header(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = defaultdict(list)
    for f in files:
        groups[header_line(spark, f)].append(f)
    return groups


METER_CSV_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("time_text", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("value", T.DoubleType()),
])


def read_meter_csv(spark: SparkSession, directory: str, delimiter: str = ",",
                   time_column: str = "Time") -> DataFrame:
    """Every ``*.csv`` meter export of a folder as long rows.

    Returns ``(site_code, time_text, channel, value)``: the site is the file
    stem, ``Unnamed*`` and blank-header columns are dropped, and values that
    are not numbers become null.  A missing folder gives an empty table.
    """
    files = list_files(spark, directory, r"\.csv$")
    parts = []
    for _, group in _by_header(spark, files).items():
        df = spark.read.options(header=True, sep=delimiter, inferSchema=False).csv(group)
        keep = [c for c in df.columns if not _JUNK_HEADER.match(c)]
        require_columns(df, [time_column], "meter export")
        channels = [c for c in keep if c != time_column]
        if not channels:
            continue
        base = df.select(file_stem(r"\.csv$").alias("site_code"), F.col(f"`{time_column}`").alias("time_text"),
                         *[F.col(f"`{c}`").try_cast("double").alias(c) for c in channels])
        long = base.unpivot(["site_code", "time_text"], channels, "channel", "value")
        parts.append(long.withColumn("value", nan_to_null("value")))
    if not parts:
        return spark.createDataFrame([], METER_CSV_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_price_csv(spark: SparkSession, directory: str, time_column: str = "Date",
                   price_column: str = "Price1", time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Concatenated price CSVs with trimmed header names and a parsed time.

    Fails at plan time when the price column is absent.
    """
    files = list_files(spark, directory, r"\.csv$")
    if not files:
        raise FileNotFoundError(f"no price CSV files in {directory}")
    parts = []
    for group in _by_header(spark, files).values():  # columns are bound by name, whatever their order in a file
        df = spark.read.options(header=True, inferSchema=False).csv(group)
        df = df.toDF(*[c.strip() for c in df.columns])
        require_columns(df, [time_column, price_column], "price CSV")
        parts.append(df.select(
            F.try_to_timestamp(F.col(time_column), F.lit(time_format)).cast("timestamp_ntz").alias("ts"),
            F.col(price_column).try_cast("double").alias("price_mwh")))
    return reduce(DataFrame.unionByName, parts)


def read_weather_csv(spark: SparkSession, path: str, profile: str = "essential",
                     date_column: str = "datetime") -> DataFrame:
    """Daily weather CSV with a column profile; bad dates become null.

    Raises for an unknown profile or a missing column; humidity becomes a
    fraction.
    """
    if profile not in WEATHER_PROFILES:
        raise ValueError(f"unknown weather profile {profile!r}; use one of {sorted(WEATHER_PROFILES)}")
    df = spark.read.options(header=True, inferSchema=False).csv(path)
    wanted = [date_column] + [c for c in WEATHER_PROFILES[profile] if c != "obs_date"]
    require_columns(df, wanted, "weather CSV")
    cols = [F.try_to_date(F.col(date_column)).alias("obs_date")]
    for c in wanted[1:]:
        if c == "conditions":
            cols.append(F.trim(F.col(c)).alias(c))
        elif c == "humidity":
            cols.append((F.col(c).try_cast("double") / F.lit(100.0)).alias(c))
        else:
            cols.append(F.col(c).try_cast("double").alias(c))
    return df.select(*cols)


FORECAST_SUFFIX = "_forecast_results.csv"


def read_forecast_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Forecast files ``<series>_forecast_results.csv`` as long rows.

    Returns ``(series, ts, actual, forecast)`` from the columns ``Time``,
    ``Real Values`` and ``Forecasting Values``, in one scan with a fixed
    schema.
    """
    schema = T.StructType([T.StructField("Time", T.StringType()), T.StructField("Real Values", T.StringType()),
                           T.StructField("Forecasting Values", T.StringType())])
    df = (spark.read.options(header=True).schema(schema)
          .option("pathGlobFilter", "*" + FORECAST_SUFFIX).csv(directory))
    return df.select(file_stem(re.escape(FORECAST_SUFFIX) + "$").alias("series"),
                     F.try_to_timestamp(F.col("Time")).cast("timestamp_ntz").alias("ts"),
                     F.col("`Real Values`").try_cast("double").alias("actual"),
                     F.col("`Forecasting Values`").try_cast("double").alias("forecast"))


def write_run_csv(df: DataFrame, output_dir: str, run_id: str, partition_col: str = "site_code") -> None:
    """CSV with a header per run and site: ``<output>/run_id=<id>/<col>=<v>/``."""
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy("run_id", partition_col).csv(output_dir))
