"""Market-operator landing folder: day-ahead price files and daily reports.

The landing folder arrives as one table of lines ``(file_name, line_no,
line)``, so every parser here is a set of column expressions over lines;
no file is ever read whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattline.functions.times import at_hour, day_grid, hour_grid, strip_ws

# Day-ahead price files: marginalpdbc_YYYYMMDD.N (N is the version digit).
PRICE_FILE_PATTERN = r"^marginalpdbc_(\d{8})\.(\d)$"
# Daily market reports: market_report_YYYYMMDD.txt
REPORT_FILE_PATTERN = r"^market_report_(\d{8})\.txt$"
#: Concept line of the home-zone price in the daily reports.
HOME_ZONE_CONCEPT = "Marginal price zone A (EUR/MWh)"

PRICE_COLUMNS = ("ts", "year", "period", "price1", "price2", "file_name")


def price_files(lines: DataFrame) -> DataFrame:
    """Lines of day-ahead price files, with the file's day and version."""
    return (lines.where(F.col("file_name").rlike(PRICE_FILE_PATTERN))
            .withColumns({
                "file_day": F.try_to_date(F.regexp_extract("file_name", PRICE_FILE_PATTERN, 1), "yyyyMMdd"),
                "version": F.regexp_extract("file_name", PRICE_FILE_PATTERN, 2).cast("int"),
            })
            .where(F.col("file_day").isNotNull()))


def _parse_price_lines(files: DataFrame, keep_period_25: bool = False) -> DataFrame:
    text = F.regexp_replace(strip_ws("line"), r"\*$", "")
    fields = F.split(text, ";", -1)
    parsed = (files.where(F.col("line_no") > 1)
              .withColumn("fields", fields)
              .where(F.size("fields") == 7)
              .withColumns({
                  "y": F.col("fields")[0].try_cast("int"),
                  "m": F.col("fields")[1].try_cast("int"),
                  "d": F.col("fields")[2].try_cast("int"),
                  "period": F.col("fields")[3].try_cast("int"),
                  "price1": F.col("fields")[4].try_cast("double"),
                  "price2": F.col("fields")[5].try_cast("double"),
              })
              .where(F.col("y").isNotNull() & F.col("m").isNotNull() & F.col("d").isNotNull()
                     & F.col("period").isNotNull() & F.col("price1").isNotNull()
                     & F.col("price2").isNotNull()))
    if not keep_period_25:
        parsed = parsed.where(F.col("period") != 25)
    day = F.try_make_timestamp_ntz(F.col("y"), F.col("m"), F.col("d"), F.lit(0), F.lit(0), F.lit(0))
    return (parsed.withColumn("ts", F.timestamp_add("HOUR", F.col("period") - 1, day))
            .where(F.col("ts").isNotNull()))


def parse_price_archive(lines: DataFrame, keep_period_25: bool = False) -> DataFrame:
    """Hourly day-ahead prices from the landed price files.

    Only names matching ``marginalpdbc_YYYYMMDD.N`` count; each line is
    stripped of white space and one trailing ``*``; line 1 is a header;
    rows need exactly 7 ``;`` fields with integral date parts and numeric
    prices.  When a day has several versions, only the highest version
    gives rows.  ``ts = date + (period - 1) h``; period 25 is skipped.
    """
    files = price_files(lines)
    top = (files.select("file_day", "version").distinct()
           .groupBy("file_day").agg(F.max("version").alias("version")))
    chosen = files.join(top, ["file_day", "version"], "left_semi")
    rows = _parse_price_lines(chosen, keep_period_25)
    one_per_ts = F.max_by(F.struct("period", "price1", "price2", "file_name"),
                          F.struct("version", "file_name", "line_no"))
    return (rows.groupBy("ts").agg(one_per_ts.alias("r"))
            .select("ts", F.year("ts").alias("year"), "r.period", "r.price1", "r.price2",
                    "r.file_name"))


def dense_hourly_prices(prices: DataFrame, price_col: str = "price1") -> DataFrame:
    """Every hour from the first to the last priced hour, price or null.

    The grid is built from the table's two extremes and joined back on the
    hour, so no price series passes through a single task.
    """
    bounds = prices.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = bounds.select(F.explode(hour_grid("lo", "hi")).alias("ts"))
    return (grid.join(prices.select("ts", F.col(price_col).alias("price_mwh")), "ts", "left")
            .select("ts", "price_mwh"))


def price_calendar_gaps(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Days between the first and last price-file day that lack prices.

    ``no_file`` when no price file names the day, ``no_prices`` when files
    exist but parse to no row.
    """
    files = price_files(lines).select("file_day").distinct()
    bounds = files.agg(F.min("file_day").alias("lo"), F.max("file_day").alias("hi"))
    days = bounds.select(F.explode(day_grid("lo", "hi")).alias("day"))
    priced = prices.select(F.to_date("ts").alias("day")).distinct()
    return (days.join(priced, "day", "left_anti")
            .join(files.withColumnRenamed("file_day", "day").withColumn("has_file", F.lit(True)),
                  "day", "left")
            .select("day", F.when(F.col("has_file"), "no_prices").otherwise("no_file").alias("reason")))


def read_market_reports(lines: DataFrame, start: str, end: str,
                        concept: str = HOME_ZONE_CONCEPT) -> DataFrame:
    """Hourly home-zone price from the daily reports dated ``start..end``.

    Line 1 is a title and line 2 the header ``DATE;CONCEPT;H1..H24``; cells
    use a decimal comma and an empty cell is a null price.
    """
    reports = (lines.where(F.col("file_name").rlike(REPORT_FILE_PATTERN))
               .withColumn("file_day",
                           F.try_to_date(F.regexp_extract("file_name", REPORT_FILE_PATTERN, 1), "yyyyMMdd"))
               .where(F.col("file_day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
               .where(F.col("line_no") > 2)
               .withColumn("fields", F.split(strip_ws("line"), ";", -1))
               .where(F.get("fields", F.lit(1)) == F.lit(concept)))
    cells = reports.select(
        "file_name",
        F.try_to_date(F.col("fields")[0], "dd/MM/yyyy").alias("day"),
        F.posexplode(F.slice("fields", 3, 24)).alias("h0", "cell"))
    price = F.regexp_replace(strip_ws("cell"), ",", ".").try_cast("double")
    out = cells.select(at_hour("day", F.col("h0")).alias("ts"), price.alias("price_mwh"), "file_name")
    w = Window.partitionBy("ts").orderBy(F.col("file_name").desc())
    return (out.where(F.col("ts").isNotNull())
            .withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn"))
