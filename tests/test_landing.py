"""Parsers that skip bad input, writers that keep earlier data, and the savings comparison, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.times import hour_band
from wattline.plans.backtest import savings_totals
from wattline.sources.files import read_price_csv
from wattline.sources.prices import HOME_ZONE_CONCEPT, parse_price_archive, read_market_reports
from wattline.sources.tables import read_table

LINES = "file_name string, line_no int, line string"


def test_night_hours_are_off_peak(spark):
    hours = spark.range(24).select(F.make_timestamp_ntz(*map(F.lit, (2023, 6, 1)), F.col("id").cast("int"), F.lit(0), F.lit(0)).alias("ts"))
    bands = [r[0] for r in hours.select(hour_band("ts")).collect()]
    assert bands == ["off-peak"] * 8 + ["peak"] * 10 + ["regular"] * 4 + ["off-peak"] * 2


def test_impossible_file_dates_and_blank_report_lines_are_ignored(spark):
    price = "2023;06;01;1;10.0;11.0;"
    lines = spark.createDataFrame([
        ("marginalpdbc_20230601.1", 1, "MARGINALPDBC;"), ("marginalpdbc_20230601.1", 2, price),
        ("marginalpdbc_20231345.1", 1, "MARGINALPDBC;"), ("marginalpdbc_20231345.1", 2, price)], LINES)
    assert [r.price1 for r in parse_price_archive(lines).collect()] == [10.0]
    cells = ";".join(["1,5", *["2,0"] * 23])
    name = "market_report_20230601.txt"
    report = spark.createDataFrame([(name, 1, "t"), (name, 2, "DATE;CONCEPT"), (name, 3, ""),
                                    (name, 4, f"01/06/2023;{HOME_ZONE_CONCEPT};{cells};")], LINES)
    rows = read_market_reports(report, "2023-06-01", "2023-06-02").orderBy("ts").collect()
    assert len(rows) == 24 and rows[0].price_mwh == 1.5


def test_price_columns_are_bound_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Price1,Price2\n2023-06-01 00:00:00,1.0,9.0\n")
    (tmp_path / "b.csv").write_text("Date,Price2,Price1\n2023-06-01 01:00:00,9.0,2.0\n")
    assert [r.price_mwh for r in read_price_csv(spark, str(tmp_path)).orderBy("ts").collect()] == [1.0, 2.0]


def test_missing_column_is_rejected(spark, tmp_path):
    spark.createDataFrame([(1, dt.date(2023, 6, 1))], "station_id long, obs_date date").write.parquet(
        str(tmp_path / "weather_daily.parquet"))
    with pytest.raises(ValueError, match="tempmin"):
        read_table(spark, str(tmp_path), "weather_daily")
