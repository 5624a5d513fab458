"""Exports, restated months, the wide site table and the day plan, on made-up rows and the odd tables."""

import csv
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from support import data_dir
from wattline.functions.times import READING_TIME_PATTERN
from wattline.plans import billing
from wattline.plans.site_hourly import site_hourly_from_tables
from wattline.sources.tables import METER_READINGS, read_table

READINGS = "reading_id long, site_code string, channel string, time_text string, value double, received_at timestamp_ntz"


def test_closings_equal_the_hourly_table_of_what_was_known(spark):
    rng, rows = random.Random(4), []
    start = dt.datetime(2023, 4, 10)
    for i in range(110):
        ts = start + dt.timedelta(hours=18 * i)
        for channel in ("A_E_Active Power", "B_E_Active Power", "01 General_E_Active Power"):
            gone = channel[0] == "B" and ts.month > 4  # a meter taken out keeps its last value
            for _ in range(0 if gone or rng.random() < 0.3 else rng.choice((1, 1, 2))):
                late = dt.timedelta(days=rng.choice((0, 0, 0, 20, 45)), minutes=5)
                value = None if rng.random() < 0.3 else float(rng.randrange(1, 50))
                rows.append((len(rows), "s", channel, ts.strftime("%d/%m/%y %H:%M"), value, ts + late))
    raw = spark.createDataFrame(rows + rows[:20], READINGS)
    prices = spark.range(24 * 90).select(F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(start).cast("timestamp_ntz")).alias("ts"),
                                         (F.col("id") % 7 + 50.0).alias("price1"))
    sites = spark.createDataFrame([("s", 1)], "site_code string, station_id long")
    weather = spark.createDataFrame([], "station_id long, ts timestamp_ntz, heat_index double")

    def hourly(known):
        return site_hourly_from_tables(known, prices, weather, sites)

    found = {r.month: r for r in billing.restate_months(raw, hourly(raw), prices).collect()}
    assert sorted(found) == [dt.date(2023, m, 1) for m in (4, 5, 6)]
    for month, row in found.items():
        close = dt.datetime(2023, month.month + 1, 2)
        then = {r.month: r for r in billing.monthly_cost(hourly(raw.where(F.col("received_at") < F.lit(close)))).collect()}[month]
        assert (row.closing_kwh, row.closing_cost) == (pytest.approx(then.kwh), pytest.approx(then.energy_cost))
        late = {r[0] for r in rows if r[3][3:5] == f"{month.month:02}" and r[5] >= close}
        assert row.late_deliveries == len(late) > 0
        assert row.cost_change == pytest.approx(row.final_cost - row.closing_cost, abs=0.006)


def test_restating_months_parses_no_time_to_filter_rows(spark, monkeypatch):
    monkeypatch.setattr(billing, "materialize", lambda rows: rows)  # shows all steps in one plan
    raw = read_table(spark, data_dir("odd"), METER_READINGS)
    ts = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(dt.datetime(2023, 5, 1)).cast("timestamp_ntz")).alias("ts")
    hourly = spark.range(9).select(F.lit("s").alias("site_code"), ts, F.lit(1.0).alias("kwh"),
                                   F.lit(50.0).alias("price_mwh"), F.lit(0.05).alias("energy_cost"))
    plan = billing.restate_months(raw, hourly, spark.range(9).select(ts, F.lit(50.0).alias("price1")))._jdf.queryExecution().optimizedPlan()
    parsing = [line for line in plan.toString().splitlines() if READING_TIME_PATTERN in line]
    assert parsing and not [line for line in parsing if "Filter" in line]
