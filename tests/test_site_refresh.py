"""The stored hourly table equals a full rebuild, whatever the order of deliveries."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from support import compare_frames, data_dir
from wattline.plans import site_refresh
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.site_hourly import site_hourly_from_tables
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.sources.tables import METER_READINGS, SCHEMAS, SITES, read_table
from wattline.streaming import tables as streaming_tables
from wattline.streaming.tables import write_partitions


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir("sf0.001")
    return [t.cache() for t in (prepare_price_archive(spark, base), prepare_weather_hourly(spark, base), read_table(spark, base, SITES))]


def files(store):
    return {path for path in glob.glob(f"{store}/hourly/site_code=*/day=*/*.parquet")}


def day_of(path):
    return os.path.basename(os.path.dirname(path)).removeprefix("day=")


def test_portions_in_any_order_equal_a_full_rebuild(spark, scratch, tables):
    raw = read_table(spark, data_dir("odd"), METER_READINGS)
    portion = F.pmod(F.xxhash64("reading_id"), F.lit(3))
    for part in (2, 0, 1):
        site_refresh.apply_deliveries(raw.where(portion == part), scratch, *tables)
    before = files(scratch)
    again = site_refresh.apply_deliveries(raw.where(portion == 0), scratch, *tables)
    assert again.count() == 0 and files(scratch) == before
    stored = site_refresh.stored_site_hourly(spark, scratch).toPandas()
    assert not compare_frames(stored, site_hourly_from_tables(raw, *tables).toPandas(), ["site_code", "ts"])


def reading(number, channel, day, hour, value, minute=0):
    ts = dt.datetime(2023, 5, day, hour, minute)
    return (number, "site_x", f"{channel}_Electric_Active Power", ts.strftime("%d/%m/%y %H:%M"), value, dt.datetime(2023, 5, day, 23, 59))


def test_a_late_delivery_rewrites_only_the_days_that_it_reaches(spark, scratch, tables):
    # made up: A reads daily but for 4 to 6 May, B stops after 2 May, C reads daily
    rows = [reading(100 * d + h, "A", d, h, float(d + h)) for d in (1, 2, 3, 7, 8, 9) for h in range(24)]
    rows += [reading(5000 + 100 * d + h, "B", d, h, 7.0) for d in (1, 2) for h in range(24)]
    rows += [reading(9000 + 100 * d + h, "C", d, h, 1.0) for d in range(1, 10) for h in range(24)]
    frame = lambda some: spark.createDataFrame(some, SCHEMAS[METER_READINGS])
    site_refresh.apply_deliveries(frame(rows), scratch, *tables)
    before = files(scratch)

    def apply(*late):
        nonlocal before, rows
        rows = rows + list(late)
        report = site_refresh.apply_deliveries(frame(late), scratch, *tables).toPandas()
        now = files(scratch)
        days, before = {day_of(p)[-1] for p in now - before}, now
        full = site_hourly_from_tables(frame(rows), *tables).toPandas()
        assert not compare_frames(site_refresh.stored_site_hourly(spark, scratch).toPandas(), full, ["site_code", "ts"])
        return days, report

    days, report = apply(reading(1, "C", 8, 12, 5.0))  # a correction needs a later arrival than the same day's rows
    assert days == set() and report.empty
    corrected = (*reading(99999, "C", 8, 12, 5.0)[:5], dt.datetime(2023, 6, 1))
    days, report = apply(corrected)
    assert days == {"8"} and report.change.tolist() == ["changed"] and report.kwh_after[0] - report.kwh_before[0] == pytest.approx(1.0)
    assert apply(reading(20001, "A", 5, 10, 50.0))[0] == {"3", "4", "5", "6"} - {"3"}  # the gap that it splits
    assert apply(reading(20002, "B", 3, 10, 70.0))[0] == {"3", "4", "5", "6", "7", "8", "9"}  # carried on from there
    days, report = apply(reading(20003, "C", 9, 23, 2.0, 30))  # a new reading time of the last day
    assert days == {"9"} and set(report.change) == {"changed"}


def test_a_partition_has_one_file(spark, scratch):
    rows = spark.range(4000).repartition(7).select(F.col("id").alias("x"), (F.col("id") % 5).alias("part"))
    write_partitions(rows, f"{scratch}/t", "part")
    write_partitions(rows.where("part = 2").limit(3), f"{scratch}/t", "part")
    assert len(glob.glob(f"{scratch}/t/part=*/*.parquet")) == 5
    assert spark.read.parquet(f"{scratch}/t").count() == 3200 + 3


def test_state_has_one_folder_a_day_whatever_the_number_of_sites(spark, scratch, tables):
    # made up: four sites with readings on the same two days
    rows = [(100 * s + d, f"site_{s}", *reading(0, "A", d, 10, 4.0)[2:]) for s in range(4) for d in (1, 2)]
    site_refresh.apply_deliveries(spark.createDataFrame(rows, SCHEMAS[METER_READINGS]), scratch, *tables)
    for state in ("slots", "edges"):
        assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/{state}/*=*")) == ["day=2023-05-01", "day=2023-05-02"]
    assert len(files(scratch)) == 4 * 2


def test_small_partitions_are_dealt_to_tasks_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming_tables, "FILES_A_TASK", 5)
    rows = spark.range(400).select(F.col("id").alias("x"), (F.col("id") % 40).alias("part"))
    streaming_tables.write_small_partitions(rows, f"{scratch}/t", 40, "part")
    written = glob.glob(f"{scratch}/t/part=*/*.parquet")
    assert len(written) == 40 and len({os.path.basename(p).split("-")[1] for p in written}) > 1
    assert spark.read.parquet(f"{scratch}/t").count() == 400
