"""Streaming jobs equal their batch definitions across batches and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from support import compare_frames
from wattline.sources import operations as ops
from wattline.sources import prices
from wattline.sources.tables import SCHEMAS
from wattline.streaming import alerts, landing, readings


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _price_file(name, y, m, d, base):
    lines = ["MARGINALPDBC;\r"] + [f"{y};{m:02d};{d:02d};{p};{base + p};{base + p};\r" for p in range(1, 25)] + ["*\r"]
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def test_price_stream_upserts_versions_across_restart(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    schema = SCHEMAS["market_file_lines"]
    first = _price_file("marginalpdbc_20230102.2", 2023, 1, 2, 20.0) + _price_file("marginalpdbc_20221231.1", 2022, 12, 31, 5.0)
    second = (_price_file("marginalpdbc_20230102.1", 2023, 1, 2, 10.0)      # lower version arrives later
              + _price_file("marginalpdbc_20221231.3", 2022, 12, 31, 7.0)   # higher version replaces
              + _price_file("marginalpdbc_20230103 (1).1", 2023, 1, 3, 1.0))
    _land(spark, first, schema, land)
    landing.run_price_files(spark, land, state, ckpt, files_per_batch=1)
    _land(spark, second, schema, land)
    out = landing.run_price_files(spark, land, state, ckpt, files_per_batch=1).toPandas()
    batch = prices.parse_price_archive(spark.createDataFrame(first + second, schema)).toPandas()
    assert not compare_frames(out, batch[out.columns], ["ts"])
    assert len(out) == 48
    assert set(out.file_name) == {"marginalpdbc_20230102.2", "marginalpdbc_20221231.3"}
    # a still higher version that holds prose (made up for the test) removes the day's prices
    prose = [("marginalpdbc_20230102.3", 1, "The file could not be produced.\r")]
    _land(spark, prose, schema, land)
    out = landing.run_price_files(spark, land, state, ckpt, files_per_batch=1).toPandas()
    batch = prices.parse_price_archive(spark.createDataFrame(first + second + prose, schema)).toPandas()
    assert not compare_frames(out, batch[out.columns], ["ts"])
    assert set(out.file_name) == {"marginalpdbc_20221231.3"}


def test_operations_stream_keeps_the_latest_entry(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    schema = SCHEMAS["operations_log"]
    n = len(schema.fields)
    h = dt.datetime(2023, 6, 1, 10)

    def entry(eid, recorded, workers):
        row = [None] * n
        row[0], row[1], row[2] = eid, "s", h
        row[schema.fieldNames().index("number_of_workers")] = workers
        row[-1] = recorded
        return tuple(row)

    _land(spark, [entry(2, h + dt.timedelta(hours=3), 7)], schema, land)
    landing.run_operations_upsert(spark, land, state, ckpt)
    _land(spark, [entry(1, h + dt.timedelta(hours=1), 5), entry(3, h + dt.timedelta(hours=2), -1)], schema, land)
    out = landing.run_operations_upsert(spark, land, state, ckpt).collect()
    assert len(out) == 1 and (out[0].entry_id, out[0].entries, out[0].number_of_workers) == (2, 3, 7)
    batch = ops.latest_entries(spark.createDataFrame(
        [entry(2, h + dt.timedelta(hours=3), 7), entry(1, h + dt.timedelta(hours=1), 5),
         entry(3, h + dt.timedelta(hours=2), -1)], schema)).first()
    assert (batch.entry_id, batch.entries) == (2, 3)


def _delivery(rid, channel, text, value, received):
    return (rid, "s", channel, text, value, received)


def test_hourly_energy_stream_with_lateness_and_restart(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    schema = SCHEMAS["meter_readings"]
    p = "02 Production_Electric_Active Power"
    t = dt.datetime(2023, 6, 1, 8, 20)
    first = [_delivery(1, p, "01/06/23 08:00", 40.0, t), _delivery(1, p, "01/06/23 08:00", 40.0, t),
             _delivery(2, p, "01/06/23 08:15", float("nan"), t),
             _delivery(3, "01 General_Electric_Active Power", "01/06/23 08:00", 999.0, t)]
    second = [_delivery(4, p, "1/6/23 8:00", 80.0, t + dt.timedelta(hours=1)),       # correction in time
              _delivery(5, p, "01/06/23 08:30", 20.0, t + dt.timedelta(hours=3)),   # late: after 11:00
              _delivery(6, p, "n/a", 1.0, t)]
    _land(spark, first, schema, land)
    readings.run_site_hourly_energy(spark, land, state, ckpt)
    _land(spark, second, schema, land)
    out = readings.run_site_hourly_energy(spark, land, state, ckpt).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.ts, row.kwh, row.slots, row.late) == (dt.datetime(2023, 6, 1, 8), 20.0, 2, 1)


def test_reading_quality_counts_repeats_across_batches(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    schema = SCHEMAS["meter_readings"]
    t = dt.datetime(2023, 6, 1, 8, 20)
    a = _delivery(1, "m_Electric_Active Power", "01/06/23 08:00", 1.0, t)
    _land(spark, [a, _delivery(2, "Unnamed: 3", "01/06/23 08:00", None, t)], schema, land)
    _land(spark, [a, _delivery(3, "m_Electric_Active Power", "bad", 1.0, t),
                  _delivery(4, "m_Electric_Active Power", "01/06/23 08:15", None, t)], schema, land)
    out = readings.run_reading_quality(spark, land, state, ckpt, files_per_batch=1).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.rows, r.repeats, r.ok, r.bad_time, r.junk_channel, r.no_value) == (5, 1, 1, 1, 1, 1)
    again = readings.run_reading_quality(spark, land, state, ckpt, files_per_batch=1).collect()
    assert [tuple(x) for x in again] == [tuple(r)]


def test_stream_state_partitions_by_site_and_day(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    schema = SCHEMAS["meter_readings"]
    t = dt.datetime(2023, 6, 1, 8, 20)
    _land(spark, [_delivery(1, "02 Production_Electric_Active Power", "01/06/23 08:00", 4.0, t)], schema, land)
    readings.run_site_hourly_energy(spark, land, state, ckpt)
    hourly = spark.read.parquet(f"{state}/hourly")
    assert {"site_code", "day"} <= set(hourly.columns)
    assert hourly.where(F.col("site_code") == "s").count() == 1


def test_stream_state_files_do_not_grow_with_sites(spark, scratch):
    land, schema = f"{scratch}/land", SCHEMAS["meter_readings"]
    t = dt.datetime(2023, 6, 1, 8, 20)
    rows = [(i, f"site {i}", "02 Production_Electric_Active Power", "01/06/23 08:00", 4.0, t) for i in range(12)]
    _land(spark, rows, schema, land)
    assert readings.run_site_hourly_energy(spark, land, f"{scratch}/energy", f"{scratch}/ckpt1").count() == 12
    assert readings.run_reading_quality(spark, land, f"{scratch}/quality", f"{scratch}/ckpt2").count() == 12
    sites = spark.createDataFrame([(f"site {i}", 1.0) for i in range(12)], "site_code string, contracted_kw double")
    assert alerts.run_power_alerts(spark, land, sites, f"{scratch}/alerts", f"{scratch}/ckpt3").count() == 12
    n, at = len(SCHEMAS["operations_log"].fields), dt.datetime(2023, 6, 1, 10)
    entries = [(i, f"site {i}", at, *[None] * (n - 4), at) for i in range(12)]
    _land(spark, entries, SCHEMAS["operations_log"], f"{scratch}/log")
    assert landing.run_operations_upsert(spark, f"{scratch}/log", f"{scratch}/operations", f"{scratch}/ckpt4").count() == 12
    for table in ("energy/slots", "energy/hourly", "quality/ledger", "quality/quality", "alerts/deliveries", "alerts/alerts",
                  "operations/entries", "operations/current"):
        assert len(spark.read.parquet(f"{scratch}/{table}").inputFiles()) == 1, table
