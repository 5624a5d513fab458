"""File connectors and wide-table operators on files written by the test."""

import datetime as dt
import os

import pytest

from wattline.operators import wide
from wattline.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_meter_csv_folder_to_long_rows(spark, scratch):
    d = os.path.join(scratch, "meters")
    _write(os.path.join(d, "site a.csv"),
           "Time,02 Production_Electric_Active Power,02 Production_Electric_Power Factor,Unnamed: 3\n"
           "03/06/23 08:00,100,0.8,\n03/06/23 08:15,,-0.8,\n03/06/23 08:30,140,0,\n")
    _write(os.path.join(d, "site_b.csv"), "Time,01 General_Electric_Active Power\n3/6/23 8:00,5\n")
    _write(os.path.join(d, "notes.txt"), "not a csv")
    rows = sorted(tuple(r) for r in files.read_meter_csv(spark, d).collect())
    assert ("site a", "03/06/23 08:00", "02 Production_Electric_Active Power", 100.0) in rows
    assert ("site a", "03/06/23 08:15", "02 Production_Electric_Active Power", None) in rows
    assert ("site_b", "3/6/23 8:00", "01 General_Electric_Active Power", 5.0) in rows
    assert len(rows) == 7 and not any("Unnamed" in r[2] for r in rows)
    assert files.read_meter_csv(spark, os.path.join(scratch, "absent")).count() == 0


def test_price_and_weather_csv(spark, scratch):
    p = os.path.join(scratch, "prices")
    _write(os.path.join(p, "2023.csv"), " Date , Price1 ,Price2\n2023-01-01 00:00:00,50.5,50\n2023-01-01 01:00:00,x,1\n")
    got = files.read_price_csv(spark, p).orderBy("ts").collect()
    assert [(r.ts, r.price_mwh) for r in got] == [(dt.datetime(2023, 1, 1, 0), 50.5), (dt.datetime(2023, 1, 1, 1), None)]
    with pytest.raises(ValueError):
        files.read_price_csv(spark, p, price_column="Price9")
    w = os.path.join(scratch, "weather.csv")
    _write(w, "datetime,temp,tempmax,tempmin,humidity,precip,windspeed,uvindex,conditions\n"
              "2023-06-01,20,25,15,50,0,3,5, Rain \nnot-a-date,1,2,0,10,0,0,0,Clear\n")
    rows = files.read_weather_csv(spark, w).collect()
    assert rows[0].obs_date == dt.date(2023, 6, 1) and rows[0].humidity == 0.5 and rows[0].conditions == "Rain"
    assert rows[1].obs_date is None
    assert files.read_weather_csv(spark, w, "minimal").columns == ["obs_date", "temp", "tempmax", "tempmin", "humidity"]
    with pytest.raises(ValueError):
        files.read_weather_csv(spark, w, "everything")


def test_forecast_dir_and_run_csv(spark, scratch):
    d = os.path.join(scratch, "forecasts")
    for name in ("number_of_workers", "active computers"):
        _write(os.path.join(d, f"{name}_forecast_results.csv"),
               "Time,Real Values,Forecasting Values\n2023-06-01 00:00:00,3,2.5\n")
    _write(os.path.join(d, "merged.csv"), "Time,x\n1,2\n")
    got = sorted((r.series, r.actual, r.forecast) for r in files.read_forecast_dir(spark, d).collect())
    assert got == [("active computers", 3.0, 2.5), ("number_of_workers", 3.0, 2.5)]
    out = os.path.join(scratch, "runs")
    df = spark.createDataFrame([("s1", 1.0), ("s2", 2.0)], "site_code string, v double")
    files.write_run_csv(df, out, "20230601T000000")
    back = spark.read.option("header", True).csv(out)
    assert sorted((r.site_code, r.run_id) for r in back.collect()) == [("s1", "20230601T000000"), ("s2", "20230601T000000")]


def test_wide_table_operations(spark):
    long = spark.createDataFrame([
        ("s", 1, "02 Prod_Electric_Active Power (kW)", 100.0), ("s", 1, "02 Prod_Electric_Power Factor (real)", -0.8),
        ("s", 1, "06 Offices Z3 AC_Electric_Active Power (kW)", 10.0), ("s", 1, "08 Offices Z10_Electric_Active Power (kW)", 4.0),
        ("s", 1, "01 General_Electric_Active Power (kW)", 999.0), ("s", 1, "03 Comp_Air_Flow Rate (m3/h)", 7.0),
    ], "site_code string, ts int, channel string, value double")
    chans = [r.channel for r in long.select("channel").distinct().collect()]
    w = wide.pivot_channels(long, chans)
    w = wide.add_apparent_power(wide.add_active_energy(w))
    row = w.first().asDict()
    assert row["02 Prod_Electric_Active Energy (kWh)"] == 25.0
    assert row["02 Prod_Electric_Apparent Power (kVa)"] == 125.0
    t = wide.unit_total(w, "kW").first().asDict()
    assert t["Total_kW"] == 114.0
    z = wide.zone_totals(w).first().asDict()
    assert z["Z3_total"] == 10.0 and z["Z10_total"] == 4.0
    assert wide.zone_totals(w, ac_only=True).first().asDict()["Z3_AC_total"] == 10.0
    summed = wide.row_sum(w, "(kWh)", exclude=["01 General_Electric_Active Energy (kWh)"]).first().asDict()
    assert summed["sum_of_(kWh)"] == 28.5
    assert "01 General_Electric_Active Power (kW)" not in wide.drop_by_keyword(w, ["General"]).columns
    assert wide.reorder_columns(w, ["ts", "nope"]).columns[0] == "ts"
    stripped = wide.rename_columns(w, old=" (kW)", new="", keep=["site_code", "ts"])
    assert "02 Prod_Electric_Active Power" in stripped.columns and "site_code" in stripped.columns
    with pytest.raises(ValueError):
        wide.rename_columns(w, {"ts": "site_code"})
    named = spark.createDataFrame([(1, 2.0, 3.0)], "ts int, `m_Electric_Active Energy` double, `m_Electric_Active Energy (kWh)` double")
    with pytest.raises(ValueError):
        wide.annotate_units(named, keep=["ts"])
    ok = spark.createDataFrame([(1, 2.0)], "ts int, `m_Air_Flow Rate` double")
    assert wide.annotate_units(ok, keep=["ts"]).columns == ["ts", "m_Air_Flow Rate (m3/h)"]
