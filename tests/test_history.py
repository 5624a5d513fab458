"""Aligned results, combined prices and archived hours."""

import datetime as dt
import os

import pytest

from support import compare_frames, data_dir
from wattline.operators.align import align_tables
from wattline.plans import market_prices, reports, site_hourly


def write_lines(spark, table, folder):
    """Write a table of lines back into files."""
    os.makedirs(folder)
    found = {}
    for r in table.collect():
        found.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, lines in found.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write("".join(lines[i] + "\n" for i in sorted(lines)))


def test_tables_of_different_columns_align(spark):
    a = spark.createDataFrame([("x", 1, 5.0), ("x", 2, None), (None, 3, 1.0)], "k string, t int, a double")
    b = spark.createDataFrame([("x", 2, "u"), ("y", 1, "v")], "k string, t int, b string")
    c = spark.createDataFrame([(1, "x", 7), (1, "x", 7)], "t int, k string, c int")
    expected = [("x", 1, 5.0, None, 7), ("x", 2, None, "u", None), ("y", 1, None, "v", None)]
    assert sorted(map(tuple, align_tables([a, b, c], ["k", "t"]).collect())) == expected
    assert sorted((r.k, r.t, r.a, r.b, r.c) for r in align_tables([c, b, a], ["k", "t"]).collect()) == expected
    with pytest.raises(ValueError, match="a"):
        align_tables([a, a], ["k", "t"])


def test_prices_come_from_the_first_source_that_has_one(spark):
    day = [f"2023;10;29;{h};{h}.5;{h}.5;" for h in (1, 2)] + ["2023;10;29;6;-3;-3;"]
    report = ["29/10/2023;Marginal price zone A (EUR/MWh);9,5;;7,25;" + ";" * 20]
    files = {"marginalpdbc_20231029.1": ["MARGINALPDBC;", *day, "*"], "market_report_20231029.txt": ["title", "header", *report]}
    lines = spark.createDataFrame([(n, i, t) for n, rows in files.items() for i, t in enumerate(rows, 1)],
                                  "file_name string, line_no int, line string")
    # 00:00 and 01:00 UTC are both 02:00 in Madrid on that day, when summer time ends
    values = ",".join(f'{{"datetime_utc": "2023-10-29T0{h}:00:00Z", "geo_id": 3, "geo_name": "A", "value": {40 + h}}}' for h in (0, 1, 2))
    body = f'{{"indicator": {{"id": 1001, "name": "Price", "values": [{values}]}}}}'
    payloads = spark.createDataFrame([(1, "indicators/1001", dt.datetime(2023, 11, 1), body)],
                                     "payload_id long, endpoint string, fetched_at timestamp_ntz, body string")
    found = {r.ts.hour: tuple(r)[1:] for r in market_prices.combine_prices(lines, payloads).collect()}
    assert found == {0: (1.5, "day_ahead", 8.0), 1: (2.5, "day_ahead", None), 2: (7.25, "report", 32.75), 3: (42.0, "indicator", None),
                     4: (None, None, None), 5: (-3.0, "day_ahead", None)}


def test_ground_truth_has_each_hour_of_the_site_table_once(spark):
    base = data_dir("odd")
    truth = reports.ground_truth_hourly(spark, base).toPandas()
    live = site_hourly.prepare_site_hourly(spark, base).where("ts >= '2023-06-01' and ts < '2023-07-01'").toPandas()
    assert not compare_frames(truth[live.columns], live, ["site_code", "ts"])
    parts = truth[[f"{g}_kwh" for g in site_hourly.LOADS]].fillna(0).sum(axis=1)
    assert (abs(parts - truth.kwh) < 1e-6).all() and truth.number_of_workers.notna().any()
