"""Parsers of the landed market files, indicators and weather."""

import datetime as dt
import json

import pytest

from wattline.sources import indicators, prices
from wattline.sources.weather import current_weather

LINES = "file_name string, line_no int, line string"


def _file(name, body):
    return [(name, i + 1, line) for i, line in enumerate(body)]


def _day(y, m, d, periods, price=50.0):
    head = ["MARGINALPDBC;\r"]
    rows = [f"{y};{m:02d};{d:02d};{p};{price + p};{price + p + 0.5};\r" for p in periods]
    return head + rows + ["*\r"]


def test_price_archive_rules(spark):
    lines = (
        _file("marginalpdbc_20221030.1", _day(2022, 10, 30, range(1, 26)))           # 25 periods
        + _file("marginalpdbc_20230326.1", _day(2023, 3, 26, range(1, 24)))         # 23 periods
        + _file("marginalpdbc_20230101.1", ["Service notice: the file could not be produced.\r"])
        + _file("marginalpdbc_20230102.1", _day(2023, 1, 2, [1], 10.0))
        + _file("marginalpdbc_20230102.2", _day(2023, 1, 2, [1], 20.0))            # higher version wins
        + _file("marginalpdbc_20230103 (1).1", _day(2023, 1, 3, [1]))               # duplicate download
        + _file("marginalpdbc_20230104.1", ["MARGINALPDBC;", "2023;01;04;1;-5;-5; \r", "2023;01;04;2;0;x;", "*"])
        + _file("README.txt", ["2023;01;05;1;1;1;"])
    )
    df = spark.createDataFrame(lines, LINES)
    out = {r.ts: r for r in prices.parse_price_archive(df).collect()}
    oct30 = [r for r in out.values() if r.ts.date() == dt.date(2022, 10, 30)]
    assert len(oct30) == 24 and max(r.period for r in oct30) == 24
    mar26 = sorted(r.ts for r in out.values() if r.ts.date() == dt.date(2023, 3, 26))
    assert len(mar26) == 23 and mar26[-1] == dt.datetime(2023, 3, 26, 22)
    assert out[dt.datetime(2023, 1, 2)].price1 == 21.0 and out[dt.datetime(2023, 1, 2)].file_name.endswith(".2")
    assert not any(r.ts.date() in (dt.date(2023, 1, 1), dt.date(2023, 1, 3), dt.date(2023, 1, 5)) for r in out.values())
    assert out[dt.datetime(2023, 1, 4)].price1 == -5.0
    assert dt.datetime(2023, 1, 4, 1) not in out
    gaps = {r.day: r.reason for r in prices.price_calendar_gaps(df, prices.parse_price_archive(df)).collect()}
    assert gaps[dt.date(2023, 1, 1)] == "no_prices"
    assert gaps[dt.date(2023, 1, 3)] == "no_file"
    assert dt.date(2023, 1, 2) not in gaps


def test_market_report_home_zone(spark):
    header = "DATE;CONCEPT;" + ";".join(f"H{h}" for h in range(1, 25)) + ";"
    cells = ";".join(f"{h},5" if h != 3 else "" for h in range(1, 25))
    lines = _file("market_report_20230402.txt", ["Daily market results 02/04/2023", header,
                                                 f"02/04/2023;Marginal price zone A (EUR/MWh);{cells};",
                                                 f"02/04/2023;Marginal price zone B (EUR/MWh);{cells};"])
    lines += _file("market_report_20230701.txt", ["t", header, f"01/07/2023;Marginal price zone A (EUR/MWh);{cells};"])
    out = sorted(prices.read_market_reports(spark.createDataFrame(lines, LINES), "2023-04-01", "2023-06-30").collect())
    assert len(out) == 24
    assert out[0].ts == dt.datetime(2023, 4, 2, 0) and out[0].price_mwh == 1.5
    assert out[2].price_mwh is None


def test_indicator_payloads(spark):
    # payload bodies invented for the test
    vals = {"indicator": {"id": 7, "name": "Spot PRICE", "values": [
        {"datetime_utc": "2023-06-01T00:00:00Z", "geo_id": 3, "geo_name": "A", "value": 1.0},
        {"datetime_utc": "2023-06-01T01:00:00Z", "geo_id": 3, "geo_name": "A", "value": None},
        {"datetime_utc": "2023-06-01T00:00:00Z", "geo_id": 8, "geo_name": "B", "value": 2.0}]}}
    newer = json.loads(json.dumps(vals))
    newer["indicator"]["values"][0]["value"] = 5.0
    other = {"indicator": {"id": 8, "name": "Wind", "values": [
        {"datetime_utc": "2023-06-01T00:00:00Z", "geo_id": 3, "geo_name": "A", "value": 9.0}]}}
    cat1 = {"indicators": [{"id": 7, "name": "Spot PRICE", "short_name": "old"}, {"id": 8, "name": "Wind", "short_name": "W"}]}
    cat2 = {"indicators": [{"id": 7, "name": "Spot PRICE", "short_name": "new"}]}
    t = dt.datetime(2023, 6, 2)
    rows = [(1, "indicators/7", t, json.dumps(vals)), (2, "indicators/7", t + dt.timedelta(hours=1), json.dumps(newer)),
            (3, "indicators/8", t, json.dumps(other)), (4, "indicators", t, json.dumps(cat1)),
            (5, "indicators", t + dt.timedelta(days=1), json.dumps(cat2))]
    df = spark.createDataFrame(rows, "payload_id long, endpoint string, fetched_at timestamp_ntz, body string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(indicators.indicator_values(df).collect(), key=lambda r: r.ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.indicator_id, r.ts, r.value) for r in got] == [(7, dt.datetime(2023, 6, 1, 0), 5.0),
                                                             (7, dt.datetime(2023, 6, 1, 1), None)]
    cat = {r.indicator_id: r for r in indicators.indicator_catalog(df).collect()}
    assert cat[7].short_name == "new" and cat[7].is_price and not cat[8].is_price


def test_weather_profiles(spark):
    rows = [(1, dt.date(2023, 6, 1), 20.0, 25.0, 15.0, 50.0, 0.0, 3.0, 5.0, " Rain ", dt.datetime(2023, 6, 2)),
            (1, dt.date(2023, 6, 1), 21.0, 25.0, 15.0, 60.0, 0.0, 3.0, 5.0, "RAIN", dt.datetime(2023, 6, 3))]
    schema = ("station_id long, obs_date date, temp double, tempmax double, tempmin double, humidity double, "
              "precip double, windspeed double, uvindex double, conditions string, issued_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    got = current_weather(df).collect()
    assert len(got) == 1 and got[0].humidity == 0.6 and got[0].conditions == "RAIN"
    assert current_weather(df, "minimal").columns == ["station_id", "obs_date", "temp", "tempmax", "tempmin", "humidity"]
    with pytest.raises(ValueError):
        current_weather(df, "everything")
    with pytest.raises(ValueError):
        current_weather(df.drop("uvindex"), "essential")
