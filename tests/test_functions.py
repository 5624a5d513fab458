"""Hand-computed cases for the column expressions."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions import formulas as fm
from wattline.functions import times as tm
from wattline.operators import dispatch as D
from wattline.plans.models import disaggregate
from wattline.sources.meters import reading_times


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_reading_time_accepts_padded_and_unpadded(spark):
    rows = [("03/06/23 08:00",), ("3/6/23 8:00",), (" 05/05/23 09:15 ",), ("1/1/99 0:5",), ("\t7/4/23 23:59\r",)]
    got = _one(spark, tm.parse_reading_time("t"), rows, "t string")
    assert got == [dt.datetime(2023, 6, 3, 8), dt.datetime(2023, 6, 3, 8), dt.datetime(2023, 5, 5, 9, 15),
                   dt.datetime(2099, 1, 1, 0, 5), dt.datetime(2023, 4, 7, 23, 59)]


def test_parse_reading_time_rejects_impossible_and_other_layouts(spark):
    rows = [("31/04/23 10:00",), ("01/06/23 24:00",), ("2023-06-01 10:00",), ("n/a",), ("",), (None,),
            ("##/##/## ##:##",), ("01/06/2023 10:00",), ("29/02/23 10:00",), ("01/13/23 10:00",)]
    assert _one(spark, tm.parse_reading_time("t"), rows, "t string") == [None] * len(rows)


def test_junk_of_digits_is_no_reading_time(spark):
    rows = [("2147483647",), ("1/1/2147483647 1:1",), ("1/2/3/04 5:06",), ("1/2/23 4:5 6:7",)]
    assert _one(spark, tm.parse_reading_time("t"), rows, "t string") == [None] * len(rows)


def test_each_reading_time_text_is_parsed_once(spark):
    rows = [("a", t) for t in ("03/06/23 08:00", "3/6/23 8:00", "03/07/23 08:00", "n/a", None) for _ in range(3)]
    times = reading_times(spark.createDataFrame(rows, "site_code string, time_text string"), "2023-07-01 00:00:00")
    assert [tuple(r) for r in times.collect()] == [("a", dt.datetime(2023, 6, 3, 8))]
    plan = times._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [line for line in plan if tm.READING_TIME_PATTERN in line]
    assert parsing and all(re.search(r"Aggregate \[site_code#\d+, time_text#\d+\]", line) for line in parsing)


def test_has_measure_agrees_with_taking_the_channel_apart(spark):
    names = ["01 A_Electric_Active Power", "01 A_Electric_Active Power (kW)", "Active Power", "A_Active Power", "A_B_Active Power x",
             "A_Active Power_Flow", "A_B_C_Active Power", "A_B_Power Factor", None]
    wanted = F.coalesce(ch.has_measure("c", "Active Power"), F.lit(False))
    assert _one(spark, wanted, [(n,) for n in names], "c string") == [True, True] + [False] * 7


def test_unpadded_flag(spark):
    rows = [("03/06/23 08:00",), ("3/06/23 08:00",), ("03/06/23 8:00",)]
    assert _one(spark, tm.is_unpadded("t"), rows, "t string") == [False, True, True]


def test_floor_hour_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _one(spark, tm.floor_hour(F.col("t").cast("timestamp_ntz")), [("2023-06-03 08:47:00",)], "t string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 6, 3, 8)]


def test_channel_parts(spark):
    rows = [("04 Chiller Group_Electric_Active Power (kW)",), ("06 Offices Z3 AC_Electric_Power Factor",),
            ("Unnamed: 17",), ("a_b",), ("x_y_Odd_Measure",)]
    df = spark.createDataFrame(rows, "c string")
    got = df.select(ch.meter("c"), ch.measure("c"), ch.is_junk("c"), ch.channel_unit("c")).collect()
    assert [tuple(r) for r in got] == [
        ("04 Chiller Group", "Active Power", False, "kW"),
        ("06 Offices Z3 AC", "Power Factor", False, "real"),
        ("Unnamed: 17", None, True, None),
        ("a", None, True, None),
        ("x", "Odd_Measure", False, None),
    ]


def test_annotation_is_idempotent(spark):
    rows = [("m_Electric_Active Energy",), ("m_Electric_Active Energy (kWh)",), ("m_Air_Flow Rate",),
            ("m_Air_Unknown",)]
    df = spark.createDataFrame(rows, "c string")
    once = df.select(ch.annotated("c", ch.channel_unit("c")).alias("c"))
    twice = once.select(ch.annotated("c", ch.channel_unit("c")).alias("c"))
    assert [r.c for r in once.collect()] == ["m_Electric_Active Energy (kWh)", "m_Electric_Active Energy (kWh)",
                                             "m_Air_Flow Rate (m3/h)", "m_Air_Unknown"]
    assert [r.c for r in twice.collect()] == [r.c for r in once.collect()]


def test_zone_and_ac_words(spark):
    rows = [("06 Offices Z3 AC",), ("08 Offices Z10",), ("09 offices z1 ac",), ("07 Zone Z1AC",), ("05 Lab",)]
    df = spark.createDataFrame(rows, "m string")
    got = [tuple(r) for r in df.select(ch.zone_of("m"), ch.has_word("m", "AC")).collect()]
    assert got == [("Z3", True), ("Z10", False), ("Z1", True), (None, False), (None, False)]


def test_heat_index_cases(spark):
    got = _one(spark, fm.heat_index_c("t", "h"), [(20.0, 0.5), (32.0, 0.7)], "t double, h double")
    assert got == [20.0, 40.41]


def test_diurnal_temperature(spark):
    got = _one(spark, fm.diurnal_temperature(F.lit(10.0), F.lit(30.0), "h"), [(2,), (8,), (14,)], "h int")
    assert [round(v, 9) for v in got] == [10.0, 20.0, 30.0]


def test_chiller_settings_and_thermal_bounds(spark):
    rows = [(17.0,), (18.0,), (29.0,), (40.0,), (45.0,), (None,)]
    df = spark.createDataFrame(rows, "hi double")
    b = D.bounds(F.lit(dt.datetime(2023, 6, 1, 12)).cast("timestamp_ntz"), F.lit(100.0), F.col("hi"))
    got = df.select(fm.chiller_set_point("hi"), fm.chiller_count("hi"), b["num_active_chiller"][0]).collect()
    assert [tuple(r) for r in got] == [(18, 0, 2.0), (18, 0, 2.0), (22, 5, 5.0), (25, 10, 10.0), (25, 13, 10.0),
                                       (None, None, None)]


def test_energy_cost_case(spark):
    got = spark.createDataFrame([(90.0, 80.0)], "kwh double, p double").select(
        (F.col("kwh") * F.col("p") / 1000.0).alias("c")).first().c
    assert math.isclose(got, 7.2)


@pytest.mark.parametrize("price,vehicle,standby", [(110.0, 200.0, 0.0), (111.0, 175.0, 0.0), (116.0, 175.0, 1.0)])
def test_price_bounds_at_peak(spark, price, vehicle, standby):
    b = D.bounds(F.lit(dt.datetime(2023, 6, 1, 9)).cast("timestamp_ntz"), F.lit(price), F.lit(25.0))
    row = spark.range(1).select(b["power_transport_vehicles"][0].alias("v"),
                                b["standby_power_down"][0].alias("s")).first()
    assert (row.v, row.s) == (vehicle, standby)


@pytest.mark.parametrize("hour,kwh", [(9, 38.51895719), (19, 31.975901825), (3, 25.60784646)])
def test_data_center_energy_at_band_minimums(spark, hour, kwh):
    b = D.bounds(F.lit(dt.datetime(2023, 6, 1, hour)).cast("timestamp_ntz"), F.lit(100.0), F.lit(25.0))
    counts = [b[c][0] for c in ("servers", "poe_switches", "non_poe_switches", "hdds", "ssds")]
    got = spark.range(1).select(D.data_center_energy_at(counts).alias("e")).first().e
    assert math.isclose(got, kwh, rel_tol=1e-12)


def test_disaggregation_case(spark):
    df = spark.createDataFrame([(20.0,), (0.5,), (None,)], "y double")
    counts = disaggregate("y")
    rows = df.select(*[v.alias(k) for k, v in counts.items()]).collect()
    assert tuple(rows[0]) == (55, 46, 10, 1, 1)
    assert tuple(rows[1]) == (1, 1, 1, 1, 1)
    assert tuple(rows[2]) == (None,) * 5
    modelled = sum(c * x for c, x in zip(fm.DATA_CENTER_RATES, rows[0]))
    assert math.isclose(modelled, 20.0077, abs_tol=1e-4)


def test_round_half_even(spark):
    # Python's round is half-even on the same scaled doubles (12.5 -> 12, 13.5 -> 14)
    xs = [2.345, 0.125, 1.005, 0.135, -0.125]
    got = _one(spark, fm.round_half_even("x", 2), [(x,) for x in xs], "x double")
    assert got == [round(x * 100.0) / 100.0 for x in xs]
    assert got[1] == 0.12 and got[3] == 0.14


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 6, 3, 6, 0),)], "ts timestamp_ntz")
    row = df.select(*[v.alias(k) for k, v in tm.calendar_features("ts").items()]).first()
    assert row.is_weekend == 1
    assert math.isclose(row.hour_sin, 1.0)
    assert math.isclose(row.dow_sin, math.sin(2 * math.pi * 5 / 7))
    assert math.isclose(row.dom_cos, math.cos(2 * math.pi * 3 / 31))
