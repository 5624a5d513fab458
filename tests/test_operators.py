"""Keyed operators on small frames built by the tests, including odd rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattline.operators import cleaning, ordered, profile
from wattline.operators.resample import resample_hourly
from wattline.sources.meters import current_readings, merge_current_readings

T0 = dt.datetime(2023, 6, 3, 8, 0)


def _series(spark, values, key="a"):
    rows = [(key, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, pos int, value double")


def test_interpolation_by_position(spark):
    df = ordered.interpolate_linear(_series(spark, [None, 1.0, None, None, 4.0, None]), ["k"], ["value"],
                                    flag_col="filled")
    rows = df.orderBy("pos").collect()
    assert [r.value for r in rows] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert [r.filled for r in rows] == [False, False, True, True, False, True]


def test_interpolation_keys_are_independent(spark):
    a = _series(spark, [1.0, None, 3.0], "a").unionByName(_series(spark, [None, None, 9.0], "b"))
    rows = ordered.interpolate_linear(a, ["k"], ["value"]).orderBy("k", "pos").collect()
    assert [r.value for r in rows] == [1.0, 2.0, 3.0, None, None, 9.0]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-100, 100)), min_size=1, max_size=12))
def test_interpolation_matches_pandas_and_keeps_observations(spark, values):
    got = [r.value for r in ordered.interpolate_linear(_series(spark, values), ["k"], ["value"])
           .orderBy("pos").collect()]
    s = pd.Series(values, dtype="float64")
    expected = s.interpolate(method="linear", limit_area=None)
    first = s.first_valid_index()
    if first is not None:
        expected.iloc[:first] = np.nan
    for g, e, v in zip(got, expected.tolist(), values):
        if v is not None:
            assert g == v
        if np.isnan(e):
            assert g is None
        else:
            assert g == pytest.approx(e)


def test_outlier_fences_and_strategies(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])],
                               "k string, pos int, value double")
    stats = cleaning.quartile_stats(df, ["k"]).first()
    assert (stats.lower_fence, stats.upper_fence) == (-1.0, 7.0)
    med = cleaning.replace_outliers(df, ["k"], "median", flag_col="chg").orderBy("pos").collect()
    assert [r.value for r in med] == [1.0, 2.0, 3.0, 4.0, 3.0, 3.0]
    assert [r.chg for r in med] == [False, False, False, False, True, True]
    rem = cleaning.replace_outliers(df, ["k"], "remove").orderBy("pos").collect()
    assert [r.value for r in rem] == [1.0, 2.0, 3.0, 4.0]
    win = cleaning.winsorize(df, ["k"]).orderBy("pos").collect()
    assert [r.value for r in win] == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_unknown_strategies_are_rejected(spark):
    df = _series(spark, [1.0])
    with pytest.raises(ValueError):
        cleaning.replace_outliers(df, ["k"], "average")
    with pytest.raises(ValueError):
        cleaning.fix_negatives(df, "average")
    with pytest.raises(ValueError):
        cleaning.impute_statistic(df, ["k"], "mode")


def test_all_null_channel_stays_null(spark):
    df = _series(spark, [None, None])
    assert [r.value for r in cleaning.clean_values(df, ["k"]).collect()] == [None, None]


def _readings(spark, rows):
    schema = "reading_id long, site_code string, channel string, time_text string, value double, received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_current_value_latest_delivery_wins_and_merge_is_idempotent(spark):
    r0 = dt.datetime(2023, 6, 3, 8, 20)
    rows = [
        (1, "s", "m_Electric_Active Power", "03/06/23 08:00", 10.0, r0),
        (1, "s", "m_Electric_Active Power", "03/06/23 08:00", 10.0, r0),          # exact repeat
        (2, "s", "m_Electric_Active Power", "3/6/23 8:00", float("nan"), r0 + dt.timedelta(hours=5)),  # correction
        (3, "s", "m_Electric_Active Power", "03/06/23 08:15", 12.0, r0),
        (4, "s", "m_Electric_Active Power", "31/04/23 10:00", 1.0, r0),          # impossible date
    ]
    cur = {r.ts: r for r in current_readings(_readings(spark, rows)).collect()}
    assert len(cur) == 2
    assert cur[T0].value is None and cur[T0].reading_id == 2 and cur[T0].deliveries == 2
    ledger, first = merge_current_readings(None, _readings(spark, rows[:2]))
    ledger2, second = merge_current_readings(ledger, _readings(spark, rows))
    ledger3, again = merge_current_readings(ledger2, _readings(spark, rows))
    assert ledger3.count() == ledger2.count() == 4
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_resampling_sums_energy_and_averages_power(spark):
    r = dt.datetime(2023, 6, 3, 3, 0)
    rows = [
        (1, "s", "m_Electric_Active Energy", "03/06/23 00:10", 1.0, r),
        (2, "s", "m_Electric_Active Energy", "03/06/23 02:10", 2.0, r),
        (3, "s", "m_Electric_Active Power", "03/06/23 00:10", 1.0, r),
        (4, "s", "m_Electric_Active Power", "03/06/23 02:10", 2.0, r),
        (5, "s", "m_Air_Quantity (m3)", "03/06/23 00:10", None, r),
    ]
    out = resample_hourly(current_readings(_readings(spark, rows))).orderBy("channel", "ts").collect()
    energy = [r.value for r in out if "Energy" in r.channel]
    power = [r.value for r in out if "Power" in r.channel]
    volume = [r.value for r in out if "Quantity" in r.channel]
    assert energy == [1.0, 0.0, 2.0] and power == [1.0, None, 2.0] and volume == [0.0]


def test_first_rows_is_a_top_n_per_key(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "k string, v int")
    got = profile.first_rows(df, ["k"], [F.col("v").desc()], 3).orderBy("k", "rank").collect()
    assert [(r.k, r.v, r.rank) for r in got] == [("a", 9, 1), ("a", 8, 2), ("a", 7, 3), ("b", 1, 1)]


def test_results_do_not_depend_on_partitioning(spark):
    values = [float(i % 7) if i % 5 else None for i in range(200)]
    df = spark.createDataFrame([("a" if i % 2 else "b", i, v) for i, v in enumerate(values)],
                               "k string, pos int, value double")
    one = ordered.interpolate_linear(df.coalesce(1), ["k"], ["value"]).orderBy("k", "pos").collect()
    many = ordered.interpolate_linear(df.repartition(13), ["k"], ["value"]).orderBy("k", "pos").collect()
    assert one == many
