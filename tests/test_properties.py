"""Properties: conservation under resampling, independence between sites."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import compare_frames, data_dir
from wattline.operators.resample import resample_hourly
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.site_hourly import site_hourly_from_tables
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.sources.meters import current_readings
from wattline.sources.tables import METER_READINGS, SITES, read_table

SCHEMA = "reading_id long, site_code string, channel string, time_text string, value double, received_at timestamp_ntz"


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.floats(0, 500))), min_size=1, max_size=30))
def test_resampling_conserves_energy(spark, points):
    t0 = dt.datetime(2023, 6, 1)
    rows = []
    for i, (slot, v) in enumerate(points):
        ts = t0 + dt.timedelta(minutes=15 * slot)
        rows.append((i, "s", "m_Electric_Active Energy", ts.strftime("%d/%m/%y %H:%M"), v, t0 + dt.timedelta(seconds=i)))
    cur = current_readings(spark.createDataFrame(rows, SCHEMA))
    expected = cur.agg(F.sum("value")).first()[0] or 0.0
    hourly = resample_hourly(cur)
    got = hourly.agg(F.sum("value")).first()[0]
    assert abs(got - expected) < 1e-6
    span = hourly.agg(F.min("ts"), F.max("ts"), F.count("*")).first()
    assert span[2] == int((span[1] - span[0]).total_seconds() // 3600) + 1


def test_adding_a_site_leaves_the_others_unchanged(spark):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, METER_READINGS)
    prices, weather, sites = (prepare_price_archive(spark, base), prepare_weather_hourly(spark, base),
                              read_table(spark, base, SITES))
    one = raw.where(F.col("site_code") == "site_main")
    alone = site_hourly_from_tables(one, prices, weather, sites).toPandas()
    together = site_hourly_from_tables(raw, prices, weather, sites).where(F.col("site_code") == "site_main").toPandas()
    assert len(alone) > 0
    assert not compare_frames(together, alone, ["site_code", "ts"])
