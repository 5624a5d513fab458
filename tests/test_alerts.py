"""Power alerts equal a walk through the deliveries in order, whatever the batches."""

import datetime as dt
import random

from wattline.sources.tables import SCHEMAS
from wattline.streaming.alerts import run_power_alerts

START = dt.datetime(2023, 6, 1, 8)
LIMITS = {"s": 100.0, "t": 60.0, "u": None}


def _deliveries(rng, n):
    """Made-up readings of three meters, with corrections, gaps and copies."""
    rows = []
    for i in range(n):
        channel = rng.choice(["01 General", "02 Production", "03 Offices"]) + "_Electric_Active Power"
        text = rng.choice(["01/06/23 08:00", "1/6/23 8:15", "01/06/23 08:15", "02/06/23 00:00", "soon"])
        value = rng.choice([None, float("nan"), *[float(v) for v in range(10, 90, 10)]])
        rows.append((i, rng.choice("stu"), channel, text, value, START + dt.timedelta(minutes=i // 2)))
        if rng.random() < 0.2:
            rows.append(rng.choice(rows))
    return rows


def _walk(rows):
    times = {"01/06/23 08:00": START, "1/6/23 8:15": START + dt.timedelta(minutes=15),
             "01/06/23 08:15": START + dt.timedelta(minutes=15), "02/06/23 00:00": dt.datetime(2023, 6, 2)}
    values, alerts = {}, {}
    for _, site, channel, text, value, received in sorted(set(rows), key=lambda r: (r[5], r[0])):
        if text not in times or "General" in channel or LIMITS[site] is None:
            continue
        slot = values.setdefault((site, times[text]), {})
        slot[channel] = value if value == value and value is not None else 0.0
        if sum(slot.values()) > LIMITS[site]:
            alerts.setdefault((site, times[text]), (received, sum(slot.values())))
    return {k: (*first, sum(values[k].values()), sum(values[k].values()) > LIMITS[k[0]]) for k, first in alerts.items()}


def _table(df):
    return {(r.site_code, r.ts): (r.alerted_at, r.alert_kw, r.final_kw, r.confirmed) for r in df.collect()}


def test_alerts_are_issued_once_across_batches_and_restarts(spark, scratch):
    land, state, ckpt = f"{scratch}/land", f"{scratch}/state", f"{scratch}/ckpt"
    sites = spark.createDataFrame(list(LIMITS.items()), "site_code string, contracted_kw double")
    rows = _deliveries(random.Random(3), 90)
    for start, end in ((0, 30), (30, 60), (60, len(rows))):
        spark.createDataFrame(rows[start:end], SCHEMAS["meter_readings"]).coalesce(1).write.mode("append").parquet(land)
        out = _table(run_power_alerts(spark, land, sites, state, ckpt, files_per_batch=1))
        assert out == _walk(rows[:end]) and out
    issued = spark.read.parquet(f"{state}/issued").collect()
    assert sorted((r.site_code, r.ts) for r in issued) == sorted(out)
    assert {(r.site_code, r.ts): (r.alerted_at, r.alert_kw) for r in issued} == {k: v[:2] for k, v in out.items()}
    assert len({r.batch_id for r in issued}) > 1
    assert _table(run_power_alerts(spark, land, sites, state, ckpt)) == out
