"""The hourly optimum equals brute force over every feasible setting."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators import dispatch as D

FEATURES = {
    "production": ["power_transport_vehicles", "production_schedule", "maintenance_status",
                   "volume_production_waste", "number_of_workers"],
    "air_handling": ["operational_presence", "fabric_in_chamber", "testing_schedule", "workload",
                     "standby_power_down"],
    "offices": ["lightbulbs_active", "active_wall_plugs", "active_computers", "active_printers",
                "active_coffee_machines"],
    "chiller": ["heat_index_minus_set_point", "power_factor", "num_active_chiller"],
}
PARAMS = ["production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
          "operational_presence", "fabric_in_chamber", "testing_schedule", "workload",
          "lightbulbs_active", "active_wall_plugs", "active_computers"]


def test_offices_corner_can_be_infeasible(spark):
    # off-peak: printers 1..6, coffee 2..6; energy = -10 + 2 printers + 3 coffee
    energy = D.best_integer_choice(lambda p, c: F.lit(-10.0) + 2 * p + 3 * c, [(F.lit(1), F.lit(6)), (F.lit(2), F.lit(6))])
    best = spark.range(1).select(energy.alias("b")).first().b
    assert (best.energy, best.c0, best.c1) == (0.0, 2, 2)


def test_continuous_control_moves_to_zero_energy(spark):
    def best(e_lo, slope, lo, hi):
        r = spark.range(1).select(D.best_continuous(F.lit(e_lo), F.lit(slope), F.lit(lo), F.lit(hi)).alias("b")).first().b
        return None if r is None else (r.energy, r.v)
    assert best(5.0, 1.0, 100.0, 200.0) == (5.0, 100.0)
    assert best(-5.0, 1.0, 100.0, 200.0) == (0.0, 105.0)
    assert best(-500.0, 1.0, 100.0, 200.0) is None
    assert best(50.0, -0.1, 100.0, 200.0) == (40.0, 200.0)
    assert best(5.0, -0.1, 100.0, 200.0) == (0.0, 150.0)
    assert best(-1.0, -0.1, 100.0, 200.0) is None
    assert best(3.0, 0.0, 100.0, 200.0) == (3.0, 100.0)


def _acc(start, terms):
    """Left-to-right sum, in the order the column expressions add."""
    total = start
    for t in terms:
        total = total + t
    return total


def _brute(row, model, lo, hi):
    """Cheapest non-negative energy per subsystem by enumeration (vehicle on a fine grid)."""
    out = {}
    feats = {k: row[k] for k in PARAMS}
    m = model["production"]
    b = dict(zip(FEATURES["production"], m[1]))
    base = _acc(m[0], [b[f] * feats[f] for f in FEATURES["production"][1:]])
    cands = []
    for v in np.linspace(lo["power_transport_vehicles"], hi["power_transport_vehicles"], 20001):
        e = base + b["power_transport_vehicles"] * v
        if e >= -1e-9:
            cands.append(max(e, 0.0))
    out["production"] = min(cands) if cands else None
    m = model["air_handling"]
    b = dict(zip(FEATURES["air_handling"], m[1]))
    base = _acc(m[0], [b[f] * feats[f] for f in FEATURES["air_handling"][:-1]])
    es = [base + b["standby_power_down"] * s for s in range(int(lo["standby_power_down"]), 2)]
    es = [e for e in es if e >= 0]
    out["air_handling"] = min(es) if es else None
    m = model["offices"]
    b = dict(zip(FEATURES["offices"], m[1]))
    base = _acc(m[0], [b[f] * feats[f] for f in FEATURES["offices"][:3]])
    es = [base + b["active_printers"] * p + b["active_coffee_machines"] * c
          for p in range(int(lo["active_printers"]), 7) for c in range(int(lo["active_coffee_machines"]), 7)]
    es = [e for e in es if e >= 0]
    out["offices"] = min(es) if es else None
    m = model["chiller"]
    b0, (bd, bp, bn) = m
    es = [(b0 + bd * (row["heat_index"] - sp) + bp * row["pf"] + bn * n) / (3 * row["pf"])
          for sp in range(int(lo["set_point"]), 26) for n in range(int(lo["num_active_chiller"]), 11)]
    es = [e for e in es if e >= 0]
    out["chiller"] = min(es) if es else None
    return out


def test_bounds_cover_every_band(spark):
    rows = [(h,) for h in range(24)]
    df = spark.createDataFrame(rows, "h int").withColumn(
        "ts", F.timestamp_add("HOUR", F.col("h"), F.lit(dt.datetime(2023, 6, 1)).cast("timestamp_ntz")))
    b = D.bounds(F.col("ts"), F.lit(100.0), F.lit(20.0))
    got = {r.h: r.s for r in df.select("h", b["servers"][0].alias("s")).collect()}
    assert [got[h] for h in (7, 8, 17, 18, 21, 22)] == [100.0, 150.0, 150.0, 125.0, 125.0, 100.0]
    assert set(D.CONTROLS) == set(b.keys())
