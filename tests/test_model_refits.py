"""Refits of load models and the savings of single controls, against plain Python."""

from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from wattline.operators.dispatch import CONTROLS
from wattline.plans.model_refits import model_error
from wattline.plans.models import SUBSYSTEM_FEATURES, fit_subsystem_models


def test_model_error_matches_coefficients_by_name(spark):
    names = SUBSYSTEM_FEATURES["offices"]
    rows = [(f"2023-04-01 0{h}:00:00", 10.0 * h, [float(h + i) for i in range(5)]) for h in range(7)]
    data = spark.createDataFrame([("s", "offices", *r) for r in rows], "site_code string, subsystem string, ts string, y double, x array<double>")
    weights = {names[3]: 2.0, names[0]: -1.0}   # the other three features are unknown to the model
    models = spark.createDataFrame([("s", "offices", 4.0, list(weights), list(weights.values()))],
                                   "site_code string, subsystem string, intercept double, features array<string>, coefficients array<double>")
    folds = defaultdict(list)
    for h, (_, y, x) in enumerate(rows):
        folds[h % 5].append((y - 4.0 - sum(weights.get(n, 0.0) * v for n, v in zip(names, x))) ** 2)
    found = model_error(data.withColumn("ts", F.col("ts").cast("timestamp_ntz")), models).first().current_mse
    assert found == pytest.approx(fmean(fmean(f) for f in folds.values()))
