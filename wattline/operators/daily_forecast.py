"""Forecasts of hourly series one day ahead that always return to the usual level.

What is usual for an hour is its mean over the last four weeks, on working days
or at weekends.  An autoregression carries on how far the latest hours were off
it.  Its coefficients come from Burg's recursion, whose reflection coefficients
never exceed one, so the forecast offset dies down instead of growing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Days of history behind a forecast, and lagged hours in its autoregression.
WINDOW_DAYS = 28
LAGS = 5


def burg(offsets: np.ndarray, lags: int = LAGS) -> np.ndarray:
    """Autoregressive coefficients, nearest lag first."""
    ahead, back, found = offsets, offsets, np.zeros(0)
    for _ in range(min(lags, len(offsets) - 1)):
        ahead, back = ahead[1:], back[:-1]
        power = ahead @ ahead + back @ back
        reflection = 2 * (ahead @ back) / power if power > 0 else 0.0
        found = np.append(found - reflection * found[::-1], reflection)
        ahead, back = ahead - reflection * back, back - reflection * ahead
    return found


def hour_means(values: np.ndarray) -> np.ndarray:
    """Mean of each hour over days, NaN where an hour has no value."""
    known = ~np.isnan(values)
    n = known.sum(axis=0)
    return np.divide(np.where(known, values, 0).sum(axis=0), n, out=np.full(values.shape[1], np.nan), where=n > 0)


def next_day(values: np.ndarray, weekend: np.ndarray) -> np.ndarray:
    """Forecast of the day after ``values`` (days by 24 hours); ``weekend`` also covers that day."""
    known = values[~np.isnan(values)]
    if not len(known):
        return np.full(24, np.nan)
    every = hour_means(values)
    every = np.where(np.isnan(every), known.mean(), every)
    usual = [hour_means(values[weekend[:-1] == kind]) for kind in (False, True)]
    usual = np.array([np.where(np.isnan(u), every, u) for u in usual])[weekend.astype(int)]
    offsets = np.nan_to_num(values - usual[:-1]).ravel()
    weights = burg(offsets)
    recent = offsets[::-1][:len(weights)]
    for _ in range(24):
        recent = np.append(weights @ recent[:len(weights)], recent)
    return np.clip(usual[-1] + recent[:24][::-1], 0, 2 * max(known.max(), 0))


def every_day(values: np.ndarray, weekend: np.ndarray) -> np.ndarray:
    """Forecast of every day from the days before it; the first day has none."""
    out = np.full(values.shape, np.nan)
    for day in range(1, len(values)):
        first = max(0, day - WINDOW_DAYS)
        if np.isnan(values[first:day]).all():
            first = 0
        out[day] = next_day(values[first:day], weekend[first:day + 1])
    return out


def forecast_days(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``forecast`` and ``yesterday`` to each row of hourly series ``(keys..., ts, x)``.

    A row's forecast rests on days before its own only; add rows with a null
    ``x`` for the hours to come.  It lies between 0 and twice the largest value
    of the history that it rests on, and is null where there is none.
    ``yesterday`` is the value 24 hours before.  ``ts`` is unique per key and on
    the hour.  One task holds one series: a row per hour of its time span.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        start = rows["ts"].min().normalize()
        at = ((rows["ts"] - start) // pd.Timedelta(hours=1)).to_numpy()
        days = at.max() // 24 + 1
        values = np.full(days * 24, np.nan)
        values[at] = rows["x"].astype(float)
        weekend = (start.dayofweek + np.arange(days)) % 7 >= 5
        before = np.concatenate((np.full(24, np.nan), values[:-24]))
        forecast = every_day(values.reshape(-1, 24), weekend).ravel()
        return rows.assign(**{name: pd.Series(found[at], rows.index).astype(object).where(~np.isnan(found[at]), None)
                              for name, found in (("forecast", forecast), ("yesterday", before))})

    rows = series.select(*keys, "ts", series["x"].cast("double").alias("x"))
    schema = T.StructType([*rows.schema.fields, T.StructField("forecast", T.DoubleType()), T.StructField("yesterday", T.DoubleType())])
    return rows.groupBy(*keys).applyInPandas(run, schema)
