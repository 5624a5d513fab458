"""Day-ahead forecasts against a plain loop, and what they may never do."""

import datetime as dt
import random

import numpy as np
import pytest
from wattline.operators.daily_forecast import burg, forecast_days

MONDAY = dt.datetime(2023, 5, 1)


def by_loop(history, hour, weekends):
    """Forecast of one day from ``{(day, hour): value}`` of the 28 days before it, one number at a time."""
    day = max(weekends)
    mean = lambda values: sum(values) / len(values) if values else None
    everything = mean(list(history.values()))

    def usual(d, h):
        own = mean([v for (a, b), v in history.items() if b == h and weekends[a] == weekends[d]])
        every = mean([v for (a, b), v in history.items() if b == h])
        return own if own is not None else every if every is not None else everything

    days = sorted(weekends)[:-1]
    offsets = [history[d, h] - usual(d, h) if (d, h) in history else 0.0 for d in days for h in range(24)]
    ahead, back, weights = offsets, offsets, []
    for _ in range(5):
        ahead, back = ahead[1:], back[:-1]
        power = sum(a * a + b * b for a, b in zip(ahead, back))
        k = 2 * sum(a * b for a, b in zip(ahead, back)) / power if power else 0.0
        weights = [w - k * v for w, v in zip(weights, reversed(weights))] + [k]
        ahead, back = [a - k * b for a, b in zip(ahead, back)], [b - k * a for a, b in zip(ahead, back)]
    for _ in range(hour + 1):
        offsets.append(sum(w * offsets[-i] for i, w in enumerate(weights, 1)))
    return min(max(usual(day, hour) + offsets[-1], 0), 2 * max(*history.values(), 0))


def test_forecasts_match_a_loop(spark):
    rng = random.Random(3)
    values = {(d, h): 20 + 10 * np.sin(h / 4) - 8 * (d % 7 > 4) + rng.gauss(0, 3) for d in range(40) for h in range(24)
              if rng.random() > 0.1 and d not in (11, 12)}
    rows = [("a", MONDAY + dt.timedelta(days=d, hours=h), float(v)) for (d, h), v in values.items()]
    rows += [("a", MONDAY + dt.timedelta(days=40, hours=h), None) for h in range(24)]
    found = {r.ts: r for r in forecast_days(spark.createDataFrame(rows, "k string, ts timestamp_ntz, x double"), ["k"]).collect()}
    assert len(found) == len(rows)
    for day in (1, 2, 13, 30, 36, 40):
        days = range(max(0, day - 28), day)
        history = {(d, h): v for (d, h), v in values.items() if d in days}
        weekends = {d: d % 7 > 4 for d in [*days, day]}
        for hour in (0, 1, 9, 23):
            row = found.get(MONDAY + dt.timedelta(days=day, hours=hour))
            if row:
                assert row.forecast == pytest.approx(by_loop(history, hour, weekends), abs=1e-9)
                assert row.yesterday == pytest.approx(values.get((day - 1, hour)))
    assert found[min(found)].forecast is None


def test_a_rising_series_does_not_run_away(spark):
    rows = [("a", MONDAY + dt.timedelta(hours=h), float(2.0 ** min(h, 47))) for h in range(72)]
    rows += [("flat", MONDAY + dt.timedelta(hours=h), 5.0 if h < 24 else None) for h in range(24 * 60)]
    found = forecast_days(spark.createDataFrame(rows, "k string, ts timestamp_ntz, x double"), ["k"]).collect()
    assert max(r.forecast for r in found if r.k == "a" and r.forecast is not None) <= 2.0 ** 48
    assert {r.forecast for r in found if r.k == "flat" and r.ts >= MONDAY + dt.timedelta(days=1)} == {5.0}
    assert len(burg(np.zeros(1))) == 0
