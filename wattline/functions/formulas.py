"""Physical and engineering formulas as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heat index polynomial coefficients (Fahrenheit, relative humidity in %),
# in the order: constant, T, R, T*R, T^2, R^2, T^2*R, T*R^2, T^2*R^2.
HEAT_INDEX_COEFFICIENTS = (
    -42.379, 2.04901523, 10.14333127, -0.22475541, -6.83783e-3,
    -5.481717e-2, 1.22874e-3, 8.5282e-4, -1.99e-6,
)

# Data-centre energy per unit and hour (kWh): servers, PoE switches,
# non-PoE switches, HDDs, SSDs.
DATA_CENTER_RATES = (0.2111872146, 0.1748, 0.035, 0.000875, 0.0007)

#: Coefficient of performance of the chillers.
CHILLER_COP = 3.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 2) -> Column:
    """Round the scaled double half to even, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def heat_index_c(temp_c, humidity_frac) -> Column:
    """Heat index in C from temperature (C) and humidity (0-1), 2 decimals.

    Below 80 F the temperature itself is the heat index.
    """
    t = _col(temp_c) * F.lit(9.0 / 5.0) + F.lit(32.0)
    r = _col(humidity_frac) * F.lit(100.0)
    c = HEAT_INDEX_COEFFICIENTS
    poly = (F.lit(c[0]) + F.lit(c[1]) * t + F.lit(c[2]) * r + F.lit(c[3]) * t * r
            + F.lit(c[4]) * t * t + F.lit(c[5]) * r * r + F.lit(c[6]) * t * t * r
            + F.lit(c[7]) * t * r * r + F.lit(c[8]) * t * t * r * r)
    hi_f = F.when(t < 80.0, t).otherwise(poly)
    return round_half_even((hi_f - F.lit(32.0)) * F.lit(5.0 / 9.0), 2)


def diurnal_temperature(tmin, tmax, hour) -> Column:
    """Hourly temperature from the day's extremes, warmest at 14:00."""
    lo, hi = _col(tmin), _col(tmax)
    return lo + (hi - lo) / F.lit(2.0) * (F.lit(1.0) + F.cos((_col(hour) - F.lit(14)) * F.lit(math.pi / 12.0)))


def chiller_set_point(heat_index) -> Column:
    """Set point implied by the heat index: 18 below 18, 25 above 40."""
    hi = _col(heat_index)
    mid = F.rint(F.lit(18.0) + (hi - F.lit(18.0)) * F.lit(7.0 / 22.0))
    return (F.when(hi.isNull(), F.lit(None))
             .when(hi < 18, F.lit(18.0)).when(hi > 40, F.lit(25.0))
             .otherwise(mid)).cast("int")


def chiller_count(heat_index) -> Column:
    """Active chillers implied by the heat index (0 below 18, uncapped)."""
    hi = _col(heat_index)
    return (F.when(hi.isNull(), F.lit(None))
             .when(hi < 18, F.lit(0))
             .otherwise(F.ceil((hi - F.lit(18.0)) / F.lit(22.0) * F.lit(10.0)))).cast("int")


def data_center_kwh(servers, poe, non_poe, hdds, ssds, rates=DATA_CENTER_RATES) -> Column:
    """Hourly data-centre energy of equipment counts (null if any is null)."""
    cols = [_col(c) for c in (servers, poe, non_poe, hdds, ssds)]
    total = None
    for rate, c in zip(rates, cols):
        term = F.lit(rate) * c
        total = term if total is None else total + term
    return total


def chiller_kwh(intercept, b_delta, b_pf, b_count, heat_index, set_point, pf, count) -> Column:
    """Chiller energy: (b0 + b1 (HI - set point) + b2 pf + b3 n) / (COP pf)."""
    num = (_col(intercept) + _col(b_delta) * (_col(heat_index) - _col(set_point))
           + _col(b_pf) * _col(pf) + _col(b_count) * _col(count))
    return F.try_divide(num, F.lit(CHILLER_COP) * _col(pf))
