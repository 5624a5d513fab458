"""Cost-optimal hourly dispatch as column expressions.

The daily program separates by hour and by subsystem: no constraint links
two hours and no control appears in two subsystems, and prices are
non-negative, so each (hour, subsystem) optimum is the smallest
non-negative energy within the bounds.  Small integer ranges are
enumerated with ``sequence``/``transform`` and reduced with ``array_min``
over ``struct(energy, controls...)``, which also breaks ties by the lowest
controls; the one continuous control has a closed form.  Everything stays
inside whole-stage code generation: no UDF, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.formulas import CHILLER_COP, DATA_CENTER_RATES, chiller_count, chiller_set_point
from wattline.functions.times import by_band, hour_band

# Lower bound per band (peak, regular, off-peak) and upper bound of the
# integer data-centre and office controls.
BAND_BOUNDS = {
    "servers": ((150, 125, 100), 200),
    "poe_switches": ((30, 25, 20), 40),
    "non_poe_switches": ((40, 30, 25), 50),
    "hdds": ((125, 100, 75), 150),
    "ssds": ((125, 100, 75), 150),
    "active_coffee_machines": ((6, 4, 2), 6),
    "active_printers": ((6, 3, 1), 6),
}
# Vehicle charging power (kW) lower bounds per band above / at-or-below the
# price threshold, and its upper bound.
VEHICLE_PRICE_THRESHOLD = 110.0
VEHICLE_BOUNDS_HIGH_PRICE = (175.0, 75.0, 125.0)
VEHICLE_BOUNDS_LOW_PRICE = (200.0, 125.0, 175.0)
VEHICLE_UPPER = 200.0
# Standby must be on at peak above 115, regular below 95, off-peak below 105.
STANDBY_PEAK_ABOVE = 115.0
STANDBY_REGULAR_BELOW = 95.0
STANDBY_OFF_PEAK_BELOW = 105.0
SET_POINT_UPPER = 25
CHILLERS_MIN, CHILLERS_MAX = 2, 10

CONTROLS = ("servers", "poe_switches", "non_poe_switches", "hdds", "ssds", "active_coffee_machines",
            "active_printers", "power_transport_vehicles", "standby_power_down", "set_point",
            "num_active_chiller")


def bounds(ts: Column, price: Column, heat_index: Column) -> dict[str, tuple[Column, Column]]:
    """Lower and upper bound of every control for an hour."""
    band = hour_band(ts)
    out = {name: (by_band(band, *lows).cast("double"), F.lit(float(up)))
           for name, (lows, up) in BAND_BOUNDS.items()}
    vehicle = F.when(price > VEHICLE_PRICE_THRESHOLD, by_band(band, *VEHICLE_BOUNDS_HIGH_PRICE)) \
        .otherwise(by_band(band, *VEHICLE_BOUNDS_LOW_PRICE))
    out["power_transport_vehicles"] = (vehicle.cast("double"), F.lit(VEHICLE_UPPER))
    standby_on = (((band == "peak") & (price > STANDBY_PEAK_ABOVE))
                  | ((band == "regular") & (price < STANDBY_REGULAR_BELOW))
                  | ((band == "off-peak") & (price < STANDBY_OFF_PEAK_BELOW)))
    out["standby_power_down"] = (F.when(standby_on, 1.0).otherwise(0.0), F.lit(1.0))
    out["set_point"] = (chiller_set_point(heat_index).cast("double"), F.lit(float(SET_POINT_UPPER)))
    count = chiller_count(heat_index)
    # greatest/least skip nulls, so guard the clamp to keep a missing heat index missing
    chillers = F.when(count.isNotNull(), F.least(F.greatest(count, F.lit(CHILLERS_MIN)), F.lit(CHILLERS_MAX)))
    out["num_active_chiller"] = (chillers.cast("double"), F.lit(float(CHILLERS_MAX)))
    return out


def linear_energy(intercept: Column, terms) -> Column:
    """``intercept + sum(coefficient * value)``."""
    total = intercept
    for coef, value in terms:
        total = total + coef * value
    return total


def best_integer_choice(energy_of, ranges) -> Column:
    """Cheapest non-negative choice over integer grids, ties to low controls.

    ``ranges`` is a list of ``(lo, hi)`` integer columns and ``energy_of``
    maps control columns to an energy column.  Returns
    ``struct(energy, c0, c1, ...)`` or null when no choice is feasible.
    """
    if len(ranges) == 1:
        (lo, hi), = ranges
        cands = F.transform(F.sequence(lo, hi), lambda a: F.struct(energy_of(a).alias("energy"), a.alias("c0")))
    elif len(ranges) == 2:
        (lo0, hi0), (lo1, hi1) = ranges
        cands = F.flatten(F.transform(F.sequence(lo0, hi0), lambda a: F.transform(
            F.sequence(lo1, hi1),
            lambda b: F.struct(energy_of(a, b).alias("energy"), a.alias("c0"), b.alias("c1")))))
    else:
        raise ValueError("at most two integer controls per subsystem")
    return F.array_min(F.filter(cands, lambda s: s["energy"] >= 0))  # null when none is left


def best_continuous(e_at_lo: Column, slope: Column, lo: Column, hi: Column) -> Column:
    """Smallest non-negative energy of ``E(v) = e_lo + slope (v - lo)`` on [lo, hi].

    Returns ``struct(energy, v)`` or null when infeasible; a flat line
    takes the lowest control.
    """
    e_at_hi = e_at_lo + slope * (hi - lo)
    root = lo - e_at_lo / slope
    rising = (F.when(e_at_lo >= 0, F.struct(e_at_lo.alias("energy"), lo.alias("v")))
               .when(e_at_hi >= 0, F.struct(F.lit(0.0).alias("energy"), root.alias("v"))))
    falling = (F.when(e_at_hi >= 0, F.struct(e_at_hi.alias("energy"), hi.alias("v")))
                .when(e_at_lo >= 0, F.struct(F.lit(0.0).alias("energy"), root.alias("v"))))
    flat = F.when(e_at_lo >= 0, F.struct(e_at_lo.alias("energy"), lo.alias("v")))
    return F.when(slope > 0, rising).when(slope < 0, falling).otherwise(flat)


def chiller_energy(intercept, b_delta, b_pf, b_count, heat_index, pf):
    """Energy function of (set point, chillers) for the chiller subsystem."""
    def energy(set_point, count):
        num = intercept + b_delta * (heat_index - set_point) + b_pf * pf + b_count * count
        return num / (F.lit(CHILLER_COP) * pf)
    return energy


def data_center_energy_at(counts) -> Column:
    total = None
    for rate, c in zip(DATA_CENTER_RATES, counts):
        term = F.lit(rate) * c
        total = term if total is None else total + term
    return total
