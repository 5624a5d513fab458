"""Meaning carried in channel names.

A channel header reads ``<meter>_<carrier>_<measure>``, optionally with a
`` (unit)`` suffix, e.g. ``04 Chiller Group_Electric_Active Power (kW)``.
These expressions split it and look the measure up in the unit catalog.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit catalog: measure name and its unit, in lookup order.
UNIT_CATALOG: tuple[tuple[str, str], ...] = (
    ("Active Energy", "kWh"),
    ("Active Power", "kW"),
    ("Power Factor", "real"),
    ("Efficiency", "%"),
    ("Steam", "kg"),
    ("Flow Rate", "m3/h"),
    ("Pressure", "bar"),
    ("Temperature", "C"),
    ("Quantity", "m3"),
)

# Meter-name fragment of each group of loads.
LOAD_GROUPS = {
    "chiller": "Chiller Group",
    "production": "Production",
    "air_handling": "Air Handling",
    "offices": "Offices",
    "data_center": "Data Center",
}

#: Units whose interval values add up over time (energy and volume).
ADDITIVE_UNITS = ("kWh", "m3")

#: Interval length of the meter exports, in hours.
INTERVAL_HOURS = 0.25

_SUFFIX = r" \([^()]*\)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_junk(channel) -> Column:
    """A header with fewer than two underscores is not a channel."""
    return F.size(F.split(_col(channel), "_", 3)) < 3


def meter(channel) -> Column:
    """Text before the first underscore."""
    return F.split(_col(channel), "_", 2).getItem(0)


def carrier(channel) -> Column:
    """Text between the first and second underscore (null for junk)."""
    parts = F.split(_col(channel), "_", 3)
    return F.when(F.size(parts) >= 3, parts.getItem(1))


def measure(channel) -> Column:
    """Text after the second underscore, without a trailing `` (unit)``."""
    parts = F.split(_col(channel), "_", 3)
    return F.when(F.size(parts) >= 3, F.regexp_replace(parts.getItem(2), _SUFFIX, ""))


def unit_of(measure_col, catalog=UNIT_CATALOG) -> Column:
    """Catalog unit of the first entry equal to the measure, else null."""
    m = _col(measure_col)
    expr = None
    for name, unit in catalog:
        expr = F.when(m == F.lit(name), F.lit(unit)) if expr is None else expr.when(m == F.lit(name), F.lit(unit))
    return expr


def channel_unit(channel, catalog=UNIT_CATALOG) -> Column:
    """Unit of a channel's measure (null for junk or unknown measures)."""
    return unit_of(measure(channel), catalog)


def annotated(channel, unit) -> Column:
    """Channel with `` (unit)`` appended unless already there or unit unknown."""
    ch, u = _col(channel), _col(unit)
    suffix = F.concat(F.lit(" ("), u, F.lit(")"))
    return F.when(u.isNull() | ch.endswith(suffix), ch).otherwise(F.concat(ch, suffix))


def unit_class(unit) -> Column:
    """energy (kWh), power (kW), temperature (C) or other."""
    u = _col(unit)
    return (F.when(u == "kWh", "energy").when(u == "kW", "power")
             .when(u == "C", "temperature").otherwise("other"))


def is_main_meter(channel) -> Column:
    """Main meters (name contains ``General``) double-count the others."""
    return meter(channel).contains("General")


def has_measure(channel, name: str) -> Column:
    """True for the channels of one measure.

    Most others are told by a plain text search, which is far cheaper than taking the channel apart.
    """
    return _col(channel).contains(f"_{name}") & ~is_junk(channel) & (measure(channel) == name)


def is_load(channel) -> Column:
    """Active Power of a meter whose consumption counts: no main meter, no junk header."""
    return has_measure(channel, "Active Power") & ~is_main_meter(channel)


def zone_of(meter_col) -> Column:
    """Zone token ``Z<n>`` as a whole word, upper case; null when absent."""
    z = F.regexp_extract(F.upper(_col(meter_col)), r"\b(Z\d+)\b", 1)
    return F.when(z != "", z)


def has_word(col, word: str) -> Column:
    """True when ``word`` appears as a whole word (case ignored)."""
    return F.upper(_col(col)).rlike(rf"\b{word.upper()}\b")


def nan_to_null(c) -> Column:
    """NaN becomes null, so NumPy-style missing values count as missing."""
    v = _col(c)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
