"""Time expressions over wall-clock timestamps (``timestamp_ntz``).

Meter exports write interval starts as ``dd/mm/yy HH:MM``, sometimes without
zero padding.  Everything here is a JVM-side column expression, and every
result is a ``timestamp_ntz`` that does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/two-digit-year hour:minute, each part but the year may be unpadded
READING_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{1,2}$"
PADDED_TIME_PATTERN = r"^\d{2}/\d{2}/\d{2} \d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, ...)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_reading_time(c) -> Column:
    """Parse ``d/m/yy H:M`` text to ``timestamp_ntz``; anything else is null.

    The year is 2000 + yy.  Impossible dates (31/04), hour 24 and other
    layouts give null rather than an error.  The layout check enters as a
    null-or-zero minute offset rather than a ``CASE``, which keeps the
    whole expression in generated code.  The parts are cut out as text, since a
    regular expression for each part would cost more than all the rest.
    """
    text = strip_ws(c)
    date, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    day, month = F.substring_index(date, "/", 1), F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    # two characters at most, so that junk can't exceed the range of years
    year = F.lit(2000) + F.right(date, F.lit(2)).try_cast("int")
    layout_ok = F.when(text.rlike(READING_TIME_PATTERN), F.lit(0))
    return F.try_make_timestamp_ntz(year, *[part.try_cast("int") for part in (month, day, hour)],
                                    minute.try_cast("int") + layout_ok, F.lit(0))


def is_unpadded(c) -> Column:
    """True when the trimmed text lacks some zero padding."""
    return ~strip_ws(c).rlike(PADDED_TIME_PATTERN)


def floor_hour(c) -> Column:
    """Wall-clock hour of a ``timestamp_ntz`` (minutes and seconds dropped)."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def floor_month(c) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def at_hour(day, hours) -> Column:
    """``day`` (a date) plus a whole number of hours, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", _col(hours), _col(day).cast("timestamp_ntz"))


def hour_grid(first, last) -> Column:
    """Array of every hour from ``first`` to ``last`` inclusive."""
    return F.sequence(_col(first), _col(last), F.expr("INTERVAL 1 HOUR"))


def day_grid(first, last) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(_col(first), _col(last), F.expr("INTERVAL 1 DAY"))


def hour_band(ts) -> Column:
    """Tariff band of an hour: peak 8-17, regular 18-21, off-peak otherwise."""
    h = F.hour(_col(ts))
    return (F.when(h.between(8, 17), F.lit("peak"))
             .when(h.between(18, 21), F.lit("regular"))
             .otherwise(F.lit("off-peak")))


def by_band(band: Column, peak, regular, off_peak) -> Column:
    """The value that belongs to a tariff band."""
    return F.when(band == "peak", F.lit(peak)).when(band == "regular", F.lit(regular)).otherwise(F.lit(off_peak))


def calendar_features(ts) -> dict[str, Column]:
    """Weekend flag and sin/cos encodings of hour, month, weekday and day.

    Periods: hour 24, month 12, day of week 7 (Monday = 0), day of month 31.
    """
    t = _col(ts)
    two_pi = 2.0 * 3.141592653589793
    parts = {
        "hour": (F.hour(t), 24.0),
        "month": (F.month(t), 12.0),
        "dow": (F.weekday(t), 7.0),
        "dom": (F.dayofmonth(t), 31.0),
    }
    out: dict[str, Column] = {
        "is_weekend": F.when(F.weekday(t) >= 5, 1).otherwise(0).cast("int"),
    }
    for name, (x, period) in parts.items():
        angle = F.lit(two_pi) * x / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out
