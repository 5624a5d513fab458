"""Daily station weather: column profiles and the current observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.times import strip_ws
from wattline.sources.tables import require_columns

#: Column profiles of the daily weather reader.
WEATHER_PROFILES: dict[str, tuple[str, ...]] = {
    "minimal": ("obs_date", "temp", "tempmax", "tempmin", "humidity"),
    "essential": ("obs_date", "temp", "tempmax", "tempmin", "humidity",
                  "precip", "windspeed", "uvindex", "conditions"),
}

KEYS = ("station_id", "obs_date")


def current_weather(daily: DataFrame, profile: str = "essential") -> DataFrame:
    """One observation per station and day, latest ``issued_at`` winning.

    Humidity becomes a fraction (``/ 100``) and ``conditions`` is trimmed.
    A missing column or an unknown profile is an error, raised at plan time.
    ``profile="all"`` keeps every column.
    """
    if profile == "all":
        cols = tuple(c for c in daily.columns if c not in ("station_id", "issued_at"))
    elif profile in WEATHER_PROFILES:
        cols = WEATHER_PROFILES[profile]
    else:
        raise ValueError(f"unknown weather profile {profile!r}; use one of "
                         f"{sorted(WEATHER_PROFILES) + ['all']}")
    require_columns(daily, ("station_id", "issued_at") + cols, "daily weather")
    values = [c for c in cols if c != "obs_date"]
    latest = F.max_by(F.struct(*values), F.col("issued_at"))
    out = (daily.groupBy(*KEYS).agg(latest.alias("w"))
           .select(*KEYS, *[F.col(f"w.{c}").alias(c) for c in values]))
    fixes = {}
    if "humidity" in values:
        fixes["humidity"] = F.col("humidity") / F.lit(100.0)
    if "conditions" in values:
        fixes["conditions"] = strip_ws("conditions")
    return out.withColumns(fixes) if fixes else out
