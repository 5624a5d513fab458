"""Hourly operations log: the staff-entered drivers of the subsystem loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("site_code", "hour_start")

#: Figures of the log, in table order.
FIGURES = (
    "production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
    "power_transport_vehicles", "operational_presence", "fabric_in_chamber", "testing_schedule",
    "workload", "standby_power_down", "lightbulbs_active", "active_wall_plugs", "active_computers",
    "active_printers", "active_coffee_machines", "set_point", "num_active_chiller", "servers",
    "poe_switches", "non_poe_switches", "hdds", "ssds",
)

#: Non-control driver series that the dispatch takes as forecasts.
DRIVER_SERIES = (
    "production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
    "operational_presence", "fabric_in_chamber", "testing_schedule", "workload",
    "lightbulbs_active", "active_wall_plugs", "active_computers",
)


def latest_entries(log: DataFrame, null_negatives: bool = True) -> DataFrame:
    """One entry per site and hour: latest ``recorded_at``, then largest id.

    ``entries`` counts the entries of the hour.  With ``null_negatives`` a
    negative figure becomes null (a keying error, not a reading).
    """
    latest = F.max_by(F.struct("entry_id", *FIGURES), F.struct("recorded_at", "entry_id"))
    out = (log.groupBy(*KEYS).agg(latest.alias("e"), F.count("*").alias("entries"))
           .select(*KEYS, "e.entry_id", "entries", *[F.col(f"e.{c}").alias(c) for c in FIGURES]))
    if null_negatives:
        out = out.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in FIGURES})
    return out


def negative_figure_counts(log: DataFrame) -> DataFrame:
    """How many figures the latest entries had nulled for being negative."""
    raw = latest_entries(log, null_negatives=False)
    counts = raw.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in FIGURES])
    pairs = F.map_from_arrays(F.array(*[F.lit(c) for c in FIGURES]),
                              F.array(*[F.col(c) for c in FIGURES]))
    return counts.select(F.explode(pairs).alias("column_name", "nulled"))


def null_counts(log: DataFrame) -> DataFrame:
    """Nulls per column over all stored rows, plus ``__any__``: rows with any null."""
    cols = log.columns
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counts = log.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
                     F.count_if(any_null).alias("__any__"))
    names = cols + ["__any__"]
    return counts.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[F.col(f"`{n}`").cast("bigint") for n in names]))).alias("column_name", "nulls"))
