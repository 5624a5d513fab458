"""Wide per-site tables: one column per channel, selected by name.

The library keeps channels long, which serves sites with different meters
in one job.  For reports and exports that want one column per channel,
these functions pivot with an explicit list of channel names (no extra
pass to discover values) and apply the name-driven column operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.channels import INTERVAL_HOURS, UNIT_CATALOG


def pivot_channels(long: DataFrame, channels: Sequence[str], keys: Sequence[str] = ("site_code", "ts"),
                   channel_col: str = "channel", value_col: str = "value") -> DataFrame:
    """One row per key, one column per listed channel (first value)."""
    return long.groupBy(*keys).pivot(channel_col, list(channels)).agg(F.first(value_col))


def _q(name: str):
    return F.col(f"`{name}`")


def reorder_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move the listed columns, where present, to the front."""
    lead = [c for c in first if c in df.columns]
    return df.select(*[_q(c) for c in lead + [c for c in df.columns if c not in lead]])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, *, old: str | None = None,
                   new: str | None = None, prefix: str | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Rename by mapping, by substring replacement, or by prefix (``keep`` exempt).

    A rename that would give two columns the same name is rejected.
    """
    keep = set(keep)
    names = {}
    for c in df.columns:
        n = c
        if c in keep:
            names[c] = c
            continue
        if mapping and c in mapping:
            n = mapping[c]
        if old is not None:
            n = n.replace(old, new or "")
        if prefix:
            n = prefix + n
        names[c] = n
    targets = list(names.values())
    dupes = sorted({n for n in targets if targets.count(n) > 1})
    if dupes:
        raise ValueError(f"renaming would duplicate columns: {dupes}")
    return df.select(*[_q(c).alias(names[c]) for c in df.columns])


def drop_by_keyword(df: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Drop columns whose name contains any keyword (case-sensitive)."""
    kws = list(keywords)
    return df.drop(*[c for c in df.columns if any(k in c for k in kws)])


def annotate_units(df: DataFrame, catalog=UNIT_CATALOG, keep: Iterable[str] = ()) -> DataFrame:
    """Append `` (unit)`` for the first catalog keyword in a name, if missing."""
    keep = set(keep)
    mapping = {}
    for c in df.columns:
        if c in keep:
            continue
        for keyword, unit in catalog:
            if keyword in c:
                if not c.endswith(f" ({unit})"):
                    mapping[c] = f"{c} ({unit})"
                break
    return rename_columns(df, mapping)


def _unit_of(name: str) -> str | None:
    m = re.search(r"\(([^()]*)\)$", name)
    return m.group(1) if m else None


def columns_by_unit(columns: Iterable[str]) -> dict[str, list[str]]:
    """Columns grouped by their exact unit suffix token."""
    out: dict[str, list[str]] = {}
    for c in columns:
        u = _unit_of(c)
        if u is not None:
            out.setdefault(u, []).append(c)
    return out


def row_sum(df: DataFrame, text: str, exclude: Iterable[str] = (), name: str | None = None) -> DataFrame:
    """``sum_of_<text>``: nulls skipped, all-null (or no column) gives 0."""
    ex = set(exclude)
    cols = [c for c in df.columns if text in c and c not in ex]
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_q(c).cast("double"), F.lit(0.0))
    return df.withColumn(name or f"sum_of_{text}", total)


def unit_total(df: DataFrame, unit: str, exclude_keywords: Iterable[str] = ("General", "Total_")) -> DataFrame:
    """``Total_<unit>``: sum of the columns whose unit token is exactly ``unit``."""
    kws = list(exclude_keywords)
    cols = [c for c in columns_by_unit(df.columns).get(unit, []) if not any(k in c for k in kws)]
    if not cols:
        return df
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_q(c), F.lit(0.0))
    return df.withColumn(f"Total_{unit}", total)


def floor_total(df: DataFrame, unit: str = "kW") -> DataFrame:
    """Sum of the ``unit`` columns whose name lacks ``total`` (any case)."""
    cols = [c for c in columns_by_unit(df.columns).get(unit, []) if "total" not in c.lower()]
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_q(c), F.lit(0.0))
    return df.withColumn(f"floor_total_{unit}", total)


def zone_totals(df: DataFrame, unit: str = "kW", ac_only: bool = False) -> DataFrame:
    """One ``Z<n>_total`` (or ``Z<n>_AC_total``) column per whole-word zone."""
    zones: dict[str, list[str]] = {}
    for c in columns_by_unit(df.columns).get(unit, []):
        if "total" in c.lower():
            continue
        meter = c.split("_", 1)[0].upper()
        m = re.search(r"\b(Z\d+)\b", meter)
        if not m or (ac_only and not re.search(r"\bAC\b", meter)):
            continue
        zones.setdefault(m.group(1), []).append(c)
    suffix = "_AC_total" if ac_only else "_total"
    out = {}
    for z, cols in zones.items():
        total = F.lit(0.0)
        for c in cols:
            total = total + F.coalesce(_q(c), F.lit(0.0))
        out[f"{z}{suffix}"] = total
    return df.withColumns(out) if out else df


def add_active_energy(df: DataFrame, interval_hours: float = INTERVAL_HOURS) -> DataFrame:
    """For each ``X_Active Power (kW)`` add ``X_Active Energy (kWh) = kW * h``."""
    new = {}
    for c in df.columns:
        if c.endswith("_Active Power (kW)"):
            new[c[: -len("_Active Power (kW)")] + "_Active Energy (kWh)"] = _q(c) * F.lit(interval_hours)
    return df.withColumns(new) if new else df


def add_apparent_power(df: DataFrame) -> DataFrame:
    """For each ``X_Power Factor (real)`` with a kW sibling add ``X_Apparent Power (kVa)``."""
    new = {}
    for c in df.columns:
        if c.endswith("_Power Factor (real)"):
            stem = c[: -len("_Power Factor (real)")]
            kw = f"{stem}_Active Power (kW)"
            if kw in df.columns:
                new[f"{stem}_Apparent Power (kVa)"] = F.try_divide(_q(kw), F.nullif(F.abs(_q(c)), F.lit(0.0)))
    return df.withColumns(new) if new else df
