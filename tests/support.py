"""Helpers shared by the tests: data folders, DuckDB views, frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_readings", "sites", "operations_log", "weather_daily", "market_file_lines",
          "indicator_payloads", "load_models")


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per landed table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    records = df[list(columns)].astype(object).to_numpy().tolist()
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel: float = 1e-7,
                   abs_: float = 1e-7, max_report: int = 5) -> list[str]:
    """Differences between two results matched on ``keys`` (empty when equal)."""
    problems = []
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
    a_rows = {tuple(r[: len(keys)]): r for r in rows_of(actual, list(keys) + [c for c in cols if c not in keys])}
    e_rows = {tuple(r[: len(keys)]): r for r in rows_of(expected, list(keys) + [c for c in cols if c not in keys])}
    if len(a_rows) != len(actual):
        problems.append("duplicate keys in actual")
    only_a = [k for k in a_rows if k not in e_rows]
    only_e = [k for k in e_rows if k not in a_rows]
    if only_a:
        problems.append(f"{len(only_a)} unexpected keys, e.g. {sorted(only_a, key=_sort_key)[:max_report]}")
    if only_e:
        problems.append(f"{len(only_e)} missing keys, e.g. {sorted(only_e, key=_sort_key)[:max_report]}")
    names = list(keys) + [c for c in cols if c not in keys]
    bad = 0
    for k, er in e_rows.items():
        ar = a_rows.get(k)
        if ar is None:
            continue
        for name, x, y in zip(names, ar, er):
            if not _close(x, y, rel, abs_):
                bad += 1
                if bad <= max_report:
                    problems.append(f"key {k} column {name}: {x!r} != {y!r}")
    if bad > max_report:
        problems.append(f"... {bad} differing values in all")
    return problems
