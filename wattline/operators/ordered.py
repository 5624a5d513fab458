"""Ordered operators: positions, linear interpolation, fills and differences.

All windows are partitioned by a key (site, channel, station ...); none
runs over a single partition.  Frames look only backwards: a "next
non-null" is found with a backwards frame over the reversed order, because
unbounded-following frames are re-evaluated per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def add_positions(df: DataFrame, keys: Sequence[str], order_col: str = "ts",
                  pos_col: str = "pos") -> DataFrame:
    """Number the rows of each key by ``order_col`` (0-based)."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumn(pos_col, F.row_number().over(w) - 1)


def interpolate_linear(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                       pos_col: str = "pos", flag_col: str | None = None) -> DataFrame:
    """Fill nulls linearly by position between non-null neighbours.

    Values after the last non-null take that value; values before the first
    stay null; observed values never change.  ``pos_col`` gives the row
    positions (evenly spaced by definition).  With ``flag_col`` the output
    marks rows whose first value column was filled.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(pos_col)).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(pos_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev_cols, next_cols = {}, {}
    for c in value_cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(c).alias("v")))
        prev_cols[f"__prev_{c}"] = F.last(known, ignorenulls=True).over(fwd)
        next_cols[f"__next_{c}"] = F.last(known, ignorenulls=True).over(bwd)
    out = df.withColumns(prev_cols).withColumns(next_cols)
    filled: dict[str, Column] = {}
    for c in value_cols:
        p, n = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        between = p.v + (n.v - p.v) * (F.col(pos_col) - p.p) / (n.p - p.p)
        filled[c] = F.coalesce(F.col(c), F.when(p.isNotNull() & n.isNotNull(), between), p.v)
    if flag_col:
        first = value_cols[0]
        filled[flag_col] = F.col(first).isNull() & F.col(f"__prev_{first}").isNotNull()
    out = out.withColumns(filled)
    return out.drop(*prev_cols, *next_cols)


def forward_fill(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value of each column forward."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def log_difference(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                   plus_one: bool = True) -> DataFrame:
    """``y = ln(x + 1)`` (or ``ln x``), its first difference; first row dropped.

    Non-positive arguments give null instead of an infinity.
    """
    arg = F.col(value_col) + F.lit(1.0) if plus_one else F.col(value_col)
    w = Window.partitionBy(*keys).orderBy(order_col)
    y = F.when(arg > 0, F.log(arg))
    return (df.withColumn("log_value", y)
            .withColumn("__rn", F.row_number().over(w))
            .withColumn("diff", F.col("log_value") - F.lag("log_value").over(w))
            .where(F.col("__rn") > 1).drop("__rn"))


def scale_by_max(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str = "scaled") -> DataFrame:
    """``x / max(x)`` per key; null when the maximum is 0 or null."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out_col, F.try_divide(F.col(value_col),
                                               F.nullif(F.max(value_col).over(w), F.lit(0.0))))
