"""Cleaning of measured values per key: negatives, outliers and gaps.

Statistics (quantiles, medians, means) are aggregated per key and joined
back, never computed over an unpartitioned window.  Quantiles interpolate
linearly between order statistics (position ``q * (n - 1)``), matching
pandas; pass ``exact=False`` to use bounded-memory approximate quantiles
for very large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEGATIVE_STRATEGIES = ("abs", "remove", "none")
OUTLIER_STRATEGIES = ("median", "remove", "none")
MISSING_STRATEGIES = ("median", "mean", "drop", "none")


def _check(strategy: str, allowed: Sequence[str], what: str) -> None:
    if strategy not in allowed:
        raise ValueError(f"unknown {what} strategy {strategy!r}; use one of {list(allowed)}")


def quartile_stats(df: DataFrame, keys: Sequence[str], value_col: str = "value",
                   exact: bool = True) -> DataFrame:
    """p25, median, p75, mean and the 1.5 IQR fences per key."""
    v = F.col(value_col)
    if exact:
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    else:
        q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000)
    stats = df.groupBy(*keys).agg(q.alias("q"), F.avg(v).alias("mean"))
    iqr = F.col("q")[2] - F.col("q")[0]
    return stats.select(*keys, F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                        F.col("q")[2].alias("p75"), "mean",
                        (F.col("q")[0] - F.lit(1.5) * iqr).alias("lower_fence"),
                        (F.col("q")[2] + F.lit(1.5) * iqr).alias("upper_fence"))


def fix_negatives(df: DataFrame, strategy: str = "abs", value_col: str = "value") -> DataFrame:
    """``abs`` makes values positive; ``remove`` keeps rows with value >= 0."""
    _check(strategy, NEGATIVE_STRATEGIES, "negative-value")
    if strategy == "abs":
        return df.withColumn(value_col, F.abs(value_col))
    if strategy == "remove":
        return df.where(F.col(value_col) >= 0)
    return df


def replace_outliers(df: DataFrame, keys: Sequence[str], strategy: str = "median",
                     value_col: str = "value", flag_col: str | None = None,
                     exact: bool = True) -> DataFrame:
    """Handle values outside the inclusive 1.5 IQR fences, and nulls.

    ``median`` replaces outliers *and nulls* by the key's median (all-null
    keys keep nulls); ``remove`` drops both.
    """
    _check(strategy, OUTLIER_STRATEGIES, "outlier")
    if strategy == "none":
        return df.withColumn(flag_col, F.lit(False)) if flag_col else df
    stats = quartile_stats(df, keys, value_col, exact)
    v = F.col(value_col)
    outside = (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    joined = df.join(stats.select(*keys, "median", "lower_fence", "upper_fence"), list(keys), "left")
    if strategy == "remove":
        return joined.where(v.isNotNull() & ~outside).drop("median", "lower_fence", "upper_fence")
    change = (v.isNull() | outside) & F.col("median").isNotNull()
    out = joined.withColumn("__chg", change).withColumn(value_col, F.when(F.col("__chg"), F.col("median")).otherwise(v))
    if flag_col:
        out = out.withColumnRenamed("__chg", flag_col)
    else:
        out = out.drop("__chg")
    return out.drop("median", "lower_fence", "upper_fence")


def winsorize(df: DataFrame, keys: Sequence[str], value_col: str = "value", exact: bool = True) -> DataFrame:
    """Clamp values to the 1.5 IQR fences; nulls stay null."""
    stats = quartile_stats(df, keys, value_col, exact)
    v = F.col(value_col)
    return (df.join(stats.select(*keys, "lower_fence", "upper_fence"), list(keys), "left")
            .withColumn(value_col, F.when(v < F.col("lower_fence"), F.col("lower_fence"))
                        .when(v > F.col("upper_fence"), F.col("upper_fence")).otherwise(v))
            .drop("lower_fence", "upper_fence"))


def impute_statistic(df: DataFrame, keys: Sequence[str], method: str = "median",
                     value_col: str = "value", exact: bool = True) -> DataFrame:
    """Fill nulls with the key's median or mean; ``drop`` removes them."""
    _check(method, MISSING_STRATEGIES, "missing-value")
    if method == "none":
        return df
    if method == "drop":
        return df.where(F.col(value_col).isNotNull())
    if method == "mean":
        stat = df.groupBy(*keys).agg(F.avg(value_col).alias("__fill"))
    elif exact:
        stat = df.groupBy(*keys).agg(F.percentile(value_col, 0.5).alias("__fill"))
    else:
        stat = df.groupBy(*keys).agg(F.percentile_approx(value_col, 0.5, 10000).alias("__fill"))
    return (df.join(stat, list(keys), "left")
            .withColumn(value_col, F.coalesce(F.col(value_col), F.col("__fill"))).drop("__fill"))


def clean_values(df: DataFrame, keys: Sequence[str], negative: str = "abs", outliers: str = "median",
                 missing: str = "median", value_col: str = "value", exact: bool = True) -> DataFrame:
    """Negatives, then outliers, then remaining gaps; stats recomputed per step.

    The input is long (one row per key and time), so every channel is
    cleaned in the same pass of each step.
    """
    out = fix_negatives(df, negative, value_col)
    out = replace_outliers(out, keys, outliers, value_col, exact=exact)
    return impute_statistic(out, keys, missing, value_col, exact)
