"""Data profiles: null status, summary statistics, schema presence, extents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattline.session import materialize


def null_status(df: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """``No NaNs``, ``Some NaNs`` or ``All NaNs`` per key, with counts."""
    agg = df.groupBy(*keys).agg(F.count("*").alias("rows"),
                                F.count_if(F.col(value_col).isNull()).alias("nulls"))
    status = (F.when(F.col("nulls") == 0, "No NaNs")
               .when(F.col("nulls") == F.col("rows"), "All NaNs").otherwise("Some NaNs"))
    return agg.select(*keys, "rows", "nulls", status.alias("status"))


def describe(df: DataFrame, keys: Sequence[str], value_col: str = "value", exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of non-null values per key."""
    v = F.col(value_col)
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile(v, qs) if exact else F.percentile_approx(v, qs, 10000)
    return (df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("q"), F.max(v).alias("max"))
        .select(*keys, "n", "mean", "std", "min", F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max"))


def schema_presence(df: DataFrame, key: str = "site_code", column: str = "channel",
                    value_col: str = "value") -> DataFrame:
    """Site-by-channel matrix: ``present`` or ``Column not present``.

    The matrix is every key times every distinct column name.  Both lists come
    from one aggregate of the data, checkpointed at a row per key and name.
    """
    have = df.groupBy(key, column).agg(
        F.bool_and(F.col(value_col).isNull() | F.isnan(value_col)).alias("all_null"))
    have = materialize(have)
    keys, names = have.select(key).distinct(), have.select(column).distinct()
    grid = keys.crossJoin(names)
    return (grid.join(have, [key, column], "left")
            .select(key, column,
                    F.when(F.col("all_null").isNotNull(), "present").otherwise("Column not present").alias("status"),
                    "all_null"))


def time_extent(df: DataFrame, keys: Sequence[str], ts_col: str = "ts") -> DataFrame:
    """First and last time per key, with the number of distinct days."""
    return df.groupBy(*keys).agg(F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"),
                                 F.count_distinct(F.to_date(ts_col)).alias("days"))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence, n: int = 5,
               rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each key in the given order (a top-n per key).

    The window sort runs per key, and Spark's rank-limit pushdown keeps
    only ``n`` rows per key in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (bounded memory per key)."""
    v = F.col(value_col)
    q = F.percentile_approx(v, F.array(*[F.lit(x) for x in quantiles]), accuracy)
    return df.groupBy(*keys).agg(F.count(v).alias("n"), q.alias("q"))
