"""Aligning results of different columns on their common keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row per key that any table has, with the columns of all tables.

    The tables are stacked and aggregated once, however many there are, instead
    of joined one after the other.  A column is null where its table lacks the
    key; of repeated rows the largest value counts.  Rows with a null key are
    left out, and a name that two tables share is an error.
    """
    names = Counter(c for t in tables for c in t.columns if c not in keys)
    clashes = sorted(n for n, times in names.items() if times > 1)
    if clashes:
        raise ValueError(f"several tables have the column(s) {', '.join(clashes)}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return stacked.dropna(subset=list(keys)).groupBy(*keys).agg(*[F.max(n).alias(n) for n in names])
