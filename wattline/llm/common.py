"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.session import materialize


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Mark a table for broadcast after counting that it has at most ``max_rows`` rows.

    A larger table is returned as it is, for an ordinary shuffle join whose
    skewed partitions adaptive execution splits.
    """
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def with_small(rows: DataFrame, small: DataFrame, keys: list[str], max_rows: int = 100_000) -> DataFrame:
    """Left join to a per-key table, broadcast if it is small.  Null keys match null keys."""
    right = broadcast_if_small(small, max_rows).select(*[F.col(k).alias(f"__{k}") for k in keys], *[c for c in small.columns if c not in keys])
    match = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return rows.join(right, match, "left").drop(*[f"__{k}" for k in keys])


def record_batches(columns: Iterable[tuple[str, pa.DataType, Iterable]]) -> pa.RecordBatch:
    """One Arrow batch from (name, type, values)."""
    columns = list(columns)
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v, t) for _, t, v in columns],
        schema=pa.schema([(n, t) for n, t, _ in columns]))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``.  Alternates the large-star
    and small-star steps, each a minimum per node and a join, until the links
    no longer change.  Nothing is gathered on the driver but one count and one
    checksum per step.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            edges.join(low, "u").select(F.explode(F.array(
                F.struct(F.col("u"), F.col("m").alias("v")),
                F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now


def byte_pairs() -> Iterator[tuple[int, int]]:
    """The 28 choices of two of the eight byte positions of a 64-bit value."""
    return combinations(range(8), 2)
