"""Mixing sources to target weights by Poisson replication.

Each document of a source is repeated a Poisson-distributed number of times
whose mean is the source's target repetition rate.  The draw inverts the
distribution at a number hashed from the document, so the same corpus, weights
and seed always give the same mixture, on any cluster and after any retry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.common import with_small

#: A Poisson draw of a large mean is the sum of draws of equal, smaller means.
LARGEST_MEAN = 16.0
#: The tail beyond this many repeats of one part has a probability below 1e-16.
STEPS = 80


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                 size: float = 1.0) -> DataFrame:
    """Mean repetitions per document of each source.

    A source's share of the mixture, in characters, follows ``weights``; sources
    without an entry get none.  Without weights the target is the source's
    natural share to the power ``flatten``, which lifts small sources and
    tempers large ones.  ``size`` is the size of the mixture against the corpus.
    """
    sizes = docs.groupBy("source").agg(
        F.sum((F.length(F.coalesce("text", F.lit(""))) + 1).cast("double")).alias("held"))
    if weights is None:
        target = F.pow("held", F.lit(flatten))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(target)
    aimed = sizes.withColumn("target", target)
    total = aimed.agg(F.sum("target").alias("all_targets"), F.sum("held").alias("all_held"))
    return aimed.crossJoin(F.broadcast(total)).select(  # the totals are one row
        "source", F.when(F.col("all_targets") > 0, F.col("target") / F.col("all_targets") * F.col("all_held") * size
                         / F.col("held")).otherwise(0.0).alias("rate"))


def cumulative_poisson(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... as an array."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state["sums"])


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources meet their target shares, in random order.

    Returns the input columns plus ``copy``, numbered from 0 within a document.
    Documents drawn zero times are left out: that is how a source is thinned.
    A null source is a source of its own; null texts count one character.
    Repeated rows share their draw.  An input column named ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs, weights, flatten, size)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = rates.select("source", parts.alias("__parts"), cumulative_poisson(F.col("rate") / parts).alias("__sums"))
    key = [F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text"))]
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("__parts")), F.lit(0),
        lambda total, part: total + F.size(F.filter("__sums", lambda s: s <= uniform(*key, part))))
    drawn = with_small(docs, table, ["source"]).withColumn("__copies", draws).where("__copies > 0")
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    order = F.xxhash64(F.lit(seed + 1), key[1], F.col("copy"))
    return (copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
            .select(*docs.columns, "copy"))
