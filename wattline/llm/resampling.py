"""Resampling a corpus towards a target distribution.

Documents are weighed by how much likelier their words are in the target texts
than in the corpus, under two bags of hashed word runs.  Random Gumbel noise on
top of the weights makes the highest scores a draw without replacement in which
a document's chance grows with its weight.

The corpus is never sorted to find them.  The lowest score that is drawn is
found by bisection: each job counts the rows above a few thresholds, and all
that reaches the driver are those counts.  Only the drawn rows are then sorted,
by ranges, for their ranks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.common import record_batches
from wattline.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"
#: Thresholds that one job counts at.
AT_ONCE = 31
MAX_LONG = (1 << 63) - 1


def feature_hashes(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of one to ``longest`` words.

    Words are runs of ASCII letters and digits or anything beyond ASCII; A-Z are
    lower-cased.  A run's words are joined by one space, so its hash continues
    the hash of the run without its last word.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    hashes = list(map(crc32, words))
    found, spaced = [hashes], [b" " + w for w in words]
    for size in range(1, longest):
        hashes = list(map(crc32, spaced[size:], hashes))
        found.append(hashes)
    return len(words), np.concatenate([np.array(h, np.int64) for h in found])


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one sum per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_hashes(text.as_py(), longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield record_batches([("bucket", pa.int32(), used.astype(np.int32)), ("n", pa.int64(), counts[used])])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, each bucket counted once more."""
    t_all, s_all, n = int(target.sum()), int(corpus.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, from a hash of the document's id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """Word and feature counts, mean gain and noisy score of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1), strict=True):
                n_words, hashes = feature_hashes(text.as_py(), longest)
                weight = int(gains[hashes % len(gains)].sum()) // max(len(hashes), 1)
                rows.append((n_words, len(hashes), weight, weight + noise(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4)
            yield record_batches([("doc_id", pa.int64(), ids), *[
                (name, pa.int64(), columns[:, i]) for i, name in enumerate(("n_words", "n_features", "weight", "score"))]])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORED)


def smallest_reaching(rows: DataFrame, low: int, high: int, wanted: int, counted: Callable[[int], Column]) -> int:
    """The smallest whole number in [low, high] for which at least ``wanted`` rows meet ``counted``.

    The count must not fall as the number grows, and must reach ``wanted`` at ``high``.
    """
    while low < high:
        step = (high - low) // (AT_ONCE + 1) + 1
        at = list(range(low, high, step))
        counts = rows.agg(*[F.count_if(counted(i)).alias(f"n{k}") for k, i in enumerate(at)]).first()
        reached = next((i for i, n in zip(at, counts, strict=True) if n >= wanted), high)
        below = [i for i in at if i < reached]
        low, high = (below[-1] + 1 if below else low), reached
    return low


def with_ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """Number rows from 1 in the given order.  Rows are sorted by ranges; the driver adds up one count per range."""
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    starts = placed.sparkSession.createDataFrame(
        [(p, before[i]) for i, (p, _) in enumerate(sizes)], "__part long, __before long")
    return placed.join(F.broadcast(starts), part == F.col("__part")).withColumn(
        "rank", F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1).drop("__at", "__part", "__before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, favouring those like the target texts.

    Returns every row of ``docs`` as doc_id, n_features, weight, score and rank:
    1 for the highest score, null if not drawn.  Ties go to the smaller doc_id;
    rows without an id come last.  Null texts have no words.  Repeated rows are
    drawn one by one.  Without target texts, rarer words weigh more; an empty
    table gives an empty result.
    """
    if not 0 <= percent <= 100 or longest < 1:
        raise ValueError("percent lies between 0 and 100, and features have at least one word")
    gains = bucket_gains(bucket_counts(target, buckets, longest), bucket_counts(docs, buckets, longest))
    scored = materialize(score_documents(docs, gains, longest, seed))
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= min_words)
    n, low, high = able.agg(F.count("*"), F.min("score"), F.max("score")).first()
    drawn = percent * n // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    worst = smallest_reaching(able, -high, -low, drawn, lambda i: F.col("score") >= -i)
    above = able.where(F.col("score") > -worst).count()
    tied, place = able.where(F.col("score") == -worst), F.coalesce("doc_id", F.lit(MAX_LONG))
    first, last = tied.agg(F.min(place), F.max(place)).first()
    cut = smallest_reaching(tied, first, last, drawn - above, lambda i: place <= i)
    chosen = (F.col("n_words") >= min_words) & (
        (F.col("score") > -worst) | (F.col("score") == -worst) & (place <= cut))
    # Repeated rows of the last document may exceed the draw by some; those stay undrawn.
    ranked = with_ranks(scored.where(chosen).select(*columns), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"))
    return scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(
        ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
