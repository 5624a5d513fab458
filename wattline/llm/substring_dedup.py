"""Repeated passages by longest-previous-factor arrays over a partitioned suffix order.

Which suffixes must be sorted together?  Only those that start with the same 400
bytes.  Such strings share the smallest hash of their 32-byte grams, so every
text is cut into stretches of start positions with one smallest hash, and only
stretches whose hash appears elsewhere go on.  Equal stretches are settled by
their digests.  The rest meet by hash, where a suffix order over their start
positions gives each position its earlier match.

A hash whose stretches would not fit one task, as at the edges of a passage that
a large part of the corpus quotes, is settled by digests of its single strings
instead, which spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from wattline.llm.common import record_batches
from wattline.session import materialize

LENGTH = 400
GRAM = 32
#: Distinct stretches of one hash that a task sorts together.
TOGETHER = 4000
#: Start positions sorted at once.
POSITIONS = 3 << 20
STRETCH_SCHEMA = "doc_id long, start int, size int, tied boolean, hash long, d1 long, d2 long"
FOUND_SCHEMA = "doc_id long, start int, size int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Mixed polynomial hashes of all 32-byte grams, by doubling."""
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes, ties and hashes of the stretches of start positions with one smallest gram hash.

    A stretch is tied if one of its strings holds that gram twice: only then can
    two of its own strings be equal.
    """
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    low = np.uint64(1023)
    place = np.arange(len(hashes), dtype=np.uint64) & low
    hashes &= ~low
    first = window_minimum(hashes | place, length - GRAM + 1)
    other = window_minimum(hashes | (low - place), length - GRAM + 1)
    ties = (first & low) + (other & low) != low
    smallest = first >> np.uint64(10)
    starts = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    return (starts, np.diff(np.append(starts, len(smallest))), np.logical_or.reduceat(ties, starts),
            smallest[starts].view(np.int64))


def find_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The stretches of every document with a digest of the bytes that each covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, digests = [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_buffer()
                if data is None or data.size < length:
                    continue
                data = data.to_pybytes()
                found = stretches(data, length)
                digests += [xxhash.xxh3_128_digest(data[a:a + n + length - 1])
                            for a, n in zip(found[0].tolist(), found[1].tolist(), strict=True)]
                parts.append(found)
                ids += [doc_id.as_py()] * len(found[0])
            if parts:
                starts, sizes, ties, hashes = map(np.concatenate, zip(*parts, strict=True))
                digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield record_batches([
                    ("doc_id", pa.int64(), ids), ("start", pa.int32(), starts.astype(np.int32)),
                    ("size", pa.int32(), sizes.astype(np.int32)), ("tied", pa.bool_(), ties),
                    ("hash", pa.int64(), hashes), ("d1", pa.int64(), digest[:, 0].copy()),
                    ("d2", pa.int64(), digest[:, 1].copy())])

    return docs.mapInArrow(run, STRETCH_SCHEMA)


def equal_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The rank of each start position's string in suffix order; equal strings share a rank.

    Ranks double in length: the rank of 2n bytes orders pairs of ranks of n bytes.
    """
    ranks = np.concatenate((data, np.zeros(length, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        ranks = ranks[:-width] << np.uint64(8 * width) | ranks[width:]
    width = 8
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    while width < length:
        step = min(width, length - width)
        ranks = ranks[:-step] << np.uint64(32) | ranks[step:]
        width += step
        if width == length:
            ranks = ranks[starts]
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    return ranks.astype(np.int64)


def previous_factors(classes: np.ndarray) -> np.ndarray:
    """For each position the nearest earlier match in suffix order, or -1.

    Within the entries that share a whole string, in suffix order and then by
    position, the previous smaller position is the entry before.
    """
    order = np.argsort(classes, kind="stable")
    earlier = np.full(len(classes), -1)
    same = classes[order[1:]] == classes[order[:-1]]
    earlier[order[1:][same]] = order[:-1][same]
    return earlier


def runs_of(marked: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of runs of marked positions, cut where a segment ends."""
    cuts = np.zeros(len(marked) + 1, bool)
    cuts[ends], cuts[0] = True, True
    before = np.concatenate(([False], marked[:-1]))
    starts = np.flatnonzero(marked & (~before | cuts[:-1]))
    after = np.concatenate((marked[1:], [False]))
    stops = np.flatnonzero(marked & (~after | cuts[1:]))
    return starts, stops - starts + 1


def _match_stretches(length: int, keep_first: bool):
    """Stretches sorted by hash, document and start in; their removable start positions out."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        _, ids, firsts, copies, texts = zip(*rows, strict=True)
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        ends = np.cumsum(windows)
        owner = np.repeat(np.arange(len(texts)), windows)
        within = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
        earlier = previous_factors(equal_classes(data, begins[owner] + within, length))
        marked = earlier >= 0
        if not keep_first:
            marked[earlier[marked]] = True
            marked |= np.array(copies)[owner] > 1
        starts, runs = runs_of(marked, ends)
        at = owner[starts]
        return record_batches([("doc_id", pa.int64(), [ids[i] for i in at.tolist()]),
                               ("start", pa.int32(), (np.array(firsts)[at] + within[starts]).astype(np.int32)),
                               ("size", pa.int32(), runs.astype(np.int32))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > POSITIONS and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield settle(rows)

    return run


def _single_strings(length: int):
    """Stretches in, one row per start position with the digest of its string out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, doc_id, start, copies, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = len(data) - length + 1
                digest = np.frombuffer(b"".join([xxhash.xxh3_128_digest(data[i:i + length]) for i in range(n)]), np.int64)
                yield record_batches([("doc_id", pa.int64(), [doc_id] * n),
                                      ("start", pa.int32(), np.arange(start, start + n, dtype=np.int32)),
                                      ("copies", pa.int64(), [copies] * n),
                                      ("d1", pa.int64(), digest[::2].copy()), ("d2", pa.int64(), digest[1::2].copy())])

    return run


def removable_starts(docs: DataFrame, length: int, keep_first: bool, together: int) -> DataFrame:
    """Runs of start positions whose string also starts elsewhere, or earlier if the first is kept."""
    found = materialize(find_stretches(docs, length))
    place = F.struct("doc_id", "start", "size")
    kinds = found.groupBy("hash", "d1", "d2").agg(
        F.count("*").alias("copies"), F.max("tied").alias("tied"), F.min(place).alias("first"))
    copied = found.join(kinds.where("copies > 1").select("hash", "d1", "d2", "first"), ["hash", "d1", "d2"])
    copied = copied.where(place != F.col("first")) if keep_first else copied
    copied = copied.select("doc_id", "start", "size")

    hashes = kinds.groupBy("hash").agg(F.count("*").alias("kinds"), F.max("tied").alias("any_tied")) \
        .where("kinds > 1 or any_tied")
    open_ = kinds.join(hashes, "hash").select(
        F.col("first.doc_id").alias("id"), F.struct("hash", "first.start", "first.size", "copies", "kinds").alias("s")) \
        .groupBy("id").agg(F.collect_list("s").alias("open"))  # at most the stretches of one document
    data = F.col("data")
    texts = (
        docs.join(open_, F.col("doc_id") == F.col("id")).select("doc_id", "data", F.explode("open").alias("s"))
        .select("s.hash", "doc_id", "s.start", "s.copies", F.substring(data, F.col("s.start") + 1, F.col("s.size") + length - 1)
                .alias("data"), (F.col("s.kinds") > together).alias("spread")))
    columns = ["hash", "doc_id", "start", "copies", "data"]
    matched = (texts.where("not spread").select(*columns).repartition("hash")
               .sortWithinPartitions("hash", "doc_id", "start").mapInArrow(_match_stretches(length, keep_first), FOUND_SCHEMA))

    singles = texts.where("spread").select(*columns).mapInArrow(
        _single_strings(length), "doc_id long, start int, copies long, d1 long, d2 long")
    at = F.struct("doc_id", "start")
    classes = singles.groupBy("d1", "d2").agg(F.sum("copies").alias("all"), F.min(at).alias("first")).where("all > 1")
    singles = singles.join(classes, ["d1", "d2"])
    singles = singles.where(at != F.col("first")) if keep_first else singles
    return copied.unionByName(matched).unionByName(singles.select("doc_id", "start", F.lit(1).alias("size")))


def _cut(length: int):
    """Cut the covered bytes out of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(),
                                          strict=True):
                data, kept, spans, done = data.as_py(), [], [], 0
                for start, stop in sorted((r["start"], r["start"] + r["size"] + length - 1) for r in runs or ()):
                    if spans and start <= done:
                        spans[-1]["stop"] = max(done, stop)
                    else:
                        kept.append(data[done:start])
                        spans.append({"start": start, "stop": stop})
                    done = spans[-1]["stop"]
                left = b"".join([*kept, data[done:]])
                rows.append((doc_id, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            ids, sizes, removed, spans, digests, left = zip(*rows, strict=True)
            yield record_batches([
                ("doc_id", pa.int64(), ids), ("n_bytes", pa.int64(), sizes), ("n_removed", pa.int64(), removed),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), spans),
                ("kept_sha256", pa.string(), digests), ("kept", pa.binary(), left)])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, together: int = TOGETHER) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    With ``keep_first`` the earliest copy of a string, by doc_id and position,
    stays.  Returns doc_id, n_bytes, n_removed, spans (the removed runs),
    kept_sha256 and kept (the remaining bytes, which may cut a character).
    Strings lie within one document and are judged on the input.  A null text
    counts as empty.  Rows need distinct ids: rows that share an id share their
    removed runs, and rows without one are returned whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"))
    # Whole texts are shuffled once: all joins below read them by id in the same form, so Spark reuses the exchange.
    named = docs.where("doc_id is not null")
    runs = removable_starts(named, length, keep_first, together).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "size")).alias("runs"))  # at most the positions of one document
    rows = named.join(runs, F.col("doc_id") == F.col("id"), "left").select("doc_id", "data", "runs")
    nameless = docs.where("doc_id is null").withColumn("runs", F.lit(None).cast("array<struct<start: int, size: int>>"))
    # the first part of a union keeps its column aliases, which would make the exchange of the second differ
    return nameless.unionByName(rows).mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, "
                      "kept_sha256 string, kept binary")
