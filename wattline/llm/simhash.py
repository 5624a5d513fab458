"""SimHash near-duplicates through an inverted index of byte positions.

Two 64-bit fingerprints that differ in at most two bits agree in at least six
of their eight bytes.  A pair's tally of shared positional bytes therefore
reaches six exactly when both stand in the posting list of one combination of
six byte positions, so the lists are kept by combination: no list of a single
common byte, and no pair below the minimum, is ever expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from wattline.llm.common import byte_pairs, connected_components, record_batches
from wattline.session import materialize

SEED = 42
FULL = (1 << 64) - 1


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of one text: the majority of each bit over its word shingles."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(parts)) - 1
    hashed = xxhash.xxh64_intdigest
    values = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(
        starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(values)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield record_batches([("doc_id", pa.int64(), batch.column(0)),
                                  ("fingerprint", pa.int64(), values.view(np.int64))])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pairs_in_lists(max_bits: int):
    """Sorted postings in, verified pairs out.

    A list holds distinct values that differ in two bytes only, so it never has
    more than 65,536 entries, whatever the size of the corpus.
    """

    def links(lists: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, step = np.arange(len(values) - 1), 1
        while len(first):
            first = first[first + step < len(values)]
            first = first[lists[first] == lists[first + step]]
            near = first[np.bitwise_count(values[first] ^ values[first + step]) <= max_bits]
            if len(near):
                yield record_batches([("x", pa.int64(), values[near].view(np.int64)),
                                      ("y", pa.int64(), values[near + step].view(np.int64))])
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            which, shared, values = (np.concatenate((h, batch.column(i).to_numpy(zero_copy_only=False).view(h.dtype)))
                                     for i, h in enumerate(held))
            starts = np.flatnonzero(np.concatenate(([True], (which[1:] != which[:-1]) | (shared[1:] != shared[:-1]))))
            ids, cut = np.cumsum(np.bincount(starts, minlength=len(which))), starts[-1]
            yield from links(ids[:cut], values[:cut])
            held = which[cut:], shared[cut:], values[cut:]
        yield from links(np.zeros(len(held[2]), np.int64), held[2])

    return run


def near_pairs(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (x, y) of distinct fingerprints within ``max_bits`` (at most two) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the index guarantees pairs of up to two differing bits")
    masks = [FULL ^ (0xFF << 8 * a) ^ (0xFF << 8 * b) for a, b in byte_pairs()]
    postings = values.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("which"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
        for i, m in enumerate(masks)])).alias("p")).select("p.which", "p.shared", "fingerprint")
    return (postings.repartition("which", "shared").sortWithinPartitions("which", "shared")
            .mapInArrow(_pairs_in_lists(max_bits), "x long, y long").distinct())


def simhash_components(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group of linked documents.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id reachable over links.  Documents with equal fingerprints are
    one node of the link graph, so copies are never paired with each other.
    Texts without words have fingerprint zero and link like any other.  A row
    without an id is fingerprinted but stands for no group.
    """
    prints = materialize(fingerprints(docs, words))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    pairs = near_pairs(nodes.where("node is not null").select("fingerprint"), max_bits)
    ends = nodes.select(F.col("fingerprint").alias("x"), F.col("node").alias("a"))
    links = pairs.join(ends, "x").join(ends.toDF("y", "b"), "y").select("a", "b")
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: the smallest doc_id of each group stays.

    Rows without an id are kept; repeated rows of a kept document stay repeated.
    """
    gone = (simhash_components(docs, words, max_bits).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("__gone")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
