"""Packing documents into fixed-length token sequences.

Whether a set of pieces fills a sequence depends on their lengths only, so the
packing is planned on the histogram of lengths, which has as many entries as a
sequence has tokens.  Dominance fixes the sets that are certainly part of some
optimal packing; best fit places what is left.  Spark then deals the pieces of
each length onto the planned places.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattline.llm.common import record_batches
from wattline.session import materialize

TOKENS = 2048
#: Distinct words whose ids a task remembers.
REMEMBERED = 700_000
#: Pieces of one length are ranked in this many parts, so that a length shared by many copies spreads.
PARTS = 64
#: White space to Python, but not to the tokenizer.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words between white space.

    The tokenizer must drop white space, fold case and split letters from
    everything else before it merges.  Ids are unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.tokenizer.encode_special_tokens = True

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words; marks that follow letters are tokens of their own."""
        stems = {w: s for w in words if (s := w.rstrip(punctuation)) != w and s.isalpha()}
        new = words.difference(stems).union(stems.values(), {w[len(s):] for w, s in stems.items()}).difference(self.known)
        plain = [w for w in new if w.isascii() and w.isalpha()]
        letters = [w for w in new if w.isalpha() and not w.isascii()]
        found = self.tokenizer.normalizer.normalize_str(" ".join(letters))
        pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(found)]
        if len(pieces) != len(letters):  # lower case can add a mark that splits a word
            pieces, letters = [], []
        model = self.tokenizer.model
        for word, piece in chain(zip(letters, pieces, strict=True), ((w, w.lower()) for w in plain)):
            self.known[word] = array("I", [t.id for t in model.tokenize(piece)]).tobytes()
        rest = list(new.difference(self.known))
        for word, ids in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = array("I", ids.ids).tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [[t] if any(s in t for s in SEPARATORS) else t.split() for t in texts]
        ids = [list(map(self.known.get, words)) for words in split]
        gaps = [[i for i, x in enumerate(found) if x is None] if None in found else () for found in ids]
        self.learn({words[i] for words, at in zip(split, gaps, strict=True) for i in at})
        for words, found, at in zip(split, ids, gaps, strict=True):
            for i in at:
                found[i] = self.known[words[i]]
        return list(map(b"".join, ids))


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``tokens``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(),
                                       encoder.encode([t or "" for t in some.column(1).to_pylist()]), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                        data = ids[start:start + 4 * tokens]
                        crc = zlib.crc32(data)
                        rows.append((doc_id, piece, start // 4, len(data) // 4, crc, (crc ^ (doc_id or 0)) % PARTS))
                names = ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), \
                    ("ids_crc32", pa.int64()), ("part", pa.int32())
                yield record_batches([(n, t, v) for (n, t), v in zip(names, zip(*rows, strict=True), strict=True)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


class Lengths:
    """A multiset of piece lengths with quick search for the largest that fits."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: v for k, v in counts.items() if v}
        self.order = sorted(self.counts)

    def largest(self, room: int) -> int:
        """The largest length up to ``room``, or 0."""
        at = bisect_right(self.order, room)
        return self.order[at - 1] if at else 0

    def take(self, length: int, number: int) -> None:
        self.counts[length] -= number
        if not self.counts[length]:
            del self.counts[length]
            self.order.remove(length)


def dominant_sets(left: Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sets that dominate every other set holding their longest piece.

    For a longest piece a, a set {a} dominates if nothing else fits with it, and
    {a, b} dominates if b fills the sequence exactly, or if b is the longest that
    fits and no two pieces fit together: exchanging b for what stands with a in
    any packing never needs another sequence.  Fixed sets are taken out, which
    may let further ones dominate, so the pass repeats until none does.
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        for a in reversed(left.order.copy()):
            while left.counts.get(a):
                room = capacity - a
                b = left.largest(room)
                if not b:
                    found, number = (a,), left.counts[a]
                else:
                    low = left.order[0]
                    lows = low * 2 if left.counts[low] > 1 else low + (left.order[1] if len(left.order) > 1 else room)
                    if b != room and lows <= room:
                        break
                    found = (a, b)
                    number = left.counts[a] // 2 if a == b else min(left.counts[a], left.counts[b])
                    if not number:  # one piece of this length is left, so b is the next shorter
                        b = left.largest(a - 1)
                        if b and lows <= room:
                            break
                        found, number = ((a, b) if b else (a,)), 1
                fixed.append((found, number))
                for length in found:
                    left.take(length, number)
                changed = True
    return fixed


def best_fit(left: Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences from the longest piece on, each time with the piece that fits best."""
    filled = []
    while left.order:
        found: list[int] = []
        room = capacity
        while length := left.largest(room):
            found.append(length)
            left.take(length, 1)
            room -= length
        need = {x: found.count(x) for x in found}
        more = min(left.counts.get(x, 0) // n for x, n in need.items())  # repeat the set while its lengths last
        for x, n in need.items():
            if more:
                left.take(x, more * n)
        filled.append((tuple(found), more + 1))
    return filled


def plan_sequences(counts: dict[int, int], capacity: int = TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths, each with the number of sequences it fills."""
    left = Lengths(counts)
    return dominant_sets(left, capacity) + best_fit(left, capacity)


def planned_places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int]]]:
    """For each length, runs of places: the first rank, its sequence and the offset there."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, number in plan:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + number
            offset += length
        sequence += number
    return places


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``tokens`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A null or empty text is its closing token alone.
    Rows that repeat a doc_id are packed one by one.  Other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, tokenizer, tokens))
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).collect()  # at most tokens x PARTS rows
    counts: dict[int, int] = {}
    before = []
    for length, part, n in sorted(held):
        before.append((length, part, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    spark = docs.sparkSession
    firsts = spark.createDataFrame(before, "length long, part int, first_rank long")
    places = spark.createDataFrame(
        [(length, runs) for length, runs in planned_places(plan_sequences(counts, tokens)).items()],
        "length long, runs array<struct<first: long, sequence: long, offset: long>>")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(F.broadcast(firsts), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first_rank")))
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("rank")), -1)
    return (ranked.join(F.broadcast(places), "length").withColumn("run", run)  # a row per length
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"),
                    F.col("run.offset").alias("offset")))
