"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text into runs of bytes.  Where a token of each ends at
the same byte, the text falls into groups; within a group, tokens that overlap
are linked.  How often a pair of ids is linked in the whole corpus tells which
tokens of one vocabulary stand for those of the other.

A text is aligned word by word, since no token of either kind runs from one word
into the next, and words that were seen before are looked up.  Links are kept in
blocks of documents that name each pair once, so the corpus-wide counts meet
blocks, not single links.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from wattline.llm.common import record_batches
from wattline.session import scratch_path

#: From a space to the next one that follows something else than white space.
WORD = re.compile(r" \s*(?:\S+(?:[^\S ]\s*)?)*")
#: Words that a task remembers, and the length up to which it does.
REMEMBERED, SHORT = 350_000, 64
#: Links in a block of documents; a longer document is a block of its own.
BLOCK_LINKS = 1_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK_SCHEMA = ("docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
                "pairs array<long>, times array<long>, links binary")


#: How byte-level vocabularies part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Aligned(NamedTuple):
    """Aligned tokens of one word or text; a link has the id of A in its upper half and that of B in its lower one."""

    n_a: int
    n_b: int
    groups: list[tuple[list[int], list[int]]]
    links: list[int]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next beyond Latin-1."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def align(ids_a: list[int], ids_b: list[int], sizes_a: list[int], sizes_b: list[int]) -> Aligned:
    """Groups between common ends, and the pairs of overlapping tokens; both sides have the same bytes."""
    groups, links, a, b, from_a, from_b = [], [], 0, 0, 0, 0
    ahead = sizes_a[0] - sizes_b[0]  # bytes by which the token of A ends after that of B
    while True:
        links.append(ids_a[a] << 32 | ids_b[b])
        if ahead < 0:
            a += 1
            ahead += sizes_a[a]
        elif ahead > 0:
            b += 1
            ahead -= sizes_b[b]
        else:
            a, b = a + 1, b + 1
            groups.append((ids_a[from_a:a], ids_b[from_b:b]))
            if a == len(ids_a):
                return Aligned(len(ids_a), len(ids_b), groups, links)
            from_a, from_b = a, b
            ahead = sizes_a[a] - sizes_b[b]


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    """Groups as text: ids with commas, the two sides with a bar, groups with semicolons."""
    return ";".join([f"{a[0]}|{b[0]}" if len(a) == len(b) == 1 else f"{','.join(map(str, a))}|{','.join(map(str, b))}"
                     for a, b in groups])


class Aligner:
    """Aligns a byte-level BPE (A) with a SentencePiece BPE that adds a space in front (B)."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as f:
            told = json.load(f)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        letters, vocabulary = byte_letters(), told["model"]["vocab"]
        special = {t["id"] for t in told["added_tokens"]}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in told["model"]["merges"]]
        if told["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged) or any(re.search("[^\u2581]\u2581", p) for p in pieces):
            raise ValueError("ids must follow the order of merges, and tokens may not run from one word into the next")
        self.bytes_a = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks={t: i for i, t in self.bytes_a.items()}, special_tokens={})
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.known: dict[str, tuple | None] = {}

    def words(self, text: str | None) -> list[str]:
        """A space and the text, cut where a word ends; white space at the end stays with the last word."""
        found = WORD.findall(" " + text) if text else []
        if len(found) > 1 and found[-1].isspace():
            found[-2:] = [found[-2] + found[-1]]
        return found

    def align_words(self, words: list[str]) -> list[Aligned | None]:
        """Each word's alignment; null where the tokens' bytes aren't those of the word."""
        out = []
        for word, b in zip(words, self.b.encode([w[1:] for w in words], num_threads=1), strict=True):
            a = self.a.encode_ordinary(word)
            parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
            same = b"".join(parts_a) == b"".join(parts_b) == word.encode("utf-8", "surrogatepass")
            out.append(align(a, b, list(map(len, parts_a)), list(map(len, parts_b))) if same else None)
        return out

    def summaries(self, text: str | None) -> list[tuple] | None:
        """For each word its token counts as one number, its groups as text and its links; null if any word has no alignment."""
        words = self.words(text)
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, new = self.known, list(set(words).difference(self.known))
        for word, found in zip(new, self.align_words(new), strict=True):
            known[word] = found and (found.n_a << 32 | found.n_b, written(found.groups).encode(), array("q", found.links).tobytes())
        summaries = [known[w] for w in words]
        for word in new:
            if len(word) > SHORT:
                del known[word]
        return None if None in summaries else summaries


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of a Python worker, with the words that it remembers."""
    return Aligner(byte_file, piece_file)


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """doc_id and groups: the ids of both tokenizers (a, b) between byte offsets where both end a token.

    A null or empty text has no groups, nor has one that a tokenizer changes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = both.align_words(both.words(text.as_py()))
                rows.append([] if None in found else [{"a": a, "b": b} for word in found for a, b in word.groups])
            yield record_batches([("doc_id", pa.int64(), batch.column(0)),
                                  ("groups", pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])), rows)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def packed(values: np.ndarray) -> bytes:
    """Sorted numbers as steps, all lowest bytes first, which compresses well."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that were packed."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Blocks of documents with their counts, their distinct pairs of ids and each document's links as places among these."""

    def block(rows: list[dict], links: list[bytes]) -> pa.RecordBatch:
        sizes = [len(part) // 8 for part in links if part]
        pairs, place = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return record_batches([
            ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string())])), [rows]),
            ("pairs", pa.list_(pa.int64()), [pairs]), ("times", pa.list_(pa.int64()), [np.bincount(place, minlength=len(pairs))]),
            ("links", pa.binary(), [packed(np.sort(owner * len(pairs) + place))])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows, links, held = aligner(byte_file, piece_file), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = both.summaries(text.as_py()) or []
                n_a, n_b = divmod(sum([w[0] for w in words]), 1 << 32)
                groups, linked = b";".join([w[1] for w in words]), b"".join([w[2] for w in words])
                rows.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": groups.count(b"|"), "n_links": len(linked) // 8,
                             "groups_sha256": hashlib.sha256(groups).hexdigest() if words else ""})
                links.append(linked)
                held += len(linked) // 8
                if held >= BLOCK_LINKS:
                    yield block(rows, links)
                    rows, links, held = [], [], 0
        if rows:
            yield block(rows, links)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_SCHEMA)


def _count_links(block: pa.Table, found: pa.Table) -> pa.Table:
    """One block with the corpus-wide figures of its pairs in, one row per document out."""
    rows, links = block["docs"][0].as_py(), unpacked(block["links"][0].as_py())
    best, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    if len(links):
        figures = np.zeros((2, found.num_rows), np.int64)
        figures[:, found["at"].to_numpy()] = found["top"].to_numpy(), found["total"].to_numpy()
        owner, place = np.divmod(links, found.num_rows)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        linked = np.flatnonzero([r["n_links"] > 0 for r in rows])
        best[linked], total[linked] = (np.add.reduceat(f[place], starts) for f in figures)
    return pa.Table.from_batches([record_batches([
        *[(c, pa.int64(), [r[c] for r in rows]) for c in ("doc_id", *COUNTS)],
        ("n_best", pa.int64(), best), ("count_sum", pa.int64(), total), ("groups_sha256", pa.string(), [r["groups_sha256"] for r in rows])])])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How each document's tokens of two tokenizers match, and how usual their links are in the corpus.

    Returns for every row doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair of ids is the most frequent, or as frequent as that,
    of all with their B id), count_sum (corpus-wide counts of the pairs, summed
    over links) and groups_sha256 of the groups as :func:`written`.  A null or
    empty text has no tokens, nor has one that a tokenizer changes: its figures
    are 0 and its digest is empty.  Both files must be readable on every executor.
    """
    path = scratch_path(docs.sparkSession, "aligned-blocks")
    aligned_blocks(docs, byte_file, piece_file).withColumn("block", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(path)
    blocks = docs.sparkSession.read.parquet(path)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p")).select("block", "at", "p.pairs", "p.times")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.col("pairs").bitwiseAND(0xFFFFFFFF))
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    figures = totals.join(best, "b").select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("top"))
    found = pairs.join(figures, "pairs").select(F.col("block").alias("of"), "at", "total", "top")
    # block by block, so that a task holds one at a time however many it is given
    return blocks.select("block", "docs", "links").groupBy("block").cogroup(found.groupBy("of")).applyInArrow(
        _count_links, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
