"""Exact deduplication with radix tries that own the distinct texts.

Each task first folds its own copies into a compressed trie, so a text that
fills a third of the corpus leaves a task as one entry.  Entries then meet by
length and content hash in owner tries, which compare whole byte strings and
keep one identifier per text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.common import record_batches

#: Bytes of text that a task's trie holds before it hands its entries on.
TRIE_BYTES = 48 << 20
ENTRY_SCHEMA = "n_bytes long, content_hash long, data binary, owner_id long, copies long"
OWNER_SCHEMA = "digest string, keep_id long, group_size long"


class Node:
    """A trie node: the bytes on the edge above it, its children by first byte, and its entry if a text ends here."""

    __slots__ = ("label", "children", "entry")

    def __init__(self, label: bytes, entry: list | None = None):
        self.label, self.children, self.entry = label, {}, entry


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class RadixTrie:
    """Byte strings with an owner identifier and a copy count at each end."""

    def __init__(self, keep_largest: bool):
        self.root, self.size, self.keep_largest = Node(b""), 0, keep_largest

    def insert(self, key: bytes, content_hash: int, owner_id: int | None, copies: int) -> None:
        node, rest = self.root, key
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                child = node.children[rest[0]] = Node(rest)
                self.size += len(rest) + 200
            elif not rest.startswith(child.label):
                cut = shared_prefix(child.label, rest)
                upper = node.children[rest[0]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                self.size += 200
                child = upper
            node, rest = child, rest[len(child.label):]
        if node.entry is None:
            node.entry = [content_hash, owner_id, copies]
            return
        node.entry[2] += copies
        held = node.entry[1]
        if held is None or owner_id is not None and (owner_id > held) == self.keep_largest:
            node.entry[1] = owner_id if owner_id is not None else held

    def entries(self) -> Iterator[tuple[bytes, int, int | None, int]]:
        """Every text with its hash, owner and copies, subtree by subtree."""
        stack = [(b"", self.root)]
        while stack:
            above, node = stack.pop()
            text = above + node.label
            if node.entry is not None:
                yield text, *node.entry
            stack += [(text, child) for child in node.children.values()]


def _fold(keep_largest: bool, owners: bool):
    """Arrow batches of texts in, entries out; owner tries cover one length at a time."""

    def emit(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for entry in trie.entries():
            rows.append(entry)
            held += 0 if owners else len(entry[0])
            if held > 8 << 20 or len(rows) >= 10_000:
                yield pack(rows)
                rows, held = [], 0
        if rows:
            yield pack(rows)

    def pack(rows: list) -> pa.RecordBatch:
        texts, hashes, ids, copies = zip(*rows, strict=True)
        if owners:
            return record_batches([("digest", pa.string(), [hashlib.sha256(t).hexdigest() for t in texts]),
                                   ("keep_id", pa.int64(), ids), ("group_size", pa.int64(), copies)])
        return record_batches([("n_bytes", pa.int64(), [len(t) for t in texts]), ("content_hash", pa.int64(), hashes),
                               ("data", pa.binary(), texts), ("owner_id", pa.int64(), ids),
                               ("copies", pa.int64(), copies)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, at = RadixTrie(keep_largest), None
        for batch in batches:
            for n, h, data, owner, copies in zip(*(batch.column(c) for c in range(5)), strict=True):
                # Rows of an owner task come sorted by length and hash: once both have
                # moved on, no later text can end in the subtrees built so far.
                n, h = n.as_py(), h.as_py()
                if trie.size > TRIE_BYTES and (not owners or (n, h) != at):
                    yield from emit(trie)
                    trie = RadixTrie(keep_largest)
                at = (n, h)
                trie.insert(data.as_py(), h, owner.as_py(), copies.as_py())
        yield from emit(trie)

    return run


def text_owners(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per distinct text: its SHA-256 digest, the id that owns it and the number of copies."""
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = docs.select(F.octet_length(data).cast("long").alias("n_bytes"), F.xxhash64(data).alias("content_hash"),
                       data.alias("data"), F.col("doc_id").cast("long").alias("owner_id"),
                       F.lit(1).cast("long").alias("copies"))
    entries = (rows.mapInArrow(_fold(keep == "largest", owners=False), ENTRY_SCHEMA)
               .repartition("n_bytes", "content_hash").sortWithinPartitions("n_bytes", "content_hash"))
    return entries.mapInArrow(_fold(keep == "largest", owners=True), OWNER_SCHEMA)


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Every document with the owner of its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal
    when they are identical; a null text counts as empty.  Rows that repeat the
    owner's id are all marked as kept.  If no copy has an id, ``keep_id`` is
    null and its rows are kept.  Other columns are ignored.
    """
    members = docs.select("doc_id", F.sha2(F.encode(F.coalesce("text", F.lit("")), "utf-8"), 256).alias("digest"))
    return members.join(text_owners(docs, keep), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
