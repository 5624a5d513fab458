"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i code points, for every i, is kept in one array.
Any span's hash then follows from two entries, so spans of any length compare
in constant time and the longest common extension of two positions is found by
binary search.  A fingerprint stores the hashes of a text's beginnings and
endings at lengths that grow by a constant factor, and of the spans between cuts
that the text's own characters choose.  An edit moves only the cuts beside it,
so two fingerprints tell how much of their texts agree, wherever it stands.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

PRIME = (1 << 31) - 1
BASES = (918_273_645, 1_357_924_680)
CHUNK = 1 << 16
#: Lengths of the stored beginnings and endings: four to every doubling.
CUTS = np.unique((8 * 2 ** (np.arange(0, 120) / 4)).astype(np.int64))
#: A cut's hash is the smallest among so many positions on either side: spans are longer than that, but for the last.
REACH = 32
#: Longer spans, as in text that repeats itself, are cut at this length.
LONGEST = 255


def _powers(base: int) -> np.ndarray:
    """base ** i modulo the prime for i below CHUNK, by doubling."""
    out = np.ones(1, np.int64)
    while len(out) < CHUNK:
        out = np.concatenate((out, out * pow(base, len(out), PRIME) % PRIME))
    return out


POWERS = {base: _powers(base) for base in BASES}
INVERSES = {base: _powers(pow(base, -1, PRIME)) for base in BASES}


@lru_cache(4096)
def _jump(base: int, chunks: int) -> int:
    """base to the power of so many whole chunks; negative counts give inverses."""
    return pow(base, chunks * CHUNK, PRIME)


class PrefixHashes:
    """Prefix hashes of one text; ``i`` and ``j`` are positions in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.codes, self.length = codes, len(codes)
        self.sums = []
        for base in BASES:
            sums = np.zeros(len(codes) + 1, np.int64)
            for at in range(0, len(codes), CHUNK):
                some = codes[at:at + CHUNK]
                terms = some * POWERS[base][:len(some)] % PRIME
                if at:
                    terms = terms * _jump(base, at // CHUNK) % PRIME
                sums[at + 1:at + 1 + len(some)] = (np.cumsum(terms) + sums[at]) % PRIME
            self.sums.append(sums)

    def span(self, i: int, j: int) -> tuple[int, ...]:
        """The hash of the span from i to j; equal spans have equal hashes wherever they stand."""
        return tuple(int((s[j] - s[i]) % PRIME * INVERSES[b][i % CHUNK] % PRIME) * _jump(b, -(i // CHUNK)) % PRIME
                     for b, s in zip(BASES, self.sums, strict=True))

    def first_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first hash of each span."""
        base, sums = BASES[0], self.sums[0]
        jumps = np.array([_jump(base, -i) for i in (starts // CHUNK).tolist()], np.int64)
        return (sums[ends] - sums[starts]) % PRIME * INVERSES[base][starts % CHUNK] % PRIME * jumps % PRIME

    def cuts(self) -> np.ndarray:
        """Borders of the text's spans, from 0 to its length, chosen by the eight characters after each."""
        grams = self.codes.astype(np.uint64)
        for step in (1, 2, 4):
            grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15) + grams[step:]
            grams ^= grams >> np.uint64(29)
        if len(grams) > 2 * REACH:
            least = grams
            for step in 2 ** np.arange(REACH.bit_length() - 1):
                least = np.minimum(least[:-step], least[step:])
            inner = grams[REACH:-REACH]
            chosen = np.flatnonzero((inner < least[:len(inner)]) & (inner <= least[REACH + 1:])) + REACH
        else:
            chosen = np.zeros(0, np.int64)
        borders = np.concatenate(([0], chosen, [self.length]))
        if np.diff(borders).max() <= LONGEST:
            return borders
        return np.concatenate([*(np.arange(a, b, LONGEST) for a, b in zip(borders[:-1], borders[1:], strict=True)), [self.length]])

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """Length of the longest common extension of position i here and j in the other text."""
        low, high = 0, min(self.length - i, other.length - j)
        while low < high:
            mid = (low + high + 1) // 2
            if self.span(i, i + mid) == other.span(j, j + mid):
                low = mid
            else:
                high = mid - 1
        return low


def fingerprint(text: str | None) -> str:
    """Length, hash of the whole text, and hashes of its beginnings, endings and spans, in hexadecimal.

    A span's hash is followed by its length.
    """
    hashes = PrefixHashes(text or "")
    n = hashes.length
    cuts = CUTS[:np.searchsorted(CUTS, n)]
    whole = "".join(f"{x:08x}" for x in hashes.span(0, n))
    heads, tails = (x.astype(">u4").tobytes().hex() for x in (hashes.sums[0][cuts], hashes.first_hashes(n - cuts, np.full(len(cuts), n))))
    borders = hashes.cuts()
    spans = np.empty(len(borders) - 1, [("hash", ">u4"), ("length", "u1")])
    spans["hash"], spans["length"] = hashes.first_hashes(borders[:-1], borders[1:]), np.diff(borders)
    return f"{n:x}-{whole}-{heads}-{tails}-{spans.tobytes().hex()}"


def _agreeing(a: str, b: str) -> int:
    """The longest stored length at which two lists of hashes agree, by binary search."""
    low, high = 0, min(len(a), len(b)) // 8
    while low < high:
        mid = (low + high + 1) // 2
        if a[8 * mid - 8:8 * mid] == b[8 * mid - 8:8 * mid]:
            low = mid
        else:
            high = mid - 1
    return int(CUTS[low - 1]) if low else 0


def _shared(a: str, b: str) -> int:
    """The total length of the spans that two lists have in common, each as often as both have it."""
    both = Counter(a[i:i + 10] for i in range(0, len(a), 10)) & Counter(b[i:i + 10] for i in range(0, len(b), 10))
    return sum(int(span[8:], 16) * n for span, n in both.items())


def likeness(a: str, b: str) -> float:
    """Share of the longer text known to agree with the other, from 0 to 1.

    That is the length of all shared spans, or of the common beginning and end if they make more.
    """
    if a == b:
        return 1.0
    size_a, _, heads_a, tails_a, spans_a = a.split("-")
    size_b, _, heads_b, tails_b, spans_b = b.split("-")
    shorter, longer = sorted((int(size_a, 16), int(size_b, 16)))
    ends = min(_agreeing(heads_a, heads_b) + _agreeing(tails_a, tails_b), shorter)
    return max(ends, _shared(spans_a, spans_b)) / longer


def fingerprint_columns(rows: DataFrame, columns: dict[str, str],
                        compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace whole text columns by their fingerprints, and compare fingerprints of one row.

    ``columns`` maps each text column to its fingerprint's name; ``compare`` maps
    the name of a new double column to the two fingerprints that it likens.  A
    null text counts as empty.  Equal texts have equal fingerprints.  Every
    other column passes unchanged, unless a new column takes its name.
    """
    compare = compare or {}
    new = [StructField(name, StringType()) for name in columns.values()]
    new += [StructField(name, DoubleType()) for name in compare]
    kept = [f for f in rows.schema.fields if f.name not in {*columns, *columns.values(), *compare}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                prints = {name: [fingerprint(t.as_py()) for t in some.column(column)]
                          for column, name in columns.items()}
                alike = [pa.array(map(likeness, prints[a], prints[b]), pa.float64()) for a, b in compare.values()]
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(f.name) for f in kept), *(pa.array(p, pa.string()) for p in prints.values()), *alike],
                    [*(f.name for f in kept), *columns.values(), *compare])

    return rows.select(*(f.name for f in kept), *columns).mapInArrow(run, StructType([*kept, *new]))
