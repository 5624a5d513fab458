"""Near-duplicate embeddings through lattice hashing.

Vectors are projected onto eight random directions and rounded to the nearest
point of the E8 lattice, the densest packing in eight dimensions, so that a cell
is nearly round and close vectors mostly share one.  Each vector is kept in its
own cell and looks for partners there and in the neighbouring cells whose
points are near its projection.  Several tables with other directions find what
one misses.  Every candidate pair is verified by its cosine.

Equal vectors are one node with a number of copies.  Pairs are counted where
they are found and never listed: a pair that meets in several cells counts in
the first of them only, which both vectors alone determine.  A crowded cell is
cut into blocks that meet each other in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.common import connected_components, record_batches
from wattline.session import materialize

#: Independent projections.
TABLES = 3
#: Cell size, in typical projected distances of a pair that just reaches the wanted cosine.
CELL = 2.0
#: Squared distance from a projection up to which neighbouring lattice points are searched.
REACH = 1.2
#: Vectors of a cell that meet in one task.
BLOCK = 1000
#: Candidate pairs compared at once.
PAIRS = 100_000


@cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or halves with an even number of minus signs."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    halves = [v for v in product((-0.5, 0.5), repeat=8) if np.prod(v) > 0]
    return np.array(whole + halves)


@cache
def directions(size: int, table: int) -> np.ndarray:
    """Eight random perpendicular directions."""
    return np.linalg.qr(np.random.default_rng([size, table]).normal(size=(size, 8)))[0]


def nearest_points(at: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: whole or half-whole entries with an even sum."""

    def even(values: np.ndarray) -> np.ndarray:
        points = np.rint(values)
        error = values - points
        rows, worst = np.arange(len(values)), np.abs(error).argmax(axis=1)
        step = np.where(error[rows, worst] > 0, 1, -1)
        points[rows, worst] += np.where(points.sum(axis=1) % 2, step, 0)
        return points

    whole, half = even(at), even(at - 0.5) + 0.5
    return np.where((((at - whole) ** 2).sum(axis=1) <= ((at - half) ** 2).sum(axis=1))[:, None], whole, half)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length as vectors of length one in double precision, with eight entries at least."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = np.pad(rows, ((0, 0), (0, max(0, 8 - rows.shape[1]))))
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projections(vectors: np.ndarray, table: int, cosine: float) -> np.ndarray:
    """Projected vectors in units of the cell size."""
    size = vectors.shape[1]
    return vectors @ directions(size, table) / (CELL * np.sqrt(2 * (1 - cosine) * 8 / size))


def cell_keys(points: np.ndarray) -> np.ndarray:
    """A hash of each lattice point."""
    factors = np.random.default_rng(8).integers(1 << 62, size=8, dtype=np.int64) | 1
    keys = ((2 * points).astype(np.int64) * factors).sum(axis=-1).view(np.uint64)
    return (keys ^ keys >> np.uint64(31)).view(np.int64)


def by_length(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    """Row numbers of the vectors of each length."""
    sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def cells(nodes: DataFrame, cosine: float) -> DataFrame:
    """Each node's own cell (looks: false) and the cells where it looks for partners, in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_length(batch, 1):
                vectors = unit_vectors(batch.column(1).take(pa.array(rows)))
                ids, kinds = (batch.column(i).to_numpy()[rows] for i in (0, 2))
                for table in range(TABLES):
                    at = projections(vectors, table, cosine)
                    own = nearest_points(at)
                    off = at - own
                    near = ((off ** 2).sum(axis=1)[:, None] + 2 - 2 * off @ neighbours().T) <= REACH
                    who, way = np.nonzero(near)
                    keys = cell_keys(np.concatenate((own, own, own[who] + neighbours()[way])))
                    n = len(keys)
                    yield record_batches([
                        ("node", pa.int64(), np.concatenate((ids, ids, ids[who]))),
                        ("kind", pa.int64(), np.concatenate((kinds, kinds, kinds[who]))), ("point", pa.int64(), keys),
                        ("table", pa.int32(), np.full(n, table, np.int32)), ("looks", pa.bool_(), np.arange(n) >= len(ids))])

    kind = F.xxhash64("label", F.size("embedding"))
    return nodes.select("node", "embedding", kind.alias("kind")) \
        .mapInArrow(run, "node long, kind long, point long, table int, looks boolean") \
        .select("node", "looks", "table", F.xxhash64("kind", "table", "point").alias("cell"))


def meetings(placed: DataFrame) -> DataFrame:
    """The rows of cells where some node can find another, dealt to blocks of bounded size.

    Owners and seekers of a crowded cell are cut into blocks, and every block of
    one meets every block of the other.
    """
    parts = lambda n: F.ceil(F.count_if(n) / BLOCK).cast("int")
    busy = placed.groupBy("cell").agg(parts(~F.col("looks")).alias("owners"), parts(F.col("looks")).alias("seekers"),
                                      F.min("node").alias("low"), F.max("node").alias("high")) \
        .where("owners > 0 and low < high").select("cell", "owners", "seekers")
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    return placed.join(busy, "cell").select(
        "node", "looks", "table", "cell",
        F.explode(F.when(F.col("looks"), F.transform(every("owners"), lambda i: F.struct(i.alias("i"), part("seekers").alias("j"))))
                  .otherwise(F.transform(every("seekers"), lambda j: F.struct(part("owners").alias("i"), j.alias("j"))))).alias("block")) \
        .select("cell", "block.i", "block.j", "looks", "table", "node")


def finds(at: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether a vector looks into the cell of another."""
    apart = ((own - other) ** 2).sum(axis=1)
    return (apart < 1) | (apart < 3) & (((at - other) ** 2).sum(axis=1) <= REACH)


def first_meetings(vectors: np.ndarray, ids: np.ndarray, x: np.ndarray, y: np.ndarray, table: np.ndarray, cosine: float) -> np.ndarray:
    """Whether x finding y in this table is the first of all ways in which the two find each other."""
    smaller, used = ids[x] < ids[y], np.unique(np.concatenate((x, y)))
    first = np.full(len(x), 2 * TABLES)
    for t in reversed(range(TABLES)):
        at, own = np.zeros((len(vectors), 8)), np.zeros((len(vectors), 8))
        at[used] = projections(vectors[used], t, cosine)
        own[used] = nearest_points(at[used])
        forth, back = finds(at[x], own[x], own[y]), finds(at[y], own[y], own[x])
        first[np.where(smaller, back, forth)] = 2 * t + 1
        first[np.where(smaller, forth, back)] = 2 * t
    return first == 2 * table + ~smaller


def smallest_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of n places the smallest place that it is linked to over any number of links."""
    smallest = np.arange(n)
    while True:
        low = np.minimum(smallest[x], smallest[y])
        after = smallest.copy()
        np.minimum.at(after, x, low)
        np.minimum.at(after, y, low)
        after = after[after]
        if np.array_equal(after, smallest):
            return smallest
        smallest = after


def _count_links(cosine: float):
    """Rows of whole blocks in, owners first; for each node with links the number counted here and one linked node out."""

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        looks, ids = rows["looks"].to_numpy(), rows["node"].to_numpy()
        table, copies = rows["table"].to_numpy(), rows["copies"].to_numpy()
        vectors = unit_vectors(rows["embedding"].combine_chunks())
        keys = np.stack([rows[c].to_numpy() for c in ("cell", "i", "j")])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        group = np.cumsum(np.bincount(starts, minlength=len(ids))) - 1
        owners = np.bincount(group, weights=~looks).astype(np.int64)
        seekers = np.flatnonzero(looks)
        ends = np.cumsum(owners[group[seekers]])
        at = 0
        while at < len(seekers):
            done = ends[at - 1] if at else 0
            upto = max(int(np.searchsorted(ends, done + PAIRS, "right")), at + 1)
            some = seekers[at:upto]
            n = owners[group[some]]
            x = np.repeat(some, n)
            y = np.repeat(starts[group[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = upto
            linked = (ids[x] != ids[y]) & (np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine)
            x, y = x[linked], y[linked]
            if not len(x):
                continue
            counted = first_meetings(vectors, ids, x, y, table[x], cosine)
            links = np.bincount(x, counted * copies[y], len(ids)) + np.bincount(y, counted * copies[x], len(ids))
            to, used = smallest_linked(len(ids), x, y), np.unique(np.concatenate((x, y)))
            yield record_batches([("a", pa.int64(), ids[used]), ("b", pa.int64(), ids[to[used]]),
                                  ("links", pa.int64(), links[used].astype(np.int64))])

    def each_length(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for some in by_length(rows.combine_chunks().to_batches()[0], rows.schema.get_field_index("embedding")):
            yield from settle(rows.take(pa.array(some)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            keys = np.stack([held[c].to_numpy() for c in ("cell", "i", "j")])
            earlier = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            if len(earlier):
                yield from each_length(held.slice(0, earlier[-1] + 1))
                held = held.slice(earlier[-1] + 1)
        if held:
            yield from each_length(held)

    return run


def near_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of at least ``cosine``.

    Returns every row's vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable over links, itself included) and
    kept (whether it is that one).  A row without an id, label or usable vector
    (null, empty, all zero, or with a null or non-finite entry) links with
    nothing, and so do vectors of different lengths.  Repeated rows count as
    vectors of their own.
    """
    if not 0.5 <= cosine < 1:
        raise ValueError("cells are laid out for a cosine from 0.5 to below 1")
    entry = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(entry, lambda v: v != 0)
              & F.forall(entry, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
                       F.xxhash64("label", "embedding").alias("k1"), F.xxhash64("embedding", "label").alias("k2"))
    nodes = materialize(rows.where("usable").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    met = meetings(materialize(cells(nodes, cosine))).join(nodes.select("node", "copies", "embedding"), "node")
    found = materialize(met.select("cell", "i", "j", "looks", "table", "node", "copies", "embedding")
                        .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "looks")
                        .mapInArrow(_count_links(cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = nodes.select("k1", "k2", "node", "copies").join(links, "node", "left").join(groups, "node", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.withColumns({c: F.when(F.col("usable"), F.col(c)) for c in ("k1", "k2")}).join(known, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
