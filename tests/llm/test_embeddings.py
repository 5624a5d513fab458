"""Near-duplicate embeddings against all pairs; vectors are made up for the tests."""

import numpy as np
import pytest

from wattline.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, i int"


def brute_force(rows, cosine):
    vectors = []
    for _, v, label, *_ in rows:
        usable = v and label is not None and None not in v and np.isfinite(v).all() and any(v)
        vectors.append(np.asarray(v, np.float32).astype(float) if usable else None)
    near = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b):
                near[i, j] = near[j, i] = a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine
    ids = np.array([-1 if r[0] is None else r[0] for r in rows])
    near[ids < 0] = near[:, ids < 0] = False
    group = ids.copy()
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 1 << 60).min(axis=1))
    return sorted((r[0], int(n), None if r[0] is None else int(g), r[0] is None or r[0] == g)
                  for r, n, g in zip(rows, near.sum(axis=1), group, strict=True) if r[0] is not None)


@pytest.mark.parametrize("size,block", [(64, 1000), (64, 7), (12, 1000), (3, 1000), (300, 1000)])
def test_links_match_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "PAIRS", 500)
    rng = np.random.default_rng(size)
    base, rows = rng.normal(size=(12, size)), []
    for i in range(300):
        v = base[rng.integers(12) * rng.integers(2)] + rng.normal(size=size) * rng.choice([0, 0.05, 0.12, 0.2])
        rows.append((1000 - i, (v * rng.choice([1e-20, 1, 1e15])).astype(np.float32).tolist(), int(rng.integers(2)), "x", i))
    usual = rows[0][1]
    rows += [(2000 + i, usual, 1, "x", i) for i in range(30)]
    odd = [None, [], [0.0] * size, [None] + usual[1:], [float("nan")] + usual[1:], [float("inf")] + usual[1:], usual + [1.0]]
    rows += [(3000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(3100, usual, None, "x", 1), (None, usual, 1, "x", 1)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.98).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, (r for r in found if r.vec_id is not None))) == brute_force(rows, 0.98)
    assert [tuple(r) for r in found if r.vec_id is None] == [(None, 0, None, True)]


def test_empty_table(spark):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_points_are_lattice_points_within_reach():
    at = np.random.default_rng(1).normal(size=(5000, 8)) * 3
    points = embedding_dedup.nearest_points(at)
    assert (points.sum(axis=1) % 2 == 0).all() and (2 * points == np.rint(2 * points)).all()
    assert len(np.unique((2 * points % 2).sum(axis=1))) == 2
    apart = ((at - points) ** 2).sum(axis=1)
    assert apart.max() <= 1  # no point of space is farther from the lattice
    assert (((at - points)[:, None] - embedding_dedup.neighbours()) ** 2).sum(axis=2).min() >= apart.min()
