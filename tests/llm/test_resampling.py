"""Resampling against a plain sort of all scores; texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from wattline.llm import resampling

SCHEMA = "doc_id long, text string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [" ".join(pair) for pair in zip(words, words[1:])]


def brute_force(rows, target, percent, min_words):
    corpus, wanted = (Counter(crc32(f.encode()) % 10000 for _, text in some for f in features(text)[1]) for some in (rows, target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000))))
    scored = []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = math.floor(sum(gain(crc32(f.encode()) % 10000) for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[0] >= min_words), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    drawn = able[:percent * len(able) // 100]
    out = [(*r[1:], i) for i, r in enumerate(drawn, 1)]
    return out + [(*r, None) for r in ((Counter(r[1:] for r in scored) - Counter(r[:4] for r in out)).elements())]


@pytest.mark.parametrize("percent", [0, 25, 100])
@pytest.mark.parametrize("same_noise", [False, True])
def test_draws_match_a_full_sort(spark, monkeypatch, percent, same_noise):
    rng = random.Random(4)
    words = ["Apple", "été", "x1", "TREE", "Ünder", "ß", "一二", "of", "\x1f", "a_b", "KK"]
    text = lambda: rng.choice(" ,\n").join(rng.choice(words) for _ in range(rng.randrange(40)))
    rows = [(rng.randrange(-10**12, 10**12), text()) for _ in range(120)] + [(None, "word " * 30), (5, None), (6, ""), (7, "go on " * 5000)]
    rows += [(8, "again " * 25)] * 6
    target = [(i, text()[:50]) for i in range(10)] + [(99, None)]
    expected = brute_force(rows, target, percent, 5)
    if same_noise:  # all scores tie, so that the ids decide
        monkeypatch.setattr(resampling, "bucket_gains", lambda target, corpus: corpus * 0)
        monkeypatch.setattr(resampling.math, "log", lambda x: -1.0 if x < 1 else 0.0)
        expected = None
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(target, SCHEMA), percent, 5)
    got = [tuple(r) for r in found.collect()]
    if expected:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
    ranks = sorted(r[4] for r in got if r[4])
    able = sum(features(t)[0] >= 5 for _, t in rows)
    assert ranks == list(range(1, percent * able // 100 + 1))
    assert len(got) == len(rows)


def test_bisection_finds_the_smallest_number(spark):
    rows = spark.range(0, 1000, 7)
    for wanted in (1, 2, 50, 143):
        assert resampling.smallest_reaching(rows, -5, 2000, wanted, lambda i: rows.id <= i) == (wanted - 1) * 7


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one two three " * 9)], SCHEMA)
    assert resampling.resample(rows.limit(0), rows).count() == 0
    assert resampling.resample(rows, rows.limit(0), percent=100).first().rank == 1
