"""Quality classifier with hierarchical empirical Bayes.

Two linear models, one for junk and one for toxic text, give every document its
own evidence.  Grouped sums of that evidence give each host, and each path below
it, a posterior rate of bad documents: a path shrinks toward its host and a host
toward the corpus, the more so the fewer documents it has.  A document's final
probability joins its own evidence with the rate of the place it comes from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.common import with_small
from wattline.session import materialize

#: Bound of the labelled sample that the two models are fitted on.
SAMPLE = 6_000
WORD = re.compile(rb"[a-z\x80-\xff]+")
#: Byte classes whose shares describe the shape of a text.
SHAPES = {"upper": range(65, 91), "digit": range(48, 58), "space": (9, 10, 13, 32), "stop": b".,;:!?",
          "symbol": [x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in ".,;:!?|'\"-()"],
          "loud": b"!", "bar": b"|"}


@dataclass
class LinearModel:
    """A logistic model over marker words and the shape of a text."""

    words: dict[bytes, int]
    weights: np.ndarray
    bias: float


def shape(data: bytes, words: set[bytes]) -> np.ndarray:
    """Shares of the byte classes and of distinct words, the mean word length and the log size."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(len(data), 1)
    shares = [min(10 * counts[list(members)].sum() / n, 3) for members in SHAPES.values()]
    gaps = 1 + counts[32] + counts[10]
    fresh = min(len(words) / gaps, 1)
    return np.array([*shares, fresh, fresh * np.log1p(gaps) / 5, min(n / gaps / 10, 3), np.log1p(len(data)) / 10])


def words_of(data: bytes) -> set[bytes]:
    """The distinct words of a text in lower case."""
    return set(WORD.findall(data.lower()))


def _features(texts: list[bytes], words: dict[bytes, int]) -> np.ndarray:
    out = np.zeros((len(texts), len(words) + len(SHAPES) + 4))
    for row, data in zip(out, texts, strict=True):
        own = words_of(data)
        row[[words[w] for w in own & words.keys()]] = 1
        row[len(words):] = shape(data, own)
    return out


def fit(texts: list[bytes], bad: np.ndarray, most_words: int = 300) -> LinearModel:
    """Pick the words that tell bad texts from good ones, then fit a ridge-penalised logistic model."""
    bad = bad.astype(bool)
    if not bad.any():  # without an example no text can be told to be bad
        return LinearModel({}, np.zeros(len(shape(b"", set()))), -30.0)
    seen, seen_bad = Counter(), Counter()
    for data, is_bad in zip(texts, bad, strict=True):
        found = words_of(data)
        seen.update(found)
        if is_bad:
            seen_bad.update(found)
    rate = (bad.sum() + 0.5) / (len(bad) + 1)
    score = {w: (k - n * rate) / np.sqrt(n * rate * (1 - rate)) for w, k in seen_bad.items() if (n := seen[w]) >= 3}
    chosen = sorted((w for w, z in score.items() if z > 4), key=lambda w: (-score[w], w))[:most_words]
    words = {w: i for i, w in enumerate(chosen)}
    x = np.hstack([_features(texts, words), np.ones((len(texts), 1))])
    penalty = np.full(x.shape[1], 0.05)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - bad) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return LinearModel(words, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, LinearModel]:
    """Fit both models on at most ``sample`` labelled documents, drawn by a hash of their ids."""
    drawn = (labels.where("quality is not null and toxic is not null")
             .select(F.col("doc_id").alias("__id"), "quality", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("__id")) \
        .select("text", "quality", "toxic").collect()  # at most ``sample`` rows
    texts = [(r.text or "").encode() for r in rows]
    targets = {"junk": np.array([r.quality == 0 for r in rows], bool), "toxic": np.array([r.toxic == 1 for r in rows], bool)}
    return {name: fit(texts, bad) for name, bad in targets.items()}


def score(docs: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """doc_id, host, path, and a log-odds column for each model, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = {name: np.empty(len(batch)) for name in models}
            for i, text in enumerate(batch.column(3)):
                data = (text.as_py() or "").encode()
                words = words_of(data)
                form = shape(data, words)
                for name, m in models.items():
                    found = [m.words[w] for w in words & m.words.keys()]
                    odds[name][i] = m.weights[found].sum() + form @ m.weights[len(m.words):] + m.bias
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, odds.values())],
                                             ["doc_id", "host", "path", *odds])

    rows = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return rows.mapInArrow(run, rows.drop("text").schema.simpleString()[7:-1].replace(":", " ")
                           + "".join(f", {name} double" for name in models))


def logistic(odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))


def log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def site_priors(scored: DataFrame, evidence: str, strength: float = 50.0) -> DataFrame:
    """For each host and path, how far its posterior log-odds of bad documents lie above the corpus.

    Posterior means of Beta distributions: a host's prior is the corpus rate and
    a path's prior is its host's posterior, each worth ``strength`` documents.
    """
    paths = scored.groupBy("host", "path").agg(F.sum(logistic(F.col(evidence))).alias("bad"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    corpus = hosts.agg((F.sum("host_bad") + 0.5).alias("all_bad"), (F.sum("host_n") + 1).alias("all_n"))
    rate = F.col("all_bad") / F.col("all_n")
    host_rate = (F.col("host_bad") + strength * rate) / (F.col("host_n") + strength)
    path_rate = (F.col("bad") + strength * host_rate) / (F.col("n") + strength)
    right = hosts.withColumnRenamed("host", "__host")
    return (paths.join(right, F.col("host").eqNullSafe(F.col("__host")))
            .crossJoin(F.broadcast(corpus))  # one row
            .select("host", "path", (log_odds(path_rate) - log_odds(rate)).alias(f"{evidence}_prior")))


def classify(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, strength: float = 50.0) -> DataFrame:
    """doc_id, host, path, junk and toxic probabilities, and whether the document is kept.

    The host is ``source`` and the path below it ``lang``; nulls are groups of
    their own.  A null text counts as empty.  A document is rejected when either
    probability reaches one half.  Repeated rows are scored alike.  Without labels
    of bad documents all are kept.
    """
    scored = materialize(score(docs, train(docs, labels, sample)))
    for evidence in ("junk", "toxic"):
        scored = with_small(scored, site_priors(scored, evidence, strength), ["host", "path"])
    junk, toxic = (logistic(F.col(e) + F.col(f"{e}_prior")) for e in ("junk", "toxic"))
    return scored.select("doc_id", "host", "path", junk.alias("junk"), toxic.alias("toxic"),
                         ((junk < 0.5) & (toxic < 0.5)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that the classifier doesn't reject, with their own columns.

    Rows without an id are kept.
    """
    gone = classify(docs, labels, sample).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
