"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model has a vector per term; the products of two terms' vectors
weigh pairs, so that an insult next to a group's name counts for more than both on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.decontaminate import FOLD

BUCKETS = 1 << 18


#: Besides whole words, their first so many bytes are terms, as word families share a stem.
STEMS = (3, 4, 5, 6, 7, 8)


def hashed_terms(text: str | None) -> list[int]:
    """The distinct buckets of a text's words in lower case and of their stems; none for null."""
    words = set((text or "").lower().encode(errors="replace").translate(FOLD).split())
    buckets = {crc32(w) % BUCKETS for w in words}
    for size in STEMS:
        buckets.update({crc32(stem, size) % BUCKETS for stem in {w[:size] for w in words if len(w) > size}})
    return list(buckets)


@dataclass(frozen=True)
class FactorizationMachine:
    """``place`` maps a bucket to its row in ``weights`` and ``vectors``, or to -1."""

    bias: float
    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str | None) -> float:
        rows = self.place[hashed_terms(text)] if text else np.array([], np.int32)
        rows = np.sort(rows[rows >= 0])
        v = self.vectors[rows]
        total = self.bias + self.weights[rows].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _telling_buckets(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, most: int) -> np.ndarray:
    """The buckets whose presence depends most on the label, by the chi-squared statistic."""
    n, positives = len(labels), labels.sum()
    seen = np.bincount(terms, minlength=BUCKETS).astype(float)
    toxic = np.bincount(terms, weights=labels[rows], minlength=BUCKETS)
    spread = seen * (n - seen) * positives * (n - positives)
    chi = np.divide(n * (n * toxic - seen * positives) ** 2, spread, out=np.zeros(BUCKETS), where=spread > 0)
    best = np.argsort(-chi, kind="stable")[:most]
    return best[chi[best] > 10]


def fit_toxicity(texts: DataFrame, most_terms: int = 1000, rank: int = 4, epochs: int = 25,
                 penalty: float = 1e-3) -> FactorizationMachine:
    """Fit on the columns ``text`` and ``label`` of a bounded sample, which the driver holds hashed.

    Only the ``most_terms`` buckets most dependent on the label enter the model, which keeps a
    long text's many neutral words from adding up. Without rows every text scores 0.5.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [hashed_terms(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.list_(pa.int32()))],
                                             names=["label", "terms"])

    sample = texts.select("text", "label").mapInArrow(hashed, "label double, terms array<int>").toArrow()
    labels, lists = sample["label"].to_numpy(), sample["terms"].combine_chunks()
    n, positives = len(labels), float(labels.sum())
    bias = float(np.log((positives + 0.5) / (n - positives + 0.5)))
    rows = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())) if n else np.array([], int)
    terms = lists.flatten().to_numpy() if n else np.array([], int)
    chosen = _telling_buckets(rows, terms, labels, most_terms) if n else np.array([], int)
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    present = np.zeros((n, len(chosen)), np.uint8)
    inside = place[terms] >= 0 if n else []
    present[rows[inside], place[terms[inside]]] = 1

    random = np.random.default_rng(11)
    params = [np.array([bias]), np.zeros(len(chosen)), random.normal(0, 0.02, (len(chosen), rank))]
    mean, spread = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(epochs if len(chosen) else 0):
        for part in np.array_split(random.permutation(n), max(1, n // 512)):
            x, y = present[part].astype(float), labels[part]
            sums = x @ params[2]
            total = params[0] + x @ params[1] + 0.5 * ((sums ** 2).sum(axis=1) - (x @ params[2] ** 2).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - y) / len(part)
            slopes = [np.array([error.sum()]), x.T @ error + penalty * params[1],
                      x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * params[2] + penalty * params[2]]
            step += 1
            for p, g, m, s in zip(params, slopes, mean, spread, strict=True):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(float(params[0][0]), place, params[1], params[2])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic; it replaces a column of that name."""
    kept = [c for c in docs.columns if c not in ("score", "_text")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("score", T.DoubleType())])
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(score, schema)
