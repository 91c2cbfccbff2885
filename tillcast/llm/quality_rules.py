"""Document quality as a sparse ensemble of rules over text statistics.

The paths of small decision trees become conjunctive rules, a lasso-penalised logistic
regression keeps the useful ones, and the kept rules are compiled into one column expression.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import log, log1p
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.storage import stored

STATISTICS = ("length", "word_length", "upper_share", "symbol_share", "digit_share", "sentence_share",
              "distinct_share", "echo_share", "line_length")

_UPPER = np.frombuffer(string.ascii_uppercase.encode(), np.uint8)
_SYMBOL = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~!", np.uint8)
_DIGIT = np.frombuffer(string.digits.encode(), np.uint8)
_SENTENCE = np.frombuffer(b".?", np.uint8)


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a text in UTF-8; shares are of its bytes or its words."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    return (log1p(len(text)), len(text) / n,
            counts[_UPPER].sum() / size, counts[_SYMBOL].sum() / size, counts[_DIGIT].sum() / size,
            counts[_SENTENCE].sum() / size, len(set(words)) / n,
            sum(map(eq, words, islice(words, 1, None))) / n, log1p(len(text) / (counts[10] + 1)))


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``stats`` of the whole text, in place of one of that name.

    A null text counts as empty.
    """
    kept = [c for c in df.columns if c != "stats"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py() or b"") for text in batch.column(text_col).cast(pa.binary())]
            values = [pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [[]] * len(STATISTICS))]
            stats = pa.StructArray.from_arrays(values, names=list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), stats],
                                             names=[*kept, "stats"])

    stats_type = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField("stats", stats_type)])
    return df.select(*kept).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """All of its conditions hold: (statistic, threshold, whether values above it are meant)."""

    conditions: tuple[tuple[str, float, bool], ...]

    def column(self) -> Column:
        return reduce(and_, (F.col("stats")[name] > at if above else F.col("stats")[name] <= at
                             for name, at, above in self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1 as an expression over ``stats``."""
        total = sum((F.when(rule.column(), F.lit(w)).otherwise(F.lit(0.0))
                     for rule, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, above: tuple = ()) -> list[tuple]:
    """Conditions that lead to every node of a fitted tree but its root."""
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, at = STATISTICS[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), (*above, (name, at, False)))
        found += _paths(node.rightChild(), (*above, (name, at, True)))
    return found


def fit_rules(texts: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 2e-3) -> RuleEnsemble:
    """Fit on columns ``text`` and ``label`` (0 or 1).

    Without rows the ensemble scores every text 0.5, and with one label only, that label.
    """
    rows = stored(with_statistics(texts).select("stats", "label").coalesce(4), "quality-sample")
    classes = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleEnsemble({0.0: -50.0, 1.0: 50.0}.get(classes[0], 0.0) if classes else 0.0, {})
    flat = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        rows.select("label", "stats.*")).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                    seed=7).fit(flat)
    rules = sorted({Rule(path) for tree in forest.trees for path in _paths(tree._call_java("rootNode"))},
                   key=lambda rule: rule.conditions)
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return RuleEnsemble(log(share / (1 - share)), {})
    marks = rows.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    marked = VectorAssembler(inputCols=marks.columns[1:], outputCol="features").transform(marks)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(marked)
    kept = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), kept)


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is of good quality; replaces a column of that name."""
    return with_statistics(docs.drop("score"), text_col) \
        .withColumn("score", model.score()).drop("stats")
