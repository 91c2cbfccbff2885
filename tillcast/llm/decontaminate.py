"""Finds and removes benchmark passages in training texts.

Every run of ``window`` consecutive benchmark words goes into a hash set that is broadcast to
the tasks; each text's word windows are looked up in it and hits are compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.storage import stored

# A-Z become a-z; every other ASCII character that is no digit or small letter separates words.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
             for b in range(256))
WORD = re.compile(rb"[^ ]+")

ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class WindowIndex:
    """The hash set: word windows of the benchmark, by length, with the items they stand in."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1)
                            for w in text.translate(FOLD).split()], dtype=np.int64)
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                owners = self.windows.setdefault(size, {}).setdefault(ids[i:i + size].tobytes(), set())
                if item is not None:
                    owners.add(item)
        self.factors = np.random.default_rng(0).integers(1, 2 ** 62, window) * 2 + 1
        self.hashes = {size: np.unique(self._hash(
            np.frombuffer(b"".join(found), dtype=np.int64), np.arange(len(found)) * size, size))
            for size, found in self.windows.items()}

    def _hash(self, ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        return sum((ids[starts + j] * self.factors[j] for j in range(size)), np.zeros(len(starts), np.int64))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every benchmark window that occurs in ``words``."""
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, found in self.windows.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:len(unknown) - size]) \
                if size <= len(ids) else np.array([], np.int64)
            if len(starts):
                hashes, known = self._hash(ids, starts, size), self.hashes[size]
                at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
                for i in starts[known[at] == hashes]:
                    if (owners := found.get(ids[i:i + size].tobytes())) is not None:
                        yield int(i), size, owners


def _runs(mask: np.ndarray) -> list[list[int]]:
    """Maximal runs of true values as [first, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return edges.reshape(-1, 2).tolist()


def _scan(index, text_col: str, keep: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            earlier = zip(*(batch.column(c).to_pylist() for c in ("runs", "spans", "items")), strict=True)
            for text, (runs, spans, items) in zip(batch.column(text_col).cast(pa.binary()), earlier, strict=True):
                raw = (text.as_py() or b"").translate(FOLD)
                words = raw.split()
                hits = list(index.value.find(words))
                if hits:
                    mask = np.zeros(len(words), dtype=bool)
                    for first, end in runs:
                        mask[first:end] = True
                    for first, size, _ in hits:
                        mask[first:first + size] = True
                    runs = _runs(mask)
                    at = [m.span() for m in WORD.finditer(raw)]
                    # Code points before a byte: all bytes but those that continue a character.
                    points = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
                    spans = [[int(points[at[a][0]]), int(points[at[b - 1][1]])] for a, b in runs]
                    items = sorted(set(items).union(*(owners for *_, owners in hits)))
                rows.append((len(words), runs, spans, items))
            added = [pa.array(list(c), f.type) for c, f in zip(
                zip(*rows) if rows else ([],) * 4, ARROW, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *added],
                                             names=[*keep, *(f.name for f in ARROW)])

    return scan


ARROW = [pa.field("n_words", pa.int64()), pa.field("runs", pa.list_(pa.list_(pa.int32()))),
         pa.field("spans", pa.list_(pa.list_(pa.int32()))), pa.field("items", pa.list_(pa.string()))]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", window: int = 13,
                       block_bytes: int = 32 << 20) -> DataFrame:
    """Add where each text repeats ``window`` consecutive words of a benchmark item.

    Words are runs of letters and digits, ASCII letters in lower case. An item of fewer words
    is looked for as a whole; an item without words never occurs. Added columns: ``n_words``;
    ``n_hit``, the words inside any occurrence; ``items``, the sorted ids that occur;
    ``spans``, the [start, end) code points of the repeated runs. They replace input columns of
    these names. A null or empty text has no words and no hits; a benchmark row without an id
    marks words but is not named. Repeated rows are judged each on their own.

    The hash set is built from at most ``block_bytes`` of benchmark text at a time. A larger
    benchmark is dealt into blocks that scan the texts one after the other.
    """
    spark = docs.sparkSession
    names = [f.name for f in ADDED] + ["n_hit"]
    kept = [c for c in docs.columns if c not in names]
    questions = benchmark.select(F.col(item_col).cast("string").alias("item"),
                                 F.col("text").cast("binary").alias("text")).where("text is not null")
    size = questions.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = docs.select(*kept, *(F.array().cast(f.dataType).alias(f.name) for f in ADDED.fields[1:]))
    schema = T.StructType([docs.schema[c] for c in kept] + ADDED.fields)
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(
            WindowIndex([(r["item"], bytes(r["text"])) for r in part.collect()], window))
        if block:
            found = stored(found, "contamination")
        found = found.mapInArrow(_scan(index, text_col, kept), schema)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return found.withColumn("n_hit", n_hit).drop("runs")


def is_contaminated(least_share: int = 20) -> Column:
    """True where at least one in ``least_share`` words is repeated from the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, unchanged; null and empty texts stay."""
    found = find_contamination(docs, benchmark, **options)
    return found.where(~is_contaminated()).select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with the repeated runs of words cut out of their texts."""
    found = find_contamination(docs, benchmark, text_col=text_col, **options)
    start = F.lit(0)
    pieces = F.aggregate(
        "spans", F.struct(start.alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(x[1].alias("at"), F.concat(
            s["out"], F.substring(F.col(text_col), s["at"] + 1, x[0] - s["at"])).alias("out")),
        lambda s: F.concat(s["out"], F.substring(F.col(text_col), s["at"] + 1, F.length(text_col))))
    return found.withColumn(text_col, F.when(F.size("spans") > 0, pieces).otherwise(F.col(text_col))) \
        .select(*docs.columns)
