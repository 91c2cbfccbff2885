"""Groups spelling variants: links each word to the far more frequent word it is one error from.

Two words one error apart share either their first or their last half. Each word is dealt to
blocks by both halves, and a block's words are indexed and searched together (see ``fm_index``).
Blocks hold a bounded number of characters, also where very many words share one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.fm_index import FmIndex, one_error
from tillcast.llm.storage import stored

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n`` of all runs of Latin letters in ``text``, with A-Z in lower case.

    Words of less than ``shortest`` characters or ``fewest`` occurrences are left out. A null text
    has no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("run"))
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")) \
        .where(F.col("n") >= fewest)


def _dealt(words: DataFrame, block_words: int) -> DataFrame:
    """Rows ``half, part, key, exact, asks, listed``: each word with the halves it can be found by.

    ``key`` is the word, or the word reversed where its last half must match. A word asks under its
    own length, and is listed for words of its length and of one character less. Where more than
    ``block_words`` words share a half, the list is dealt to several parts and each part is asked.
    """
    size = F.length("word")
    ways = [F.struct(key.alias("key"), F.lit(tail).alias("tail"), (size - less).alias("asking"),
                     ((size - less + tail) / 2).cast("int").alias("exact"), F.lit(not less).alias("asks"))
            for tail, key in enumerate([F.col("word"), F.reverse("word")]) for less in (0, 1)]
    rows = words.select("n", F.explode(F.array(*ways)).alias("way")).select("n", "way.*").where("asking > 0") \
        .withColumn("half", F.xxhash64("tail", "asking", F.expr("substring(key, 1, exact)")))
    crowded = rows.groupBy("half").agg(F.count("*").alias("rows")).where(F.col("rows") > block_words) \
        .select("half", F.ceil(F.col("rows") / block_words).cast("int").alias("parts"))
    home = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).cast("int")
    return rows.join(crowded, "half", "left").withColumn("home", home) \
        .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
                                      .otherwise(F.array("home")))) \
        .select("half", "part", "key", "n", "tail", "exact", "asks", (F.col("part") == F.col("home")).alias("listed"))


def _search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among the rows of one partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    column = lambda name: rows[name].to_numpy()
    group = np.unique(np.stack([column("half"), column("part")]), axis=1, return_inverse=True)[1].ravel()
    listed, asks = np.flatnonzero(column("listed")), np.flatnonzero(column("asks"))
    if not len(listed):
        return
    keys = rows["key"].combine_chunks().dictionary_encode()
    number = keys.indices.to_numpy()
    words = keys.dictionary.to_pylist()
    query, word = one_error(FmIndex(words), [words[i] for i in number[asks]], column("exact")[asks])
    query = asks[query]

    # A word counts only where it is listed under the half that was asked for.
    places = group[listed] * len(words) + number[listed]
    by_place = np.argsort(places)
    wanted = group[query] * len(words) + word
    at = np.searchsorted(places, wanted, sorter=by_place).clip(max=len(places) - 1)
    match = listed[by_place[at]]
    same = places[by_place[at]] == wanted
    left, right = rows.take(query[same]), rows.take(match[same])
    yield from pa.table({"key": left["key"], "n": left["n"], "tail": left["tail"], "near": right["key"],
                         "near_n": right["n"]}).to_batches()


def near_words(words: DataFrame, block_words: int = 50_000) -> DataFrame:
    """All ordered pairs of ``words`` (``word, n``, distinct) that are one error apart.

    One error is one character inserted, deleted or replaced. Returns ``word, n, near, near_n``.
    """
    rows, letters = words.agg(F.count("*"), F.sum(F.length("word"))).first()
    blocks = 1 + 4 * max(rows // block_words, (letters or 0) // (10 * block_words))
    dealt = _dealt(words, block_words).repartition(blocks, "half", "part")
    found = dealt.mapInArrow(_search_block, "key string, n long, tail int, near string, near_n long")
    turned = lambda name: F.when(F.col("tail") == 1, F.reverse(name)).otherwise(F.col(name))
    pairs = found.select(turned("key").alias("word"), "n", turned("near").alias("near"), "near_n", "tail")
    first_half = lambda name: F.expr(f"substring({name}, 1, length(word) div 2)")
    once = pairs.where((F.col("tail") == 0) | (first_half("word") != first_half("near")))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    return once.select(F.explode(F.when(F.length("word") < F.length("near"), F.array(there, back))
                                 .otherwise(F.array(there))).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, ratio: int = 10, block_words: int = 50_000) -> DataFrame:
    """The standard form of every word: its most frequent near word, if ``ratio`` times as frequent.

    ``words`` has one row per ``word`` with its count ``n``; null words are left out, and so are
    other columns. Returns ``word, form, root, n, n_near, form_n``: ``root`` is the last of the
    forms that follow from one another, or the word itself. Ties go to the first word in
    code-point order. An empty table gives an empty result.
    """
    words = stored(words.where("word is not null and word <> ''").select("word", F.col("n").cast("long")), "words")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    formed = near_words(words, block_words).union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    follows = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(formed.select("word", "n", "n_near", F.when(follows, F.col("best.near")).alias("form"),
                                  F.when(follows, -F.col("best.less")).alias("form_n")), "forms")

    # Counts grow by the ratio with every step, which bounds the length of a chain of forms.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = formed.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 1), ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
