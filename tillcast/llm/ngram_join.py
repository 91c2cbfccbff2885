"""Links texts whose sets of word n-grams have a high Jaccard similarity.

Two similar sets share n-grams among their rarest. Each document lists a prefix of its n-grams in
order of rarity. If the prefix is k longer than the shortest one that shows any similar set, then
similar sets share at least k of it, so documents that expect many or costly candidates list more
n-grams and ask for more shared ones before sets are compared.

Large groups of near copies are not compared pair by pair: the documents that list an n-gram are
compared with the most central of them, its hub, and only pairs that this leaves in different
components, and that can still be similar, are compared further. No link that would join two
components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.storage import stored

COUNTERS = 1 << 20      # counts of n-grams by hash, for their order by rarity
CHUNK = 1 << 14
MOST_BITS = 28          # a broadcast bitmap has at most 2 to this power bits, 32 MiB
SLICE = 500             # texts handled at a time
BITMAP = 8 * 4096       # bits in one bitmap of Spark's aggregate


def ngram_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-grams of ``width`` words.

    Words are parted by ASCII white space, A-Z count as a-z. Fewer words form one n-gram, and a
    null text or one without words none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.array([], np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(width, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _measured(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's ``size`` and ``print``; per task the n-gram counters in ``chunk``s."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, prints = [], []
            for text in batch.column("text"):
                found = ngram_set(text.as_py(), width)
                np.add.at(counts, found % np.uint64(COUNTERS), 1)
                sizes.append(len(found))
                prints.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=["id", "size", "print", "chunk", "counts"])
        n = COUNTERS // CHUNK
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
             pa.array(range(n), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(n, CHUNK)])],
            names=["id", "size", "print", "chunk", "counts"])

    return docs.mapInArrow(measure, "id long, size long, print binary, chunk int, counts binary")


def _summed_counters(measured: DataFrame) -> np.ndarray:
    """The counters of all tasks; each chunk is summed as it streams through one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*batch.columns, strict=True):
                mine = sums.setdefault(chunk.as_py(), np.zeros(CHUNK, np.int64))
                mine += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [s.tobytes() for s in sums.values()], pa.binary())], names=["chunk", "counts"])

    chunks = measured.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    total = np.zeros(COUNTERS, np.int64)
    for row in chunks.mapInArrow(add, "chunk int, counts binary").collect():
        total[row["chunk"] * CHUNK:(row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], np.int64)
    return total


def least_asked(size: int) -> int:
    """Every document of ``size`` n-grams asks candidates for at least so many shared ones.

    A tenth keeps documents apart that share less than about two fifths of their text.
    """
    return max(isqrt(size - 1) + 1, -(-size // 10))


def choose_asked(partners: np.ndarray, least: int, most: int) -> int:
    """How many shared n-grams to ask of candidates, at most ``most``, for the least total cost.

    ``partners`` are the expected documents with each n-gram, rarest first. Asking for k lists
    ``least`` + k n-grams. Of the documents found there, and of one more that the estimates miss,
    at most a k-th share k n-grams, and comparing one costs as much as the set is large.
    """
    size, first = len(partners), min(most, least_asked(len(partners)))
    k = np.arange(first, min(most, 2 * first) + 1)
    found = np.cumsum(partners)[least + k - 1]
    return int(k[np.argmin(least + k + found + size * (1 + found) / k)])


def _slot(hashed: Column, bits: int) -> Column:
    """The place of a 64-bit hash in a bitmap of 2 ** bits: its first bits."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def _bitmap(hashes: DataFrame, rows: int) -> tuple[np.ndarray, int]:
    """A bitmap that marks the column ``hash`` of about ``rows`` rows, and the power of its size.

    It tells which rows need not be looked at, up to its greatest size with few mistakes; beyond it
    passes more rows, never fewer.
    """
    bits = min(max((32 * rows).bit_length(), 20), MOST_BITS)
    slot = _slot(F.col("hash"), bits)
    parts = hashes.groupBy(F.floor(slot / BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(slot % BITMAP).alias("bits")).collect()
    marked = np.zeros((2 ** bits // BITMAP, BITMAP // 8), np.uint8)
    for row in parts:
        marked[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marked.ravel(), bits


def _is_marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _map_marked(docs: DataFrame, ids: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function`` over the batches of ``docs`` (``id, text``) without most of those not in ``ids``.

    Nothing is shuffled for that.
    """
    bitmap, bits = _bitmap(ids.select(F.xxhash64("id").alias("hash")), ids.count())
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # in slices, so that neither copies of texts nor their n-grams take much memory
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                yield part.filter(pa.array(_is_marked(shared.value, part.column("slot").to_numpy())))

    return docs.select("id", "text", _slot(F.xxhash64("id"), bits).alias("slot")) \
        .mapInArrow(lambda batches: function(wanted(batches)), schema)


def _prefixes(docs: DataFrame, firsts: DataFrame, counters: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document of at least ``firsts`` its rarest n-grams ``grams``, the number ``asked`` of candidates and how
    ``central`` it is: the mean number of documents that share its n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(counters)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        noise = counts.mean() + 3 * np.sqrt(counts.mean())
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id"), batch.column("text"), strict=True):
                found = ngram_set(text.as_py(), width)
                if not len(found):
                    continue
                seen = counts[found % np.uint64(COUNTERS)]
                order = np.lexsort((found, seen))
                partners = np.maximum(seen[order] - noise, 0)
                overlap = -(-percent * len(found) // 100)
                least = len(found) - overlap
                asked = choose_asked(partners, least, overlap)
                rows.append((doc.as_py(), len(found), asked, float(partners.mean()),
                             found[order[:least + asked]].view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.float64(),
                                                          pa.list_(pa.int64())), strict=True)],
                names=["id", "size", "asked", "central", "grams"])

    return _map_marked(docs, firsts, choose, "id long, size long, asked int, central double, grams array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of at least the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_set(t.as_py(), width).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(grams, pa.list_(pa.int64()))],
                                             names=["id", "grams"])

    return _map_marked(docs, ids.distinct(), sets, "id long, grams array<long>")


def _in_common(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` without most of the n-grams that no other document lists.

    These are nearly all, and a bitmap of the others finds them without another shuffle.
    """
    each = prefixes.select(F.explode("grams").alias("hash"))
    common = stored(each.groupBy("hash").count().where("count > 1").select("hash"), "common")
    bitmap, bits = _bitmap(common, common.count())
    shared = prefixes.sparkSession.sparkContext.broadcast(bitmap)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("grams")
            values = grams.flatten()
            marked = _is_marked(shared.value, (values.to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(marked)])[grams.offsets.to_numpy() - grams.offsets[0].as_py()]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.filter(pa.array(marked)))
            yield batch.set_column(batch.schema.get_field_index("grams"), "grams", kept)

    return prefixes.mapInArrow(choose, prefixes.schema)


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with this overlap reach the Jaccard similarity."""
    return overlap * (100 + percent) >= (a + b) * percent


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``set_a`` and ``set_b``, the n-gram sets of documents ``a`` and ``b``."""
    left, right = (sets.select(F.col("id").alias(c), F.col("grams").alias(f"set_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b")


def _members(prefixes: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Which documents list an n-gram together: ``hub, id, size, asked`` and the ``grams`` of that hub.

    Documents with too few listed n-grams in common with any others are left out first.
    """
    # A similar set has at least this size, and the pair asks for the lesser number of the two.
    other = F.ceil(F.col("size") * percent / 100)
    least = F.least(F.greatest(F.ceil(F.sqrt(other)), F.ceil(other / 10)), F.ceil(other * percent / 100))
    live = stored(_in_common(prefixes).where(F.size("grams") >= least).join(firsts.select("id"), "id", "left_semi"), "live")
    each = live.select("id", "size", "asked", "central", F.explode("grams").alias("gram"))
    hubs = stored(each.groupBy("gram").agg(F.count("*").alias("n"), F.max(F.struct("central", "id")).alias("hub"))
                  .where("n > 1").select("gram", F.col("hub.id").alias("hub")), "hubs")
    return each.join(hubs, "gram").groupBy("hub", "id").agg(
        F.first("size").alias("size"), F.first("asked").alias("asked"), F.collect_list("gram").alias("grams"))


def _links(docs: DataFrame, firsts: DataFrame, counters: np.ndarray, width: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect exactly the documents of ``firsts`` which chains of links connect."""
    prefixes = stored(_prefixes(docs, firsts, counters, width, percent), "prefixes")
    members = stored(_members(prefixes, firsts, percent), "members")
    sets = stored(_sets_of(docs, members.select("id"), width), "sets")

    # Every member against its hub: what they share, and what else the member has.
    to_hub = stored(_with_sets(members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")), sets)
                    .select("a", "b", F.size("set_a").alias("size"), F.size("set_b").alias("hub_size"),
                            F.array_except("set_a", "set_b").alias("rest"))
                    .withColumn("overlap", F.col("size") - F.size("rest")), "to-hub")
    edges = to_hub.where(_similar(F.col("overlap"), F.col("size"), F.col("hub_size"), percent)).select("a", "b")
    found = stored(connected_components(edges), "components")

    # Outside the hub's set, two members share at most n-grams that occur in several members. These
    # are counted among members that lie at least half inside it. With p as the similarity, all sets
    # similar to a member are among them if its rest is at most p * (p - 1/2) of it; the count then
    # bounds what it shares. For other members all of the rest may be shared.
    inside = F.size("rest") * 2 <= F.col("size")
    bounded = F.size("rest") <= F.col("size") * (percent * (percent - 50) / 10_000)
    rest = to_hub.where(inside).select("a", "b", F.explode("rest").alias("gram"))
    several = stored(rest.groupBy("b", "gram").count().where("count > 1").select("b", "gram"), "several")
    extra = rest.join(several, ["b", "gram"]).groupBy("a", "b").agg(F.count("*").alias("extra"))
    placed = to_hub.select("a", "b", "overlap", bounded.alias("bounded"), F.size("rest").alias("all")) \
        .join(extra, ["a", "b"], "left").select(
        F.col("a").alias("id"), F.col("b").alias("hub"), "overlap",
        F.when(F.col("bounded"), F.coalesce("extra", F.lit(0))).otherwise(F.col("all")).alias("extra"))
    for name in ("id", "hub"):
        placed = placed.join(found.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}")),
                             name, "left").withColumn(f"of_{name}", F.coalesce(f"of_{name}", name))
    # Only members whose share with the hub and the rest leaves room for a similar set count.
    placed = stored(placed.join(members, ["id", "hub"]).where(
        (F.col("overlap") + F.col("extra")) * 100 >= F.col("size") * percent).select(
        "hub", "id", "grams", "size", "asked", "overlap", "extra", F.col("of_id").alias("of"),
        (F.col("of_id") != F.col("of_hub")).alias("outside")), "placed")

    # Pairs of members in different components, at least one of them outside the hub's.
    u, v = placed.where("outside").alias("u"), placed.alias("v")
    most = F.least("u.overlap", "v.overlap") + F.least("u.extra", "v.extra")
    near = (F.col("u.hub") == F.col("v.hub")) & (F.col("u.of") != F.col("v.of")) \
        & (~F.col("v.outside") | (F.col("u.id") < F.col("v.id"))) \
        & _similar(F.least(most, F.col("u.size"), F.col("v.size")), F.col("u.size"), F.col("v.size"), percent) \
        & F.arrays_overlap("u.grams", "v.grams")
    pairs = u.join(v, near).select(
        F.least("u.id", "v.id").alias("a"), F.greatest("u.id", "v.id").alias("b"),
        F.size(F.array_intersect("u.grams", "v.grams")).alias("shared"), F.least("u.asked", "v.asked").alias("asked")) \
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.first("asked").alias("asked")).where("shared >= asked")
    more = _with_sets(stored(pairs.select("a", "b"), "pairs"), sets).where(_similar(
        F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), percent)).select("a", "b")
    return found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents by links between those with a Jaccard similarity of ``percent`` or more.

    Returns for each row ``id_col``, ``n_shingles`` (its set's size) and ``component_id``, the
    smallest id that chains of links reach, its own included. Sets are compared by 64-bit hashes.
    Null, empty and blank texts have no n-grams and are linked with nothing. Rows with the same id
    count as one document. A row without an id is in the group of equal texts, if there are any.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    measured = stored(_measured(docs, width), "measured")
    counters = _summed_counters(measured)
    rows = measured.where("chunk is null").select("id", "size", "print")
    # Documents with equal sets are linked, so the first of them stands for all.
    firsts = stored(rows.where("print is not null and id is not null").groupBy("print").agg(F.min("id").alias("id")),
                    "firsts")
    groups = connected_components(_links(docs.where("id is not null"), firsts, counters, width, percent))
    placed = stored(firsts.join(groups, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id")), "placed")
    return rows.join(placed, "print", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the smallest id of each group of ``similar_groups``; rows stay unchanged.

    Documents without words, and rows without an id, all stay.
    """
    groups = similar_groups(docs, id_col=id_col, **options)
    later = stored(groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct(), "later-copies")
    return docs.join(later, id_col, "left_anti").select(*docs.columns)
