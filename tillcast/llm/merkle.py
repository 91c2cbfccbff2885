"""Merkle manifest of a dataset: a digest per row, per part and for the whole.

Rows are the leaves. Within a part (such as a source) they are ordered by key, and every 16
consecutive nodes become one node of the next level until one is left, the part's root. The
parts' roots form the same kind of tree. A row's proof lists its siblings on the way up, so one
row can be checked against the root without reading any other.

Levels are built with windows over blocks of 256 rows: ``lag`` and ``lead`` at fixed offsets
fetch the siblings, and the first row of each run hashes the run. A part of any size is thus
spread over many tasks, and each pass leaves one row of 256.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

RUN = 16
BLOCK = RUN ** 2
PROOF = "array<struct<left:string,right:string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the node's place in its group, without bringing a group into one task.

    Nodes are sorted into ranges. A group's place in a range follows from the rows that earlier
    ranges hold of it, which is a small table: a row per group and one more per range.
    """
    ranged = stored(nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                    .withColumn("row", F.monotonically_increasing_id()), "ranges") \
        .withColumn("range", F.shiftright("row", 33))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spans = ranged.groupBy("group", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows")) \
        .select("group", "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(spans, ["group", "range"]) \
        .withColumn("at", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """Two levels of every block: ``steps`` of each node, and ``top`` on the block's first row."""
    rows = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("node", F.col("digest"))
    block = Window.partitionBy("group", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("in_block", F.count("*").over(
        block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    for stride in (1, RUN):
        slot = F.floor(F.col("at") / stride) % RUN
        left = [F.when(slot >= i, F.lag("node", i * stride).over(block)) for i in range(RUN - 1, 0, -1)]
        right = [F.when(slot < RUN - i, F.lead("node", i * stride).over(block)) for i in range(1, RUN)]
        is_node = F.col("at") % stride == 0
        alone = (F.col("block") == 0) & (F.col("in_block") <= stride)
        rows = rows.withColumn("left", F.concat_ws("", *left)).withColumn("right", F.concat_ws("", *right)) \
            .withColumn(f"step{stride}", F.when(is_node & ~alone, F.struct("left", "right"))) \
            .withColumn("node", F.when(alone, F.col("node")).when(
                is_node & (slot == 0), F.sha2(F.concat("node", "right"), 256)))
    return rows.withColumn(f"step{RUN}", F.last(f"step{RUN}", ignorenulls=True).over(so_far)).select(
        *nodes.columns, "block", F.col("node").alias("top"),
        F.array_compact(F.array("step1", f"step{RUN}")).alias("steps"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add ``steps``, the siblings of each node and its ancestors, and ``top``, its group's root."""
    rows = _within_blocks(nodes)
    tops = stored(rows.where(F.col("at") % BLOCK == 0).select(
        "group", F.col("block").alias("at"), F.col("top").alias("digest")), "level")
    if tops.where("at > 0").isEmpty():
        above = tops.select("group", F.col("at").alias("block"), F.array().cast(PROOF).alias("more"), F.col("digest").alias("top"))
    else:
        above = _climbed(tops).select("group", F.col("at").alias("block"), F.col("steps").alias("more"), "top")
    return rows.drop("top").join(above, ["group", "block"]) \
        .select(*nodes.columns, F.concat("steps", "more").alias("steps"), "top")


def build_manifest(docs: DataFrame, key: str, part: str, fields: Sequence[str],
                   carried: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its key, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``proof`` is an array of (left, right): the digests of the siblings before and after the
    node on the path, from the leaf up through the part's root to the root. ``carried`` adds
    columns computed from ``docs``; its other columns are left out, whatever their names.

    A null part is a part of its own, ordered before all others; null keys come first. Rows with
    equal keys are ordered by digest, so the roots do not depend on the order of the rows.
    An empty table gives an empty manifest.
    """
    extra = {f"carried_{name}": column for name, column in (carried or {}).items()}
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("group"),
        F.col(key).alias("key"), row_digest([F.col(f) for f in fields]).alias("digest"),
        *[column.alias(name) for name, column in extra.items()]), "leaves")
    rows = _climbed(_numbered(leaves, "key", "digest"))
    subroots = stored(rows.where("at = 0").select("group", "top"), "subroots")
    parts = _climbed(_numbered(subroots.select(
        F.lit("").alias("group"), F.col("group").alias("part"), F.col("top").alias("digest")), "part")) \
        .select(F.col("part").alias("group"), F.col("steps").alias("more"), F.col("top").alias("root"))
    return rows.join(parts, "group").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("steps", "more").alias("proof"), *[F.col(name).alias(name[8:]) for name in extra])


def recomputed_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def check_received(docs: DataFrame, received: str) -> DataFrame:
    """Check received texts against the manifest of the documents they should equal.

    ``received`` names the column that holds each document's text as it arrived. ``verified`` is
    false where it differs from ``text``; ``proof_sha256`` is the digest of the proof's siblings.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    arrived = F.when(F.col("text").eqNullSafe(F.col(received)), F.lit(None).cast("string")) \
        .otherwise(row_digest([*map(F.col, fields), F.col(received)]))
    manifest = build_manifest(docs, "doc_id", "source", [*fields, "text"], carried={"arrived": arrived})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        recomputed_root(F.coalesce("arrived", "leaf"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
