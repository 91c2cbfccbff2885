"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored


def _star(edges: DataFrame, towards: str) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``large``: its larger neighbours; ``small``: its smaller ones and the node itself. Minima are
    aggregated before they are joined back, so a node with very many edges is no single task.
    """
    if towards == "large":
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    joined = both.join(least, "a")
    if towards == "large":
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a``, ``b``) to the smallest node it is linked with.

    Returns ``node, component``, for nodes that are not their component's smallest. Large and
    small stars alternate until nothing changes, which takes about log(n) rounds.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        edges = stored(_star(stored(_star(edges, "large"), "edges"), "small"), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
