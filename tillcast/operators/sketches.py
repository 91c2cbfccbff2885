"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.cells import PERIOD


def approx_distinct(rows: DataFrame, keys, col: str, lg_k: int = 14) -> DataFrame:
    """Distinct ``col`` per group from mergeable HLL sketches.

    Sketches are built per partition and merged after the shuffle, so memory per group is
    fixed (2^lg_k registers). Small groups stay in the sketch's exact list and set modes,
    so counts up to a few hundred are exact; lg_k 14 gives about 0.8% relative error.
    """
    return (rows.groupBy(*keys).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_s"))
            .select(*keys, F.hll_sketch_estimate("_s").cast("double").alias(f"approx_{col}")))


def approx_quantiles(rows: DataFrame, keys, col: str, probs=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per-group quantiles from Greenwald-Khanna summaries (``percentile_approx``): each
    result is a value of the group, with rank error at most 1/accuracy of the rows."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(*keys, "rows", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def heavy_items(cells: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of a period's clean rows.

    Row counts per item and period come from the cell table (already one combined pass
    over the rows); period totals are a 34-row table joined by broadcast. Shares are exact.
    """
    per_item = cells.groupBy(PERIOD, "item_id").agg(F.sum("target_count").alias("_rows"))
    totals = cells.groupBy(PERIOD).agg(F.sum("target_count").alias("_total"))
    return (per_item.join(F.broadcast(totals), PERIOD)
            .withColumn("share", F.col("_rows") / F.col("_total"))
            .filter(F.col("share") >= min_share)
            .select(F.col(PERIOD).cast("int"), "item_id", "share"))
