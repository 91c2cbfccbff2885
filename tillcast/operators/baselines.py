"""Forecasts that need no learner: recent means, last month and dormancy zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip
from tillcast.operators.cells import PERIOD


def recent_mean_forecast(cells: DataFrame, requests: DataFrame, dormant: DataFrame,
                         last_period: int = D.LAST_HISTORY_PERIOD, span: int = 3) -> DataFrame:
    """Per request: the pair's net units over the last ``span`` periods divided by ``span``,
    clipped to [0, 20]; 0 for dormant and never-sold items."""
    recent = (cells.filter(F.col(PERIOD).between(last_period - span + 1, last_period))
              .groupBy("shop_id", "item_id").agg(F.sum("target").alias("_units")))
    flagged = dormant.select("item_id").distinct().withColumn("_dormant", F.lit(True))
    df = requests.join(recent, ["shop_id", "item_id"], "left").join(flagged, "item_id", "left")
    value = clip(F.coalesce(F.col("_units"), F.lit(0.0)) / F.lit(float(span)))
    return df.select(F.col("ID").cast("long"),
                     F.when(F.col("_dormant"), F.lit(0.0)).otherwise(value).alias("item_cnt_month"))


def dormant_flags(requests: DataFrame, dormant: DataFrame) -> DataFrame:
    """Each request with ``dormant`` true when its item is dormant."""
    flagged = dormant.select("item_id").distinct().withColumn("_d", F.lit(True))
    return (requests.join(flagged, "item_id", "left")
            .select(F.col("ID").cast("long"), F.coalesce("_d", F.lit(False)).alias("dormant")))


def zero_dormant(pred: DataFrame, dormant: DataFrame, col: str = "prediction") -> DataFrame:
    """Force ``col`` to 0 for rows whose item is dormant."""
    flagged = dormant.select("item_id").distinct().withColumn("_d", F.lit(True))
    out = pred.join(flagged, "item_id", "left")
    return out.withColumn(col, F.when(F.col("_d"), F.lit(0.0)).otherwise(F.col(col))).drop("_d")
