"""Joins whose broadcast side is bounded by a table of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_shop_lists(items: DataFrame, shops: DataFrame, key: str = "date_block_num") -> DataFrame:
    """Every item of a period with every shop of that period.

    The chain has a fixed number of shops and periods, so one row per period that lists its
    shops is small at any amount of sales.
    """
    lists = shops.groupBy(key).agg(F.collect_set("shop_id").alias("_shops"))
    return items.join(F.broadcast(lists), key).withColumn("shop_id", F.explode("_shops")).drop("_shops")
