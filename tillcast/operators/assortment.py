"""How many of a month's items, and of its new ones, share a category, a name group or an artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast.operators.cells import PERIOD


def mark_new(items: DataFrame) -> DataFrame:
    """Items by period with ``is_new``: whether the period is the item's first."""
    return items.withColumn("is_new", F.col(PERIOD) == F.min(PERIOD).over(Window.partitionBy("item_id")))


def count_sharing(rows: DataFrame, label: str, name: str) -> DataFrame:
    """Items and new items per period that share ``label``, within each category and over all of them.

    An item has one category, so the counts over all are sums of those within: the rows are grouped
    once, and a label that most items carry leaves one row per category for the sums.
    """
    within, new_within = f"{name}_cat_items", f"new_{name}_cat_items"
    counts = rows.groupBy(PERIOD, label, "item_category_id").agg(
        F.count("*").alias(within), F.count_if("is_new").alias(new_within))
    overall = Window.partitionBy(PERIOD, label)
    return counts.withColumns({f"{name}_items": F.sum(within).over(overall),
                               f"new_{name}_items": F.sum(new_within).over(overall)})


def label_assortment(rows: DataFrame, labels: dict[str, str]) -> DataFrame:
    """``count_sharing`` of every label column (``labels`` maps it to the name used in the results)
    for each item and period; counts of new items are 0 for items that aren't new."""
    out = rows
    for label, name in labels.items():
        out = out.join(count_sharing(rows, label, name), [PERIOD, label, "item_category_id"])
    new = [f"new_{name}_{kind}" for name in labels.values() for kind in ("items", "cat_items")]
    return out.withColumns({c: F.when(F.col("is_new"), F.col(c)).otherwise(0).cast("long") for c in new})


def assortment_shares(rows: DataFrame) -> DataFrame:
    """Per item and period: the category's share of all items, and for a new item its name group's share
    of all new items. Items without a category count in the totals and get 0."""
    totals = rows.groupBy(PERIOD).agg(F.count("*").alias("_all"), F.count_if("is_new").alias("_all_new"))
    cats = rows.where("item_category_id IS NOT NULL").groupBy(PERIOD, "item_category_id").agg(
        F.count("*").alias("_cat"))
    groups = rows.where("is_new AND item_name_group IS NOT NULL").groupBy(PERIOD, "item_name_group").agg(
        F.count("*").alias("_group"))
    # Periods and categories are few at any amount of sales; name groups grow with the catalogue.
    joined = (rows.join(F.broadcast(totals), PERIOD).join(F.broadcast(cats), [PERIOD, "item_category_id"], "left")
              .join(groups, [PERIOD, "item_name_group"], "left"))
    share = lambda part, whole: F.coalesce(F.col(part) / F.col(whole), F.lit(0.0))
    return joined.select("item_id", PERIOD, "item_name_group", share("_cat", "_all").alias("cat_items_proportion"),
                         F.when(F.col("is_new"), share("_group", "_all_new")).otherwise(0.0)
                         .alias("name_group_new_proportion_month"))
