"""Forecasts for pairs that never sold, from the item's other shops or from earlier launches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip
from tillcast.operators.cells import PERIOD


def recent_item_means(cells: DataFrame, last_period: int = D.LAST_HISTORY_PERIOD, span: int = 3) -> DataFrame:
    """Mean label per item that ever sold, over its grid cells of the last ``span`` periods; 0 without any.

    An item has a grid cell in every shop that sold anything in a month in which the item sold, so the
    cells are counted by month and never built.
    """
    shops = cells.groupBy(PERIOD).agg(F.count_distinct("shop_id").alias("_shops"))
    recent = F.col(PERIOD).between(last_period - span + 1, last_period)
    months = cells.groupBy("item_id", PERIOD).agg(F.sum(clip("target")).alias("_units")) \
        .join(F.broadcast(shops), PERIOD)
    of_recent = lambda column: F.sum(F.when(recent, F.col(column)))
    return months.groupBy("item_id").agg(
        F.coalesce(of_recent("_units") / of_recent("_shops"), F.lit(0.0)).alias("item_mean"))


def launch_totals(cells: DataFrame, item_cats: DataFrame, first_period: int = 1) -> DataFrame:
    """Labels and numbers of launch cells per shop and category: the grid cells of items in the first
    period in which they sold, if that isn't before ``first_period``.

    A category has as many launch cells in a shop as it launched items in the months in which the shop
    sold. The result is bounded by shops times categories; items without a category share a null one.
    """
    first = cells.groupBy("item_id").agg(F.min(PERIOD).alias(PERIOD)).where(F.col(PERIOD) >= first_period)
    first = first.join(item_cats, "item_id", "left")
    launched = first.groupBy(PERIOD, "item_category_id").agg(F.count("*").alias("n"))
    shops = cells.select(PERIOD, "shop_id").distinct()
    numbers = shops.join(F.broadcast(launched), PERIOD).select("shop_id", "item_category_id", "n", F.lit(0.0).alias("units"))
    sold = cells.join(first, ["item_id", PERIOD]).select("shop_id", "item_category_id", F.lit(0).cast("long").alias("n"),
                                                         clip("target").alias("units"))
    return numbers.unionByName(sold).groupBy("shop_id", "item_category_id").agg(
        F.sum("n").alias("n"), F.sum("units").alias("units"))


def cold_start_forecast(cells: DataFrame, requests: DataFrame, item_cats: DataFrame, launches: DataFrame) -> DataFrame:
    """One row per request whose pair has no cell, with the mean it got and its ``basis``: the item's
    recent sales elsewhere (``item``), else launches of its category in the shop (``shop_cat``), in all
    shops (``cat``), or all launches (``all``)."""
    new = requests.join(cells.select("shop_id", "item_id").distinct(), ["shop_id", "item_id"], "left_anti")
    mean = lambda name: F.try_divide(F.sum("units"), F.sum("n")).alias(name)
    known = launches.where("item_category_id IS NOT NULL")
    rows = (new.join(recent_item_means(cells), "item_id", "left").join(item_cats, "item_id", "left")
            .join(F.broadcast(known.groupBy("shop_id", "item_category_id").agg(mean("shop_cat_mean"))),
                  ["shop_id", "item_category_id"], "left")
            .join(F.broadcast(known.groupBy("item_category_id").agg(mean("cat_mean"))), "item_category_id", "left")
            .crossJoin(F.broadcast(launches.agg(mean("all_mean")))))  # one row
    levels = ["item", "shop_cat", "cat"]
    basis = F.coalesce(*[F.when(F.col(f"{level}_mean").isNotNull(), F.lit(level)) for level in levels], F.lit("all"))
    value = F.coalesce(*[F.col(f"{level}_mean") for level in [*levels, "all"]], F.lit(0.0))
    return rows.select(F.col("ID").cast("long"), value.alias("item_cnt_month"), basis.alias("basis"))
