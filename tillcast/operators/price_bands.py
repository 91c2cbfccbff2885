"""Price bands: quantile edges fitted on history, kept, and applied to each month's item prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast.operators.cells import PERIOD
from tillcast.operators.stats import exact_quantiles


def item_prices(cells: DataFrame) -> DataFrame:
    """Each item's mean daily-row price per period, and how many shops sold anything then: an item has
    one grid cell in each of them."""
    shops = cells.groupBy(PERIOD).agg(F.count_distinct("shop_id").alias("cells"))
    return (cells.groupBy("item_id", PERIOD).agg((F.sum("price_sum") / F.sum("target_count")).alias("price"))
            .join(F.broadcast(shops), PERIOD))


def fit_edges(prices: DataFrame, bands: int) -> list[float]:
    """Inner edges of ``bands`` bands that hold equally many grid cells; equal edges merge."""
    return sorted(set(exact_quantiles(prices, "price", [i / bands for i in range(bands + 1)], "cells")))[1:-1]


def price_band(price: str, inner_edges: list[float]) -> Column:
    """The number of inner edges strictly below the price."""
    return sum((F.when(F.col(price) > F.lit(e), 1).otherwise(0) for e in inner_edges), F.lit(0)).cast("int")


def band_rows(prices: DataFrame, inner_edges: list[float]) -> DataFrame:
    """Per item and period, the number of grid cells whose item lies in the same band that month."""
    banded = prices.select("item_id", PERIOD, "cells", price_band("price", inner_edges).alias("band"))
    sizes = banded.groupBy(PERIOD, "band").agg(F.sum("cells").alias("band_rows"))
    return banded.join(F.broadcast(sizes), [PERIOD, "band"]).select("item_id", PERIOD, "band_rows")


def months_with_common_shops(shops: DataFrame, lags) -> DataFrame:
    """Per period, the lags at which at least one of its shops also sold; a row per period at most."""
    earlier = shops.select("shop_id", F.explode(F.array(*map(F.lit, lags))).alias("lag"), PERIOD) \
        .withColumn(PERIOD, (F.col(PERIOD) + F.col("lag")).cast("int"))
    return (shops.join(earlier, ["shop_id", PERIOD]).groupBy(PERIOD)
            .agg(F.collect_set("lag").alias("common")))


def band_row_lags(rows: DataFrame, items: DataFrame, shops: DataFrame, lags) -> DataFrame:
    """``band_rows`` of ``lags`` months before, for each item and period of ``items``.

    A cell reads the past of its own pair and, where the pair has none, the largest value among the
    item's other cells of the month. Since a month's grid is all its shops times all its items, that is
    one value for all cells of an item: the item's own past, if any shop had a cell in both months. So
    the work is done on items, of which each has one row a month, and not on the grid.
    """
    series = Window.partitionBy("item_id").orderBy(PERIOD)
    past = lambda k: F.max("band_rows").over(series.rangeBetween(-k, -k))
    lagged = items.join(rows, ["item_id", PERIOD], "left").withColumns({f"_{k}": past(k) for k in lags})
    joined = lagged.join(F.broadcast(months_with_common_shops(shops, lags)), PERIOD, "left")
    value = lambda k: F.coalesce(F.when(F.array_contains("common", k), F.col(f"_{k}")), F.lit(0)).cast("long")
    return joined.select("item_id", PERIOD, *[value(k).alias(f"band_rows_lag_{k}") for k in lags])
