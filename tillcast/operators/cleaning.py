"""Row-level cleaning of the daily sales table.

Every function keeps repeated rows: the sales fact is never deduplicated, because a
repeated receipt line is a real second sale as far as the source system knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import finite_or_zero

CELL = ["shop_id", "item_id", "date_block_num"]
SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def outlier_free(max_price: float = D.MAX_PRICE, max_units: float = D.MAX_UNITS) -> Column:
    """Predicate: price and units present, 0 < price < max_price, units <= max_units."""
    p, u = F.col("item_price"), F.col("item_cnt_day")
    return (p.isNotNull() & u.isNotNull() & (p > 0) & (p < F.lit(max_price))
            & (u <= F.lit(max_units)))


def filter_outliers(sales: DataFrame, max_price: float = D.MAX_PRICE,
                    max_units: float = D.MAX_UNITS) -> DataFrame:
    """Drop rows with impossible prices or extreme units; returns (negative units) stay."""
    return sales.filter(outlier_free(max_price, max_units))


def canonical_shop(c="shop_id", aliases: dict = D.SHOP_ALIASES) -> Column:
    """The canonical id of a shop, merging duplicate shop records."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for dup, canon in sorted(aliases.items()):
        cond = c == F.lit(dup)
        out = F.when(cond, F.lit(canon).cast("long")) if out is None else out.when(cond, F.lit(canon).cast("long"))
    return c if out is None else out.otherwise(c)


def canonicalize_shops(df: DataFrame, aliases: dict = D.SHOP_ALIASES) -> DataFrame:
    """Replace duplicate shop ids by their canonical id; every other column is unchanged."""
    return df.withColumn("shop_id", canonical_shop("shop_id", aliases))


def exclude_shops(df: DataFrame, shops=D.EXCLUDED_SHOPS) -> DataFrame:
    """Remove rows of non-store outlets."""
    return df.filter(~F.col("shop_id").isin(list(shops)))


def drop_nonpositive_cells(sales: DataFrame) -> DataFrame:
    """Remove every row of a shop-item-month whose net units are zero or negative.

    Net units are a partial-then-final aggregate per cell; rows are then kept by a left
    semi join against the positive cells. Unlike a window over the cell, this never needs
    one task to hold all rows of a hot cell, and adaptive execution can split a skewed
    join partition.
    """
    rows = sales.filter(F.col("item_cnt_day").isNotNull())
    positive = (rows.groupBy(*CELL).agg(F.sum("item_cnt_day").alias("_net"))
                .filter(F.col("_net") > 0).select(*CELL))
    return rows.join(positive, CELL, "left_semi").select(*sales.columns)


def clean_rows(sales: DataFrame, aliases: dict = D.SHOP_ALIASES, excluded=D.EXCLUDED_SHOPS,
               max_price: float = D.MAX_PRICE, max_units: float = D.MAX_UNITS) -> DataFrame:
    """Outliers removed, duplicate shops merged, outlets dropped, non-positive cells removed."""
    df = filter_outliers(sales, max_price, max_units)
    df = exclude_shops(canonicalize_shops(df, aliases), excluded)
    return drop_nonpositive_cells(df)


def add_revenue(sales: DataFrame) -> DataFrame:
    """``revenue = item_price * item_cnt_day``; negative for returns, null if a factor is."""
    return sales.withColumn("revenue", F.col("item_price") * F.col("item_cnt_day"))


def sanitize_numbers(df: DataFrame, cols=("item_price", "item_cnt_day")) -> DataFrame:
    """Null, NaN and infinite values of ``cols`` become 0."""
    return df.withColumns({c: finite_or_zero(c) for c in cols})


def restrict_to_requested_categories(sales: DataFrame, items: DataFrame,
                                     requests: DataFrame) -> DataFrame:
    """Keep sales rows whose item's category occurs among the requested items' categories.

    Both steps are semi joins, so repeated requests never multiply a sales row; rows of
    uncatalogued items fall out.
    """
    item_cat = items.select("item_id", "item_category_id")
    requested_cats = (item_cat.join(requests.select("item_id"), "item_id", "left_semi")
                      .select("item_category_id").distinct())
    allowed_items = item_cat.join(requested_cats, "item_category_id", "left_semi").select("item_id")
    return sales.join(allowed_items, "item_id", "left_semi").select(*sales.columns)


def mapped_requests(requests: DataFrame, aliases: dict = D.SHOP_ALIASES) -> DataFrame:
    """Requests with their shop ids mapped to canonical shops."""
    return requests.withColumn("shop_id", canonical_shop("shop_id", aliases))


def append_horizon(history: DataFrame, requests: DataFrame, period: int = D.HORIZON_PERIOD,
                   price: float = D.HORIZON_PRICE, units: float = D.HORIZON_UNITS) -> DataFrame:
    """Union requests in as placeholder rows of the forecast month, flagged ``is_horizon``."""
    hist = history.select(
        F.col("date_block_num").cast("int"), "shop_id", "item_id", "item_price", "item_cnt_day",
        F.lit(False).alias("is_horizon"), F.lit(None).cast("long").alias("ID"))
    horizon = requests.select(
        F.lit(period).cast("int").alias("date_block_num"), "shop_id", "item_id",
        F.lit(float(price)).alias("item_price"), F.lit(float(units)).alias("item_cnt_day"),
        F.lit(True).alias("is_horizon"), F.col("ID").cast("long"))
    return hist.unionByName(horizon)
