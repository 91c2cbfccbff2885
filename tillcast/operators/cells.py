"""The monthly cell table, the dense grid and the target panel.

A **cell** is one (shop_id, item_id, date_block_num) with clean sales. The cell table is
the hub of the library: it is one partial-aggregated shuffle of the raw rows, and every
level measure, lifecycle date and lag is derived from it instead of from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast import defaults as D
from tillcast.functions.calendar import parse_sale_date
from tillcast.operators.cleaning import CELL, canonicalize_shops, exclude_shops, filter_outliers
from tillcast.operators.joins import join_shop_lists

PAIR = ["shop_id", "item_id"]
PERIOD = "date_block_num"


def cell_measures(sales: DataFrame, aliases: dict = D.SHOP_ALIASES, excluded=D.EXCLUDED_SHOPS,
                  max_price: float = D.MAX_PRICE, max_units: float = D.MAX_UNITS) -> DataFrame:
    """Clean monthly cells with every measure later stages need.

    Rows are filtered, shops merged and outlets dropped, then aggregated per cell; cells
    with net units <= 0 are dropped afterwards, which removes exactly the rows the
    row-level cleaning would drop. Measures: ``target`` (net units), ``target_count``
    (rows), ``item_rate_month`` (rows with units > 0), ``price_sum``, ``revenue``, and the
    first and last sale dates.
    """
    rows = exclude_shops(canonicalize_shops(filter_outliers(sales, max_price, max_units), aliases), excluded)
    rows = rows.withColumn("_date", parse_sale_date("date"))
    cells = rows.groupBy(*CELL).agg(
        F.sum("item_cnt_day").alias("target"),
        F.count(F.lit(1)).alias("target_count"),
        F.count_if(F.col("item_cnt_day") > 0).alias("item_rate_month"),
        F.sum("item_price").alias("price_sum"),
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )
    return cells.filter(F.col("target") > 0).withColumn(PERIOD, F.col(PERIOD).cast("int"))


def monthly_cells(cells: DataFrame) -> DataFrame:
    """The public cell table: units, row count and rows with positive units."""
    return cells.select(*CELL, F.col("target").cast("double"), F.col("target_count").cast("long"),
                        F.col("item_rate_month").cast("long"))


def dense_grid(cells: DataFrame, requests: DataFrame, horizon: int = D.HORIZON_PERIOD) -> DataFrame:
    """Per history period, every shop that sold crossed with every item that sold; for the
    horizon, every requested shop crossed with every requested item.

    Each period's shops come as one list, and there are as many lists as periods, so they are
    broadcast: the item side keeps its partitioning and no period lands in a single task.
    """
    shops_p = cells.select(PERIOD, "shop_id").distinct()
    items_p = cells.select(PERIOD, "item_id").distinct()
    hist = join_shop_lists(items_p, shops_p)
    req_shops = requests.select("shop_id").distinct().withColumn(PERIOD, F.lit(horizon).cast("int"))
    req_items = requests.select("item_id").distinct().withColumn(PERIOD, F.lit(horizon).cast("int"))
    fut = join_shop_lists(req_items, req_shops)
    return hist.select(*CELL).unionByName(fut.select(*CELL))


def target_panel(grid: DataFrame, cells: DataFrame, extra=()) -> DataFrame:
    """Grid cells with ``target`` (0 where the cell did not sell) and optional cell columns."""
    cols = [F.coalesce(F.col("target"), F.lit(0.0)).alias("target")] + [F.col(c) for c in extra]
    return grid.join(cells.select(*CELL, "target", *extra), CELL, "left").select(*CELL, *cols)


def pair_window() -> Window:
    """The pair's series ordered by period; range frames count calendar months."""
    return Window.partitionBy(*PAIR).orderBy(PERIOD)


def item_periods(cells: DataFrame) -> DataFrame:
    """Net clean units per item and period."""
    return cells.groupBy("item_id", PERIOD).agg(F.sum("target").alias("units"))


def item_month_pivot(cells: DataFrame, periods: int = D.LAST_HISTORY_PERIOD + 1) -> DataFrame:
    """Item by period matrix of net units as an array, zero-filled.

    ``pivot`` with the period list given up front is a single aggregation, no extra pass
    to discover the values.
    """
    values = list(range(periods))
    wide = (cells.filter(F.col(PERIOD) < periods).groupBy("item_id")
            .pivot(PERIOD, values).agg(F.sum("target")))
    return wide.select("item_id", F.array(*[F.coalesce(F.col(str(p)).cast("double"), F.lit(0.0))
                                            for p in values]).alias("units"))
