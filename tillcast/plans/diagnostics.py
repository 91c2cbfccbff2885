"""Where the forecast fails and how demand answers prices; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast import defaults as D
from tillcast.functions.numeric import clip
from tillcast.operators import dimensions as DM
from tillcast.operators.cells import PERIOD
from tillcast.operators.grid_series import lag_panel
from tillcast.plans.context import SalesData, with_clean_cells
from tillcast.plans.preparation import SHOP_CITY_SQL

SEGMENTS = {"shop": "shop_id", "city": "city", "cat": "item_category_id", "item_age": "item_age"}


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the three-month-mean forecast over the backtest months by shop, city, category and item
    age in months, with each group's share of the squared error."""
    sd = SalesData(spark, data_dir)
    ages = sd.present("item_id").groupBy("item_id").agg(F.min(PERIOD).alias("_first"))
    cells = (lag_panel(sd.cells, sd.requests, facts=ages.join(sd.item_cats, "item_id", "left"))
             .where(F.col(PERIOD).isin(*D.BACKTEST_PERIODS))
             .join(F.broadcast(DM.shop_cities(sd.inputs.shops, sd.inputs.translations)), "shop_id", "left")
             .select("shop_id", "city", "item_category_id", (F.col(PERIOD) - F.col("_first")).alias("item_age"),
                     clip("target").alias("actual"), clip("target_roll_3_mean").alias("forecast")))
    keys = list(SEGMENTS.values())
    groups = cells.groupingSets([[key] for key in keys], *keys).agg(
        F.count("*").alias("cells"), F.sum("actual").alias("actual_units"), F.sum("forecast").alias("forecast_units"),
        F.sum((F.col("actual") - F.col("forecast")) ** 2).alias("_error"),
        *[F.grouping(key).alias(f"_without_{key}") for key in keys])
    level = F.coalesce(*[F.when(F.col(f"_without_{key}") == 0, F.lit(name)) for name, key in SEGMENTS.items()])
    # A group has one key; the others are null in its row. The groups number a few hundred at any size.
    return groups.select(
        level.alias("level"), F.coalesce(*[F.col(key).cast("string") for key in keys], F.lit("unknown")).alias("level_key"),
        "cells", "actual_units", "forecast_units", F.sqrt(F.col("_error") / F.col("cells")).alias("rmse"), "_error") \
        .withColumn("error_share", F.try_divide("_error", F.sum("_error").over(Window.partitionBy("level")))).drop("_error")


def price_elasticity(spark: SparkSession, data_dir: str, least_move: float = 1e-6) -> DataFrame:
    """Per category, the slope of log unit changes on log price changes, from consecutive months in
    which an item's mean price moved; null where all moves have the same size."""
    sd = SalesData(spark, data_dir, store=False)
    months = sd.cells.groupBy("item_id", PERIOD).agg(
        (F.sum("price_sum") / F.sum("target_count")).alias("price"), F.sum("target").alias("units"))
    before = Window.partitionBy("item_id").orderBy(PERIOD).rangeBetween(-1, -1)
    pairs = months.withColumns({f"old_{c}": F.max(c).over(before) for c in ("price", "units")})
    moves = pairs.where(F.abs(F.col("price") - F.col("old_price")) > least_move * F.col("old_price")).select(
        "item_id", F.log(F.col("price") / F.col("old_price")).alias("x"), F.log(F.col("units") / F.col("old_units")).alias("y"))
    return moves.join(sd.item_cats, "item_id").groupBy("item_category_id").agg(
        F.count_distinct("item_id").alias("items"), F.count("*").alias("moves"),
        F.when(F.max("x") - F.min("x") > least_move, F.regr_slope("y", "x")).alias("elasticity"))


# Independent DuckDB statements for the two jobs.
ERROR_BY_SEGMENT_SQL = with_clean_cells(", city AS (" + SHOP_CITY_SQL + """),
first AS (SELECT item_id, MIN(date_block_num) AS p FROM grid GROUP BY item_id),
scored AS (
  SELECT r.shop_id, c.city, i.item_category_id AS cat, r.date_block_num - f.p AS age,
         LEAST(GREATEST(r.target, 0), 20) AS a, LEAST(GREATEST(r.target_roll_3_mean, 0), 20) AS f
  FROM (SELECT p.target, s.* FROM rolls s JOIN panel p USING (shop_id, item_id, date_block_num)) r
  JOIN first f USING (item_id) LEFT JOIN city c ON c.shop_id = r.shop_id LEFT JOIN catalog_items i ON i.item_id = r.item_id
  WHERE r.date_block_num BETWEEN 28 AND 33),
long AS (
  SELECT 'shop' AS level, CAST(shop_id AS VARCHAR) AS k, a, f FROM scored
  UNION ALL SELECT 'city', city, a, f FROM scored
  UNION ALL SELECT 'cat', CAST(cat AS VARCHAR), a, f FROM scored
  UNION ALL SELECT 'item_age', CAST(age AS VARCHAR), a, f FROM scored)
SELECT level, COALESCE(k, 'unknown') AS level_key, COUNT(*) AS cells, SUM(a) AS actual_units, SUM(f) AS forecast_units,
       sqrt(AVG((a - f) * (a - f))) AS rmse,
       SUM((a - f) * (a - f)) / NULLIF((SELECT SUM((a - f) * (a - f)) FROM scored), 0) AS error_share
FROM long GROUP BY level, k
""")
PRICE_ELASTICITY_SQL = with_clean_cells(""",
m AS (SELECT item_id, date_block_num AS t, SUM(price_sum) / SUM(target_count) AS p, SUM(target) AS u FROM cells GROUP BY ALL),
moves AS (
  SELECT i.item_category_id, a.item_id, ln(b.p / a.p) AS x, ln(b.u / a.u) AS y
  FROM m a JOIN m b ON b.item_id = a.item_id AND b.t = a.t + 1 JOIN catalog_items i ON i.item_id = a.item_id
  WHERE abs(b.p - a.p) > 1e-6 * a.p)
SELECT item_category_id, COUNT(DISTINCT item_id) AS items, COUNT(*) AS moves,
       CASE WHEN MAX(x) - MIN(x) > 1e-6 THEN regr_slope(y, x) END AS elasticity
FROM moves GROUP BY item_category_id
""")
