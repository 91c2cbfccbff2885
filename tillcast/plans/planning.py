"""Jobs that put the forecast to use: planned units per level, and how long dormancy lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.operators import baselines as B
from tillcast.operators import dimensions as DM
from tillcast.operators.cells import PERIOD
from tillcast.plans.context import SalesData, with_clean_cells

PLAN_LEVELS = {"total": [], "city": ["city"], "shop": ["shop_id"], "cat": ["item_category_id"],
               "shopcat": ["shop_id", "item_category_id"]}


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units of the forecast month per shop, city, category and shop-category, beside
    what the same requests sold last month and a year before the forecast month.

    A request without one of a level's keys is left out of that level.
    """
    sd = SalesData(spark, data_dir, store=False)
    forecast = B.recent_mean_forecast(sd.cells, sd.requests, sd.dormant(D.HORIZON_PERIOD, D.DORMANT_LOOKBACK))
    in_period = lambda p: F.coalesce(F.sum(F.when(F.col(PERIOD) == p, F.col("target"))), F.lit(0.0))
    sold = sd.cells.where(F.col(PERIOD).isin(D.LAST_HISTORY_PERIOD, D.HORIZON_PERIOD - 12)).groupBy(
        "shop_id", "item_id").agg(in_period(D.LAST_HISTORY_PERIOD).alias("last_month"),
                                  in_period(D.HORIZON_PERIOD - 12).alias("year_ago"))
    rows = (sd.requests.join(forecast, "ID").join(sold, ["shop_id", "item_id"], "left")
            .join(sd.item_cats, "item_id", "left")
            .join(F.broadcast(DM.shop_cities(sd.inputs.shops, sd.inputs.translations)), "shop_id", "left"))
    # One copy of a request for each level it belongs to, then a single aggregate for all levels.
    key = lambda keys, i: (F.col(keys[i]) if i < len(keys) else F.lit(None)).cast("string").alias(f"key{i + 1}")
    levels = [F.when(F.expr(" AND ".join([f"{k} IS NOT NULL" for k in keys]) or "true"),
                     F.struct(F.lit(level).alias("level"), key(keys, 0), key(keys, 1)))
              for level, keys in PLAN_LEVELS.items()]
    each = rows.select("item_cnt_month", "last_month", "year_ago",
                       F.explode(F.filter(F.array(*levels), lambda x: x.isNotNull())).alias("at"))
    return each.groupBy("at.level", "at.key1", "at.key2").agg(
        F.count("*").alias("requests"), F.sum("item_cnt_month").alias("forecast_units"),
        F.coalesce(F.sum("last_month"), F.lit(0.0)).alias("last_month_units"),
        F.coalesce(F.sum("year_ago"), F.lit(0.0)).alias("year_ago_units"))


def dormancy_lookbacks(spark: SparkSession, data_dir: str, longest: int = 12) -> DataFrame:
    """For lookbacks of 1 to ``longest`` months and each backtest month: how many items had sold
    before but not within the lookback, and how many of them sold again in the month."""
    sd = SalesData(spark, data_dir, store=False)
    months = list(D.BACKTEST_PERIODS)
    active = sd.cells.groupBy("item_id", PERIOD).agg(F.sum("target").alias("units"))
    later = F.sequence(F.greatest(F.col(PERIOD) + 1, F.lit(months[0])), F.lit(months[-1]))
    last = active.where(F.col(PERIOD) < months[-1]).select("item_id", F.col(PERIOD).alias("sold"),
                                                           F.explode(later).alias(PERIOD)) \
        .groupBy("item_id", PERIOD).agg(F.max("sold").alias("sold"))
    silent = F.least(F.col(PERIOD) - F.col("sold") - 1, F.lit(longest))
    dormant = last.where(silent > 0).join(active, ["item_id", PERIOD], "left") \
        .select(F.explode(F.sequence(F.lit(1), silent)).alias("lookback"), PERIOD, "units")
    counts = dormant.groupBy("lookback", PERIOD).agg(
        F.count("*").alias("dormant"), F.count("units").alias("revived"), F.sum("units").alias("units"))
    every = spark.range(1, longest + 1).select(
        F.col("id").cast("int").alias("lookback"), F.explode(F.array(*map(F.lit, months))).alias(PERIOD))
    return every.join(counts, ["lookback", PERIOD], "left").select(
        "lookback", PERIOD, F.coalesce("dormant", F.lit(0)).cast("long").alias("dormant_items"),
        F.coalesce("revived", F.lit(0)).cast("long").alias("revived_items"),
        F.coalesce("units", F.lit(0.0)).cast("double").alias("revived_units"))


# Independent DuckDB statements for the two jobs.
DORMANCY_LOOKBACKS_SQL = with_clean_cells(""",
active AS (SELECT item_id, date_block_num AS p, SUM(target) AS units FROM cells GROUP BY item_id, date_block_num),
steps AS (SELECT n.n, t.t FROM (SELECT unnest(range(1, 13)) AS n) n, (SELECT unnest(range(28, 34)) AS t) t),
silent AS (
  SELECT s.n, s.t, i.item_id FROM steps s, (SELECT DISTINCT item_id FROM active) i
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.item_id = i.item_id AND a.p < s.t)
    AND NOT EXISTS (SELECT 1 FROM active a WHERE a.item_id = i.item_id AND a.p BETWEEN s.t - s.n AND s.t - 1))
SELECT CAST(s.n AS INT) AS lookback, CAST(s.t AS INT) AS date_block_num, COUNT(d.item_id) AS dormant_items,
       COUNT(a.item_id) AS revived_items, COALESCE(SUM(a.units), 0) AS revived_units
FROM steps s LEFT JOIN silent d ON d.n = s.n AND d.t = s.t LEFT JOIN active a ON a.item_id = d.item_id AND a.p = s.t
GROUP BY s.n, s.t
""")
DEMAND_PLAN_SQL = with_clean_cells(""",
units AS (
  SELECT r.ID, r.shop_id, r.item_id, i.item_category_id,
         COALESCE(SUM(c.target) FILTER (WHERE c.date_block_num BETWEEN 31 AND 33), 0) / 3 AS mean,
         COALESCE(SUM(c.target) FILTER (WHERE c.date_block_num = 33), 0) AS last_month,
         COALESCE(SUM(c.target) FILTER (WHERE c.date_block_num = 22), 0) AS year_ago
  FROM req r LEFT JOIN cells c USING (shop_id, item_id) LEFT JOIN catalog_items i ON i.item_id = r.item_id
  GROUP BY ALL),
long AS (
  SELECT unnest(['total', 'shop', 'cat', 'shopcat']) AS level, * FROM units),
keyed AS (
  SELECT level, CASE WHEN level IN ('shop', 'shopcat') THEN shop_id WHEN level = 'cat' THEN item_category_id END AS key1,
         CASE WHEN level = 'shopcat' THEN item_category_id END AS key2, mean, last_month, year_ago FROM long
  WHERE level IN ('total', 'shop') OR item_category_id IS NOT NULL)
SELECT level, CAST(key1 AS VARCHAR) AS key1, CAST(key2 AS VARCHAR) AS key2, COUNT(*) AS requests,
       SUM(LEAST(GREATEST(mean, 0), 20)) AS forecast_units, SUM(last_month) AS last_month_units,
       SUM(year_ago) AS year_ago_units
FROM keyed GROUP BY ALL
""")
