"""Forecast jobs over one input folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import defaults as D
from tillcast.operators import baselines as B
from tillcast.operators import launches as LA
from tillcast.operators import lifecycle as LC
from tillcast.plans.context import SalesData, materialize, with_clean_cells
from tillcast.session import stage_dir
from tillcast.sources.sinks import export_csv, read_csv

SUBMISSION = T.StructType([T.StructField("ID", T.LongType()), T.StructField("item_cnt_month", T.DoubleType())])


def naive_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clipped three-month mean per request, dormant items zeroed, exported as CSV.

    Returns the exported file read back, so the result is exactly what was written.
    """
    sd = SalesData(spark, data_dir, store=False)
    dormant = sd.dormant(D.HORIZON_PERIOD, D.DORMANT_LOOKBACK)
    fc = B.recent_mean_forecast(sd.cells, sd.requests, dormant)
    path = out_dir or stage_dir(spark, "naive_forecast", data_dir)
    export_csv(fc, path, ["ID", "item_cnt_month"], ["ID"])
    return read_csv(spark, path, SUBMISSION)


def zero_dormant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dormant flag (sold in 0-33, not in 28-33) of every request."""
    sd = SalesData(spark, data_dir, store=False)
    return B.dormant_flags(sd.inputs.requests, sd.dormant(D.HORIZON_PERIOD, D.DORMANT_LOOKBACK))


def dormant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.dormant_items(sd.cells, range(28, D.HORIZON_PERIOD + 1), D.DORMANT_LOOKBACK)


def dormant_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests for items that sold in history but not in the last seven months, open = 0,
    written as a CSV list with header."""
    sd = SalesData(spark, data_dir, store=False)
    dormant = sd.dormant(D.HORIZON_PERIOD, 7)
    req = sd.inputs.requests
    out = (req.join(sd.requests.select("ID", "item_id").join(dormant, "item_id", "left_semi").select("ID"),
                    "ID", "left_semi")
           .select("ID", "shop_id", "item_id", F.lit(0).alias("open")))
    path = out_dir or stage_dir(spark, "dormant_requests", data_dir)
    export_csv(out, path, ["ID", "shop_id", "item_id", "open"], ["ID"])
    schema = T.StructType([T.StructField("ID", T.LongType()), T.StructField("shop_id", T.LongType()),
                           T.StructField("item_id", T.LongType()), T.StructField("open", T.IntegerType())])
    return read_csv(spark, path, schema)


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units of the requests whose shop never sold the item, and what they rest on."""
    sd = SalesData(spark, data_dir)
    launches = materialize(LA.launch_totals(sd.cells, sd.item_cats))
    return LA.cold_start_forecast(sd.cells, sd.requests, sd.item_cats, launches)


# Independent SQL (DuckDB) of the jobs above, over tables registered under their names.
NAIVE_FORECAST_SQL = with_clean_cells("""
SELECT r.ID,
  CASE WHEN r.item_id IN (SELECT item_id FROM dormant WHERE as_of = 34) THEN 0.0
       ELSE LEAST(GREATEST(COALESCE((SELECT SUM(c.target) FROM cells c WHERE c.shop_id = r.shop_id
              AND c.item_id = r.item_id AND c.date_block_num BETWEEN 31 AND 33), 0) / 3.0, 0.0), 20.0) END
  AS item_cnt_month
FROM req r
""")

ZERO_DORMANT_SQL = with_clean_cells("""
SELECT r.ID, r.item_id IN (SELECT item_id FROM dormant WHERE as_of = 34) AS dormant FROM req r
""")

DORMANT_ITEMS_SQL = with_clean_cells("SELECT as_of, item_id FROM dormant")

DORMANT_REQUESTS_SQL = with_clean_cells("""
SELECT q.ID, q.shop_id, q.item_id, 0 AS open FROM requests q
WHERE q.item_id IN (SELECT item_id FROM item_act GROUP BY item_id HAVING MAX(date_block_num) < 27)
""")

COLD_START_FORECAST_SQL = with_clean_cells(""",
labels AS (
  SELECT p.*, LEAST(GREATEST(target, 0), 20) AS label, i.item_category_id AS cat
  FROM panel p LEFT JOIN catalog_items i USING (item_id) WHERE date_block_num <= 33),
launches AS (
  SELECT l.* FROM labels l JOIN (SELECT item_id, MIN(date_block_num) AS p FROM cells GROUP BY item_id) f
  ON f.item_id = l.item_id AND f.p = l.date_block_num WHERE f.p >= 1),
fresh AS (
  SELECT r.*, i.item_category_id AS cat, r.item_id IN (SELECT item_id FROM cells) AS sold
  FROM req r LEFT JOIN catalog_items i USING (item_id)
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.shop_id = r.shop_id AND c.item_id = r.item_id)),
means AS (
  SELECT f.ID, f.sold,
    (SELECT AVG(label) FROM labels l WHERE l.item_id = f.item_id AND l.date_block_num BETWEEN 31 AND 33) AS item,
    (SELECT AVG(label) FROM launches l WHERE l.shop_id = f.shop_id AND l.cat = f.cat) AS shop_cat,
    (SELECT AVG(label) FROM launches l WHERE l.cat = f.cat) AS cat, (SELECT AVG(label) FROM launches) AS overall
  FROM fresh f)
SELECT ID, CASE WHEN sold THEN COALESCE(item, 0) ELSE COALESCE(shop_cat, cat, overall, 0) END AS item_cnt_month,
       CASE WHEN sold THEN 'item' WHEN shop_cat IS NOT NULL THEN 'shop_cat' WHEN cat IS NOT NULL THEN 'cat' ELSE 'all' END
       AS basis
FROM means
""")
