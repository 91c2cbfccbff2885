"""Reports over the raw and cleaned sales; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import quality as Q
from tillcast.operators import sketches as SK
from tillcast.operators.cells import PERIOD, item_periods
from tillcast.plans.context import SalesData, with_clean_cells
from tillcast.sources.tables import load_inputs


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return Q.sales_quality_report(inp.sales, inp.shops, inp.items)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrival_report(load_inputs(spark, data_dir).sales)


def top_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return Q.top_items_per_month(item_periods(sd.cells).filter(F.col(PERIOD) <= 33))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    out = SK.approx_distinct(sd.clean_rows, ["shop_id", PERIOD], "item_id")
    return out.select("shop_id", F.col(PERIOD).cast("int"), F.col("approx_item_id").alias("approx_items"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    rows = sd.clean_rows.join(sd.item_cats, "item_id", "inner")
    out = SK.approx_quantiles(rows, ["item_category_id"], "item_price", (0.5, 0.9))
    return out.select("item_category_id", "rows", F.col("p50").alias("price_p50"), F.col("p90").alias("price_p90"))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return SK.heavy_items(sd.cells.filter(F.col(PERIOD) <= 33))



# Independent SQL (DuckDB) of the deterministic reports, over tables registered under their names.
TOP_ITEMS_PER_MONTH_SQL = with_clean_cells(""",
item_month AS (
  SELECT date_block_num, item_id, SUM(item_cnt_day) AS units FROM clean
  WHERE date_block_num BETWEEN 0 AND 33 GROUP BY date_block_num, item_id),
ranked AS (
  SELECT date_block_num, item_id, units,
         ROW_NUMBER() OVER (PARTITION BY date_block_num ORDER BY units DESC, item_id) AS rank
  FROM item_month)
SELECT CAST(date_block_num AS INT) AS date_block_num, CAST(rank AS INT) AS rank, item_id, units
FROM ranked WHERE rank <= 10
""")

_PARSED = """
parsed AS (SELECT *, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS d FROM sales_daily),
timed AS (
  SELECT *, d IS NOT NULL AND CAST(ingested_at AS TIMESTAMP) >=
           make_date(2013 + date_block_num // 12, date_block_num % 12 + 1, 1) + INTERVAL 1 MONTH + INTERVAL 2 DAY
           AS late
  FROM parsed)
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _PARSED + """
SELECT CAST(date_block_num AS INT) AS date_block_num, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       CAST(MAX(floor(date_diff('microsecond', CAST(d AS TIMESTAMP), CAST(ingested_at AS TIMESTAMP)) / 86400e6))
            AS INT) AS max_delay_days
FROM timed WHERE d IS NOT NULL GROUP BY date_block_num
"""

SALES_QUALITY_REPORT_SQL = "WITH " + _PARSED + """
SELECT 'null_price' AS "check", COUNT(*) FILTER (WHERE item_price IS NULL) AS rows FROM timed
UNION ALL SELECT 'null_units', COUNT(*) FILTER (WHERE item_cnt_day IS NULL) FROM timed
UNION ALL SELECT 'price_not_positive', COUNT(*) FILTER (WHERE item_price <= 0) FROM timed
UNION ALL SELECT 'price_too_high', COUNT(*) FILTER (WHERE item_price >= 51000) FROM timed
UNION ALL SELECT 'units_too_high', COUNT(*) FILTER (WHERE item_cnt_day > 1000) FROM timed
UNION ALL SELECT 'return', COUNT(*) FILTER (WHERE item_cnt_day < 0) FROM timed
UNION ALL SELECT 'bad_date', COUNT(*) FILTER (WHERE d IS NULL) FROM timed
UNION ALL SELECT 'period_mismatch',
  COUNT(*) FILTER (WHERE d IS NOT NULL AND (year(d) - 2013) * 12 + month(d) - 1 <> date_block_num) FROM timed
UNION ALL SELECT 'alias_shop', COUNT(*) FILTER (WHERE shop_id IN (0, 1, 11, 40)) FROM timed
UNION ALL SELECT 'excluded_shop', COUNT(*) FILTER (WHERE shop_id IN (9, 20)) FROM timed
UNION ALL SELECT 'unknown_shop', COUNT(*) FROM timed t WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = t.shop_id)
UNION ALL SELECT 'unknown_item', COUNT(*) FROM timed t
  WHERE NOT EXISTS (SELECT 1 FROM catalog_items i WHERE i.item_id = t.item_id)
UNION ALL SELECT 'late_row', COUNT(*) FILTER (WHERE late) FROM timed
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM sales_daily) - (SELECT COUNT(*) FROM (
  SELECT DISTINCT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, ingested_at FROM sales_daily))
"""
