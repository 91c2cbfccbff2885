"""Jobs that look at the past as it was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip
from tillcast.operators.cells import CELL, PAIR, PERIOD
from tillcast.operators.cleaning import canonicalize_shops, exclude_shops, filter_outliers
from tillcast.plans.context import SalesData, with_clean_cells


def arrived_before(period: Column) -> Column:
    """Whether a sales row was in the store at midnight (UTC) on the first day of ``period``."""
    first_day = F.make_date(F.lit(D.ORIGIN_YEAR) + F.floor(period / 12), period % 12 + 1, F.lit(1))
    return F.unix_micros("ingested_at") < F.unix_date(first_day).cast("long") * 86_400_000_000


def units_as_known(sales: DataFrame, months: int = 3) -> DataFrame:
    """Clean units per cell, from all rows and as each of the next months' forecasts knew them.

    One pass over the sales gives all states: ``now``, and ``then`` with one value for each of the
    ``months`` after the cell's own. A cell whose net units are not positive counts 0 in that state.
    """
    rows = exclude_shops(canonicalize_shops(filter_outliers(sales)))
    units = lambda known: F.greatest(F.coalesce(F.sum(known), F.lit(0.0)), F.lit(0.0))
    then = [units(F.when(arrived_before(F.col(PERIOD) + k), F.col("item_cnt_day"))) for k in range(1, months + 1)]
    return rows.groupBy(*CELL).agg(units(F.col("item_cnt_day")).alias("now"), F.array(*then).alias("then"))


def point_in_time_backtest(spark: SparkSession, data_dir: str, periods=D.BACKTEST_PERIODS, months: int = 3) -> DataFrame:
    """Error of the recent-mean forecast with the sales known at the time and with those known now.

    The difference shows how much a backtest on today's data flatters (or wrongs) the forecast.
    """
    sd = SalesData(spark, data_dir, store=False)
    known = units_as_known(sd.sales, months).where(F.col(PERIOD).between(min(periods) - months, max(periods) - 1))
    used = known.select(*PAIR, PERIOD, "now", F.posexplode("then").alias("after", "then")) \
        .withColumn(PERIOD, F.col(PERIOD) + F.col("after") + 1).where(F.col(PERIOD).isin(list(periods))) \
        .groupBy(*CELL).agg(F.sum("then").alias("then"), F.sum("now").alias("now"))
    panel = sd.panel.where(F.col(PERIOD).isin(list(periods))).withColumn("in_grid", F.lit(1))
    error = lambda name: F.when(F.col("in_grid") == 1, clip(F.coalesce(name, F.lit(0.0)) / months) - clip("target"))
    rmse = lambda name: F.sqrt(F.avg(error(name) * error(name)))
    # Pairs outside the month's grid have no label, but their units count.
    return panel.join(used, CELL, "full").groupBy(PERIOD).agg(
        F.count("in_grid").alias("rows"), rmse("then").alias("rmse_then"), rmse("now").alias("rmse_now"),
        F.coalesce(F.sum("then"), F.lit(0.0)).alias("units_then"), F.coalesce(F.sum("now"), F.lit(0.0)).alias("units_now")) \
        .where("rows > 0").withColumn(PERIOD, F.col(PERIOD).cast("int"))


POINT_IN_TIME_BACKTEST_SQL = with_clean_cells(""",
months AS (SELECT unnest(range(28, 34)) AS t),
known AS (
  SELECT t, 'then' AS state, shop_id, item_id, date_block_num, SUM(item_cnt_day) AS units
  FROM months JOIN (
    SELECT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END AS shop_id,
           item_id, date_block_num, item_cnt_day, item_price, ingested_at FROM sales_daily) s
    ON s.date_block_num BETWEEN t - 3 AND t - 1
   AND epoch_us(s.ingested_at) < epoch_us(make_date(2013 + t // 12, t % 12 + 1, 1)::TIMESTAMP)
  WHERE item_price > 0 AND item_price < 51000 AND item_cnt_day <= 1000 AND shop_id NOT IN (9, 20)
  GROUP BY ALL HAVING SUM(item_cnt_day) > 0
  UNION ALL
  SELECT t, 'now', shop_id, item_id, date_block_num, target
  FROM months JOIN cells ON date_block_num BETWEEN t - 3 AND t - 1
),
forecasts AS (
  SELECT t, state, shop_id, item_id, LEAST(GREATEST(SUM(units) / 3, 0), 20) AS units FROM known GROUP BY ALL
),
totals AS (
  SELECT t, SUM(units) FILTER (WHERE state = 'then') AS units_then, SUM(units) FILTER (WHERE state = 'now') AS units_now
  FROM known GROUP BY t
),
scored AS (
  SELECT date_block_num AS t, LEAST(GREATEST(target, 0), 20) AS label, COALESCE(a.units, 0) AS was, COALESCE(b.units, 0) AS is_now
  FROM panel p JOIN months ON t = date_block_num
  LEFT JOIN forecasts a ON a.t = p.date_block_num AND a.state = 'then' AND a.shop_id = p.shop_id AND a.item_id = p.item_id
  LEFT JOIN forecasts b ON b.t = p.date_block_num AND b.state = 'now' AND b.shop_id = p.shop_id AND b.item_id = p.item_id
)
SELECT t AS date_block_num, COUNT(*) AS rows, SQRT(AVG((was - label) ** 2)) AS rmse_then,
       SQRT(AVG((is_now - label) ** 2)) AS rmse_now, COALESCE(ANY_VALUE(units_then), 0.0) AS units_then,
       COALESCE(ANY_VALUE(units_now), 0.0) AS units_now
FROM scored LEFT JOIN totals USING (t) GROUP BY t
""")
