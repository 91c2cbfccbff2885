"""Panel feature jobs: lags, trailing means, level measures and lifecycle features.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip
from tillcast.operators import cells as C
from tillcast.operators import grid_series as GS
from tillcast.operators import level_lags as LL
from tillcast.operators import levels as LV
from tillcast.operators import lifecycle as LC
from tillcast.operators import temporal as TP
from tillcast.operators.cells import CELL, PERIOD
from tillcast.operators.stats import exact_quantiles
from tillcast.plans.context import SalesData, with_clean_cells
from tillcast.plans.preparation import SHOP_CITY_SQL
from tillcast.session import stage_dir
from tillcast.sources.sinks import load_stage

LAG_COLS = [TP.lag_name("target", k) for k in D.LAGS]
ROLL_COLS = [TP.roll_name("target", n) for n in D.ROLL_SPANS]


def period_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir, store=False).lag_panel.select(*CELL, *LAG_COLS)


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir, store=False).lag_panel.select(*CELL, *ROLL_COLS)


def lag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = SalesData(spark, data_dir, store=False).lag_panel
    return TP.lag_ratios(panel).select(*CELL, "target_ratio_1_2", "target_ratio_2_3")


def period_slice(spark: SparkSession, data_dir: str, first: int = 19, last: int = D.HORIZON_PERIOD,
                 out_dir: str | None = None) -> DataFrame:
    """Lags computed on all periods, then only periods first..last stored by period."""
    panel = SalesData(spark, data_dir, store=False).lag_panel.select(*CELL, *LAG_COLS)
    path = out_dir or stage_dir(spark, "lag_panel_slice", data_dir)
    (panel.filter(F.col(PERIOD).between(first, last)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(PERIOD).parquet(path))
    return load_stage(spark, path).select(*CELL, *LAG_COLS).withColumn(PERIOD, F.col(PERIOD).cast("int"))


def clip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = SalesData(spark, data_dir, store=False).cells
    return cells.select(*CELL, clip("target").alias("target_clipped"),
                        clip(F.col("target_count").cast("double")).alias("target_count_clipped"))


def labelled_panel(sd: SalesData) -> DataFrame:
    """History grid cells with clipped label, its log and its difference from the clipped
    lag 3."""
    panel = sd.lag_panel.filter(F.col(PERIOD) <= D.LAST_HISTORY_PERIOD)
    label = clip("target")
    return panel.select(*CELL, label.alias("label"), F.log1p(label).alias("label_log"),
                        (label - clip("target_lag_3")).alias("label_diff_3"))


def transform_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_panel(SalesData(spark, data_dir, store=False))


def fill_from_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir)
    return GS.item_level_lags(sd.cells, sd.requests, C.item_periods(sd.cells), (1, 2, 3))


def first_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir, store=False).first_dates


def first_seen_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir, store=False).first_seen


def months_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.months_since_first(sd.grid, sd.first_seen, sd.inputs.items)


def days_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.days_since_first(sd.grid, sd.first_dates, sd.bounds)


def days_since_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.days_since_last_sale(sd.grid, sd.cells, sd.bounds)


def rate_panel(sd: SalesData) -> DataFrame:
    hist = sd.panel.filter(F.col(PERIOD) <= D.LAST_HISTORY_PERIOD)
    return LC.daily_rate(hist, sd.first_dates, sd.bounds)


def daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_panel(SalesData(spark, data_dir, store=False)).select(*CELL, "item_cnt_day_avg")


def daily_rate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily rate over grid cells per period by shop-category, city-item, city-category."""
    sd = SalesData(spark, data_dir, store=False)
    rates = (rate_panel(sd).join(sd.item_cats, "item_id", "left")
             .join(F.broadcast(sd.shop_attrs.select("shop_id", "city")), "shop_id", "left"))
    out = LV.aggregate_levels(rates, ("shopcat", "cityitem", "citycat"),
                              {"rate_mean": F.avg("item_cnt_day_avg").cast("double")})
    names = F.when(F.col("level") == "shopcat", "shop_cat").when(F.col("level") == "cityitem", "city_item") \
        .otherwise("city_cat")
    return out.select(names.alias("level"), "key1", "key2", PERIOD, "rate_mean")


def assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.assortment_counts(sd.grid, sd.inputs.items)


def new_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.new_item_counts(sd.grid, sd.first_seen, sd.inputs.items)


def catalog_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return LC.catalog_lifecycle(sd.cells, sd.inputs.items, sd.inputs.requests)


def item_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.item_month_pivot(SalesData(spark, data_dir, store=False).cells)


def level_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return LV.level_units(SalesData(spark, data_dir, store=False).cells_attr)


def level_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return LV.level_revenue(SalesData(spark, data_dir, store=False).cells_attr)


def level_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return LV.level_price_mean(SalesData(spark, data_dir, store=False).cells_attr)


def level_cell_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    out = LV.level_cell_mean(SalesData(spark, data_dir, store=False).cells_attr)
    return out.select("level", "key1", PERIOD, "units_cell_mean", "revenue_cell_mean")


def level_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return LV.level_frequency(SalesData(spark, data_dir, store=False).cells_attr)


def lagged_level_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and trailing means of units, revenue, prices, cell means and row counts of every level."""
    sd = SalesData(spark, data_dir)
    shops = sd.present("shop_id").join(F.broadcast(sd.shop_attrs.select("shop_id", "city")), "shop_id", "left")
    return LL.lagged_level_measures(sd.cells_attr, shops, sd.present("item_id").join(sd.item_cats, "item_id", "left"))


BANDS = 12


def price_band_frequency(spark: SparkSession, data_dir: str, bands: int = BANDS) -> DataFrame:
    """Grid rows per period and item-mean-price band, bands cut at exact quantiles.

    Edges are interpolated quantiles over all history grid rows (merged when equal); a
    row's band is the number of inner edges strictly below its price.
    """
    sd = SalesData(spark, data_dir)
    item_price = (sd.cells.groupBy("item_id", PERIOD)
                  .agg((F.sum("price_sum") / F.sum("target_count")).alias("x")))
    rows = (sd.grid.filter(F.col(PERIOD) <= D.LAST_HISTORY_PERIOD)
            .join(item_price, ["item_id", PERIOD], "left"))
    probs = [i / bands for i in range(bands + 1)]
    edges = sorted(set(exact_quantiles(rows, "x", probs)))
    inner = edges[1:-1]
    band = sum((F.when(F.col("x") > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0)) if inner else F.lit(0)
    return (rows.groupBy(PERIOD, band.cast("int").alias("price_band"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.col(PERIOD).cast("int"), "price_band", "rows"))


# Independent SQL (DuckDB) of the jobs above: lags as shifted self-joins, levels as one
# GROUP BY per level, lifecycle as correlated aggregates.
PERIOD_LAGS_SQL = with_clean_cells(
    "SELECT shop_id, item_id, date_block_num, target_lag_1, target_lag_2, target_lag_3, target_lag_6, "
    "target_lag_12 FROM lags")
TRAILING_MEANS_SQL = with_clean_cells(
    "SELECT shop_id, item_id, date_block_num, target_roll_3_mean, target_roll_6_mean, target_roll_12_mean FROM rolls")
LAG_RATIOS_SQL = with_clean_cells("""
SELECT shop_id, item_id, date_block_num,
  CASE WHEN target_lag_2 = 0 THEN 0.0 ELSE target_lag_1 / target_lag_2 END AS target_ratio_1_2,
  CASE WHEN target_lag_3 = 0 THEN 0.0 ELSE target_lag_2 / target_lag_3 END AS target_ratio_2_3
FROM lags
""")
PERIOD_SLICE_SQL = with_clean_cells(
    "SELECT shop_id, item_id, date_block_num, target_lag_1, target_lag_2, target_lag_3, target_lag_6, "
    "target_lag_12 FROM lags WHERE date_block_num BETWEEN 19 AND 34")
CLIP_MEASURES_SQL = with_clean_cells("""
SELECT shop_id, item_id, date_block_num, LEAST(GREATEST(target, 0), 20)::DOUBLE AS target_clipped,
       LEAST(GREATEST(target_count, 0), 20)::DOUBLE AS target_count_clipped FROM cells
""")
TRANSFORM_TARGET_SQL = with_clean_cells("""
SELECT shop_id, item_id, date_block_num, LEAST(GREATEST(target, 0), 20) AS label,
       ln(LEAST(GREATEST(target, 0), 20) + 1) AS label_log,
       LEAST(GREATEST(target, 0), 20) - LEAST(GREATEST(target_lag_3, 0), 20) AS label_diff_3
FROM lags WHERE date_block_num <= 33
""")
_LEVEL_ATTR = """
attr AS (
  SELECT c.*, i.item_category_id, sc.city FROM cells c
  LEFT JOIN catalog_items i USING (item_id)
  LEFT JOIN (
    SELECT s.shop_id,
      CASE WHEN split_part(t.translated_name, ' ', 1) LIKE '%online%' OR split_part(t.translated_name, ' ', 1) LIKE '%Online%'
           THEN 'Internet' ELSE split_part(t.translated_name, ' ', 1) END AS city
    FROM shops s LEFT JOIN (SELECT DISTINCT source_name, translated_name FROM name_translations
                            WHERE name_kind = 'shop') t ON t.source_name = s.shop_name) sc USING (shop_id)
)
"""
LEVEL_UNITS_SQL = with_clean_cells("," + _LEVEL_ATTR + """
SELECT 'shop' AS level, shop_id::VARCHAR AS key1, NULL::VARCHAR AS key2, date_block_num, SUM(target) AS units FROM attr GROUP BY ALL
UNION ALL SELECT 'item', item_id::VARCHAR, NULL, date_block_num, SUM(target) FROM attr GROUP BY ALL
UNION ALL SELECT 'cat', item_category_id::VARCHAR, NULL, date_block_num, SUM(target) FROM attr
  WHERE item_category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', city, NULL, date_block_num, SUM(target) FROM attr WHERE city IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'shopcat', shop_id::VARCHAR, item_category_id::VARCHAR, date_block_num, SUM(target) FROM attr
  WHERE item_category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'citycat', city, item_category_id::VARCHAR, date_block_num, SUM(target) FROM attr
  WHERE city IS NOT NULL AND item_category_id IS NOT NULL GROUP BY ALL
""")
LEVEL_REVENUE_SQL = with_clean_cells("," + _LEVEL_ATTR.replace("c.*", "c.*") + """,
rows_rev AS (SELECT k.*, k.item_price * k.item_cnt_day AS rev, i.item_category_id, a.city
             FROM clean k LEFT JOIN catalog_items i USING (item_id)
             LEFT JOIN (SELECT DISTINCT shop_id, city FROM attr) a USING (shop_id))
SELECT 'dateblock' AS level, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2, date_block_num, SUM(rev) AS revenue_sum
  FROM rows_rev GROUP BY ALL
UNION ALL SELECT 'shop', shop_id::VARCHAR, NULL, date_block_num, SUM(rev) FROM rows_rev GROUP BY ALL
UNION ALL SELECT 'item', item_id::VARCHAR, NULL, date_block_num, SUM(rev) FROM rows_rev GROUP BY ALL
UNION ALL SELECT 'cat', item_category_id::VARCHAR, NULL, date_block_num, SUM(rev) FROM rows_rev
  WHERE item_category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', city, NULL, date_block_num, SUM(rev) FROM rows_rev WHERE city IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'shopcat', shop_id::VARCHAR, item_category_id::VARCHAR, date_block_num, SUM(rev) FROM rows_rev
  WHERE item_category_id IS NOT NULL GROUP BY ALL
""")
LEVEL_PRICE_MEAN_SQL = with_clean_cells("," + _LEVEL_ATTR + """,
r AS (SELECT k.shop_id, k.item_id, k.date_block_num, k.item_price, i.item_category_id, a.city
      FROM clean k LEFT JOIN catalog_items i USING (item_id)
      LEFT JOIN (SELECT DISTINCT shop_id, city FROM attr) a USING (shop_id))
SELECT 'all' AS level, shop_id::VARCHAR AS key1, item_id::VARCHAR AS key2, date_block_num, AVG(item_price) AS price_mean
  FROM r GROUP BY ALL
UNION ALL SELECT 'shop', shop_id::VARCHAR, NULL, date_block_num, AVG(item_price) FROM r GROUP BY ALL
UNION ALL SELECT 'item', item_id::VARCHAR, NULL, date_block_num, AVG(item_price) FROM r GROUP BY ALL
UNION ALL SELECT 'cat', item_category_id::VARCHAR, NULL, date_block_num, AVG(item_price) FROM r
  WHERE item_category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', city, NULL, date_block_num, AVG(item_price) FROM r WHERE city IS NOT NULL GROUP BY ALL
""")
LEVEL_CELL_MEAN_SQL = with_clean_cells("," + _LEVEL_ATTR + """
SELECT 'shop' AS level, shop_id::VARCHAR AS key1, date_block_num, AVG(target) AS units_cell_mean,
       AVG(revenue) AS revenue_cell_mean FROM attr GROUP BY ALL
UNION ALL SELECT 'item', item_id::VARCHAR, date_block_num, AVG(target), AVG(revenue) FROM attr GROUP BY ALL
UNION ALL SELECT 'cat', item_category_id::VARCHAR, date_block_num, AVG(target), AVG(revenue) FROM attr
  WHERE item_category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', city, date_block_num, AVG(target), AVG(revenue) FROM attr WHERE city IS NOT NULL GROUP BY ALL
""")
LEVEL_FREQUENCY_SQL = with_clean_cells("""
r AS (SELECT k.*, i.item_category_id FROM clean k LEFT JOIN catalog_items i USING (item_id)),
tot AS (SELECT date_block_num, COUNT(*) AS n FROM r GROUP BY ALL),
g AS (
  SELECT 'shop' AS level, shop_id::VARCHAR AS level_key, date_block_num, COUNT(*) AS rows_count FROM r GROUP BY ALL
  UNION ALL SELECT 'item', item_id::VARCHAR, date_block_num, COUNT(*) FROM r GROUP BY ALL
  UNION ALL SELECT 'cat', item_category_id::VARCHAR, date_block_num, COUNT(*) FROM r
    WHERE item_category_id IS NOT NULL GROUP BY ALL)
SELECT g.level, g.level_key, g.date_block_num, g.rows_count, g.rows_count / tot.n AS rows_share
FROM g JOIN tot USING (date_block_num)
""".replace("r AS (", ", r AS (", 1))
LAGGED_LEVEL_MEASURES_SQL = with_clean_cells(""",
city_of AS (""" + SHOP_CITY_SQL + """),
placed AS (
  SELECT shop_id, item_id, date_block_num AS t, item_category_id::VARCHAR AS cat, city
  FROM grid LEFT JOIN catalog_items USING (item_id) LEFT JOIN city_of USING (shop_id)
),
member AS (
  SELECT 'dateblock' AS level, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2, shop_id, item_id, t FROM placed
  UNION ALL SELECT 'all', shop_id::VARCHAR, item_id::VARCHAR, shop_id, item_id, t FROM placed
  UNION ALL SELECT 'shop', shop_id::VARCHAR, NULL, shop_id, item_id, t FROM placed
  UNION ALL SELECT 'item', item_id::VARCHAR, NULL, shop_id, item_id, t FROM placed
  UNION ALL SELECT 'cat', cat, NULL, shop_id, item_id, t FROM placed WHERE cat IS NOT NULL
  UNION ALL SELECT 'city', city, NULL, shop_id, item_id, t FROM placed WHERE city IS NOT NULL
  UNION ALL SELECT 'shopcat', shop_id::VARCHAR, cat, shop_id, item_id, t FROM placed WHERE cat IS NOT NULL
  UNION ALL SELECT 'citycat', city, cat, shop_id, item_id, t FROM placed WHERE cat IS NOT NULL AND city IS NOT NULL
),
linked AS (
  SELECT DISTINCT level, key1, key2, m.t, m.t - g.date_block_num AS k
  FROM member m JOIN grid g ON g.shop_id = m.shop_id AND g.item_id = m.item_id AND g.date_block_num BETWEEN m.t - 12 AND m.t - 1
),
measured AS (
  SELECT 'units' AS measure, level, key1, key2, date_block_num, units AS v FROM (""" + LEVEL_UNITS_SQL + """)
  UNION ALL SELECT 'revenue_sum', level, key1, key2, date_block_num, revenue_sum FROM (""" + LEVEL_REVENUE_SQL + """)
  UNION ALL SELECT 'price_mean', level, key1, key2, date_block_num, price_mean FROM (""" + LEVEL_PRICE_MEAN_SQL + """)
  UNION ALL SELECT 'units_cell_mean', level, key1, NULL, date_block_num, units_cell_mean FROM (""" + LEVEL_CELL_MEAN_SQL + """)
  UNION ALL SELECT 'revenue_cell_mean', level, key1, NULL, date_block_num, revenue_cell_mean FROM (""" + LEVEL_CELL_MEAN_SQL + """)
  UNION ALL SELECT 'rows_count', level, level_key, NULL, date_block_num, rows_count FROM (""" + LEVEL_FREQUENCY_SQL + """)
  UNION ALL SELECT 'rows_share', level, level_key, NULL, date_block_num, rows_share FROM (""" + LEVEL_FREQUENCY_SQL + """)
),
past AS (
  SELECT measure, l.level, l.key1, l.key2, t, k, v FROM linked l JOIN measured m
    ON m.level = l.level AND m.key1 IS NOT DISTINCT FROM l.key1 AND m.key2 IS NOT DISTINCT FROM l.key2
   AND m.date_block_num = l.t - k
),
groups AS (SELECT DISTINCT measure, m.level, key1, key2, t FROM member m JOIN (SELECT DISTINCT measure, level FROM measured) USING (level))
SELECT g.measure, g.level, g.key1, g.key2, g.t AS date_block_num,
""" + ", ".join([f"COALESCE(SUM(v) FILTER (WHERE k = {k}), 0.0) AS lag_{k}" for k in (1, 2, 3, 6, 9, 12)]
                + [f"COALESCE(SUM(v) FILTER (WHERE k <= {n}), 0.0) / {n} AS mean_{n}" for n in (3, 6, 12)]) + """
FROM groups g LEFT JOIN past p ON p.measure = g.measure AND p.level = g.level AND p.t = g.t
 AND p.key1 IS NOT DISTINCT FROM g.key1 AND p.key2 IS NOT DISTINCT FROM g.key2
GROUP BY ALL
""")
FIRST_SALE_DATES_SQL = with_clean_cells("""
SELECT 'shop' AS level, shop_id, NULL::BIGINT AS item_id, MIN(first_date) AS first_date FROM cells GROUP BY shop_id
UNION ALL SELECT 'item', NULL, item_id, MIN(first_date) FROM cells GROUP BY item_id
UNION ALL SELECT 'shop_item', shop_id, item_id, MIN(first_date) FROM cells GROUP BY shop_id, item_id
""")
_SEEN = """,
seen AS (
  SELECT s.shop_id, s.item_id, s.date_block_num, i.item_category_id FROM (
    SELECT shop_id, item_id, date_block_num FROM cells UNION ALL SELECT shop_id, item_id, 34 FROM req) s
  LEFT JOIN catalog_items i USING (item_id)),
fs AS (
  SELECT 'item' AS level, NULL::BIGINT AS shop_id, item_id, NULL::INT AS item_category_id,
         MIN(date_block_num) AS first_period FROM seen GROUP BY item_id
  UNION ALL SELECT 'shop', shop_id, NULL, NULL, MIN(date_block_num) FROM seen GROUP BY shop_id
  UNION ALL SELECT 'shop_item', shop_id, item_id, NULL, MIN(date_block_num) FROM seen GROUP BY shop_id, item_id
  UNION ALL SELECT 'shop_cat', shop_id, NULL, item_category_id, MIN(date_block_num) FROM seen
    WHERE item_category_id IS NOT NULL GROUP BY shop_id, item_category_id)
"""
FIRST_SEEN_PERIOD_SQL = with_clean_cells(_SEEN + "SELECT * FROM fs")
MONTHS_SINCE_FIRST_SQL = with_clean_cells(_SEEN + """
SELECT g.shop_id, g.item_id, g.date_block_num,
  GREATEST(g.date_block_num - fi.first_period, -1) AS item_months,
  GREATEST(g.date_block_num - fsh.first_period, -1) AS shop_months,
  CASE WHEN fc.first_period IS NULL THEN 0 ELSE GREATEST(g.date_block_num - fc.first_period, -1) END AS shopcat_months
FROM grid g LEFT JOIN catalog_items i USING (item_id)
LEFT JOIN fs fi ON fi.level = 'item' AND fi.item_id = g.item_id
LEFT JOIN fs fsh ON fsh.level = 'shop' AND fsh.shop_id = g.shop_id
LEFT JOIN fs fc ON fc.level = 'shop_cat' AND fc.shop_id = g.shop_id AND fc.item_category_id = i.item_category_id
""")
_FIRST = """,
f_shop AS (SELECT shop_id, MIN(first_date) AS d FROM cells GROUP BY shop_id),
f_item AS (SELECT item_id, MIN(first_date) AS d FROM cells GROUP BY item_id),
f_pair AS (SELECT shop_id, item_id, MIN(first_date) AS d FROM cells GROUP BY shop_id, item_id),
gb AS (SELECT g.*, make_date(2013 + g.date_block_num // 12, g.date_block_num % 12 + 1, 1) AS ms FROM grid g)
"""
DAYS_SINCE_FIRST_SQL = with_clean_cells(_FIRST + """
SELECT gb.shop_id, gb.item_id, gb.date_block_num,
  GREATEST(COALESCE(date_diff('day', fs.d, gb.ms), 0), 0) AS shop_days,
  CASE WHEN GREATEST(COALESCE(date_diff('day', fi.d, gb.ms), 0), 0) = 0 THEN 9999
       ELSE date_diff('day', fi.d, gb.ms) END AS item_days,
  CASE WHEN GREATEST(COALESCE(date_diff('day', fp.d, gb.ms), 0), 0) = 0 THEN 9999
       ELSE date_diff('day', fp.d, gb.ms) END AS shop_item_days
FROM gb LEFT JOIN f_shop fs USING (shop_id) LEFT JOIN f_item fi USING (item_id)
LEFT JOIN f_pair fp USING (shop_id, item_id)
""")
DAYS_SINCE_LAST_SALE_SQL = with_clean_cells(_FIRST + """
SELECT gb.shop_id, gb.item_id, gb.date_block_num,
  COALESCE((SELECT CASE WHEN date_diff('day', MAX(c.last_date), gb.ms) > 2000 THEN 9999
                        ELSE date_diff('day', MAX(c.last_date), gb.ms) END
            FROM cells c WHERE c.shop_id = gb.shop_id AND c.item_id = gb.item_id
              AND c.date_block_num < gb.date_block_num), 9999) AS last_sale_days
FROM gb
""")
DAILY_RATE_SQL = with_clean_cells(_FIRST + """
SELECT p.shop_id, p.item_id, p.date_block_num,
  CASE WHEN p.target = 0 THEN 0.0 ELSE p.target / LEAST(
    day(last_day(make_date(2013 + p.date_block_num // 12, p.date_block_num % 12 + 1, 1))),
    date_diff('day', fs.d, last_day(make_date(2013 + p.date_block_num // 12, p.date_block_num % 12 + 1, 1))) + 1,
    date_diff('day', fi.d, last_day(make_date(2013 + p.date_block_num // 12, p.date_block_num % 12 + 1, 1))) + 1)
  END AS item_cnt_day_avg
FROM panel p LEFT JOIN f_shop fs USING (shop_id) LEFT JOIN f_item fi USING (item_id)
WHERE p.date_block_num <= 33
""")
NEW_ITEM_COUNTS_SQL = with_clean_cells(_SEEN + """,
newi AS (SELECT f.item_id, f.first_period, i.item_category_id FROM fs f LEFT JOIN catalog_items i USING (item_id)
         WHERE f.level = 'item')
SELECT g.shop_id, g.item_id, g.date_block_num,
  CASE WHEN n.first_period = g.date_block_num
       THEN (SELECT COUNT(*) FROM newi x WHERE x.first_period = g.date_block_num) ELSE 0 END AS new_items_month,
  CASE WHEN n.first_period = g.date_block_num
       THEN (SELECT COUNT(*) FROM newi x WHERE x.first_period = g.date_block_num
             AND x.item_category_id = n.item_category_id) ELSE 0 END AS new_items_cat_month
FROM grid g LEFT JOIN newi n USING (item_id)
""")
ASSORTMENT_COUNTS_SQL = with_clean_cells("""
, gi AS (SELECT DISTINCT g.date_block_num, g.item_id, i.item_category_id FROM grid g LEFT JOIN catalog_items i USING (item_id)),
al AS (SELECT date_block_num, COUNT(*) AS n FROM gi GROUP BY ALL)
SELECT 'all' AS level, NULL::VARCHAR AS level_key, date_block_num, n AS unique_items, 1.0 AS cat_share FROM al
UNION ALL
SELECT 'cat', gi.item_category_id::VARCHAR, gi.date_block_num, COUNT(*), COUNT(*) / MAX(al.n)
FROM gi JOIN al USING (date_block_num) WHERE gi.item_category_id IS NOT NULL GROUP BY gi.item_category_id, gi.date_block_num
""")
CATALOG_LIFECYCLE_SQL = with_clean_cells("""
SELECT i.item_id, MIN(c.date_block_num) AS first_period, MAX(c.date_block_num) AS last_period,
  COUNT(DISTINCT c.date_block_num) AS months_sold, COALESCE(SUM(c.target), 0) AS units,
  i.item_id IN (SELECT item_id FROM requests) AS requested,
  CASE WHEN MIN(c.date_block_num) IS NULL THEN 'never_sold' WHEN MAX(c.date_block_num) < 28 THEN 'dormant'
       ELSE 'active' END AS status
FROM catalog_items i LEFT JOIN cells c USING (item_id) GROUP BY i.item_id
""")
ITEM_MONTH_PIVOT_SQL = with_clean_cells(""",
item_period AS (
  SELECT item_id, date_block_num, SUM(target) AS units FROM cells
  WHERE date_block_num <= 33 GROUP BY item_id, date_block_num),
frame AS (
  SELECT x.item_id, p.period FROM (SELECT DISTINCT item_id FROM item_period) x
  CROSS JOIN (SELECT range AS period FROM range(0, 34)) p)
SELECT f.item_id, list(CAST(COALESCE(ip.units, 0.0) AS DOUBLE) ORDER BY f.period) AS units
FROM frame f LEFT JOIN item_period ip ON ip.item_id = f.item_id AND ip.date_block_num = f.period
GROUP BY f.item_id
""")
PRICE_BAND_FREQUENCY_SQL = with_clean_cells(""",
item_price AS (
  SELECT item_id, date_block_num, SUM(price_sum) / SUM(target_count) AS x FROM cells GROUP BY item_id, date_block_num),
hist AS (
  SELECT g.date_block_num, ip.x FROM grid g LEFT JOIN item_price ip USING (item_id, date_block_num)
  WHERE g.date_block_num <= 33),
edges AS (
  SELECT DISTINCT unnest(quantile_cont(x, [i / 12 FOR i IN range(0, 13)])) AS e FROM hist),
inner_edges AS (
  SELECT e FROM edges WHERE e > (SELECT MIN(e) FROM edges) AND e < (SELECT MAX(e) FROM edges)),
banded AS (
  SELECT h.date_block_num, (SELECT COUNT(*) FROM inner_edges ie WHERE ie.e < h.x) AS price_band FROM hist h)
SELECT CAST(date_block_num AS INT) AS date_block_num, CAST(price_band AS INT) AS price_band, COUNT(*) AS rows
FROM banded GROUP BY date_block_num, price_band
""")
FILL_FROM_GROUP_MAX_SQL = with_clean_cells(""",
item_units AS (SELECT item_id, date_block_num, SUM(target) AS u FROM cells GROUP BY item_id, date_block_num),
v AS (
  SELECT g.shop_id, g.item_id, g.date_block_num,
         CASE WHEN g1.shop_id IS NULL THEN 0 ELSE COALESCE(u1.u, 0) END AS v1,
         CASE WHEN g2.shop_id IS NULL THEN 0 ELSE COALESCE(u2.u, 0) END AS v2,
         CASE WHEN g3.shop_id IS NULL THEN 0 ELSE COALESCE(u3.u, 0) END AS v3
  FROM grid g
  LEFT JOIN grid g1 ON g1.shop_id = g.shop_id AND g1.item_id = g.item_id AND g1.date_block_num = g.date_block_num - 1
  LEFT JOIN grid g2 ON g2.shop_id = g.shop_id AND g2.item_id = g.item_id AND g2.date_block_num = g.date_block_num - 2
  LEFT JOIN grid g3 ON g3.shop_id = g.shop_id AND g3.item_id = g.item_id AND g3.date_block_num = g.date_block_num - 3
  LEFT JOIN item_units u1 ON u1.item_id = g.item_id AND u1.date_block_num = g.date_block_num - 1
  LEFT JOIN item_units u2 ON u2.item_id = g.item_id AND u2.date_block_num = g.date_block_num - 2
  LEFT JOIN item_units u3 ON u3.item_id = g.item_id AND u3.date_block_num = g.date_block_num - 3),
mx AS (SELECT item_id, date_block_num, MAX(v1) AS m1, MAX(v2) AS m2, MAX(v3) AS m3 FROM v
       GROUP BY item_id, date_block_num)
SELECT v.shop_id, v.item_id, v.date_block_num,
       CAST(CASE WHEN v1 <> 0 THEN v1 WHEN m1 <> 0 THEN m1 ELSE 0 END AS DOUBLE) AS item_units_lag_1,
       CAST(CASE WHEN v2 <> 0 THEN v2 WHEN m2 <> 0 THEN m2 ELSE 0 END AS DOUBLE) AS item_units_lag_2,
       CAST(CASE WHEN v3 <> 0 THEN v3 WHEN m3 <> 0 THEN m3 ELSE 0 END AS DOUBLE) AS item_units_lag_3
FROM v JOIN mx USING (item_id, date_block_num)
""")
DAILY_RATE_MEANS_SQL = "WITH rates AS (" + DAILY_RATE_SQL + "), city AS (" + SHOP_CITY_SQL + """),
r AS (SELECT r.*, i.item_category_id, c.city FROM rates r LEFT JOIN catalog_items i USING (item_id)
      LEFT JOIN city c USING (shop_id))
SELECT 'shop_cat' AS level, CAST(shop_id AS VARCHAR) AS key1, CAST(item_category_id AS VARCHAR) AS key2,
       CAST(date_block_num AS INT) AS date_block_num, AVG(item_cnt_day_avg) AS rate_mean
FROM r WHERE item_category_id IS NOT NULL GROUP BY shop_id, item_category_id, date_block_num
UNION ALL
SELECT 'city_item', city, CAST(item_id AS VARCHAR), CAST(date_block_num AS INT), AVG(item_cnt_day_avg)
FROM r WHERE city IS NOT NULL GROUP BY city, item_id, date_block_num
UNION ALL
SELECT 'city_cat', city, CAST(item_category_id AS VARCHAR), CAST(date_block_num AS INT), AVG(item_cnt_day_avg)
FROM r WHERE city IS NOT NULL AND item_category_id IS NOT NULL GROUP BY city, item_category_id, date_block_num
"""
