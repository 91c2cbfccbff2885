"""Preparation jobs: reading, validating, cleaning and enriching the raw tables.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import parse_sale_date, period_of
from tillcast.operators import cleaning as CL
from tillcast.operators import dimensions as DM
from tillcast.operators import lifecycle as LC
from tillcast.operators.cells import CELL, PERIOD
from tillcast.operators.cells import monthly_cells as cell_table
from tillcast.plans.context import SalesData, with_clean_cells
from tillcast.session import stage_dir
from tillcast.sources import ingest
from tillcast.sources.narrow import compare_columns, narrow_columns
from tillcast.sources.sinks import load_stage, save_stage
from tillcast.sources.tables import input_report, load_inputs

SALES = CL.SALES_COLUMNS


def read_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_report(spark, data_dir)


def ingest_sales_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_sales_files(spark, os.path.join(data_dir, "sales_daily.parquet"),
                                     out_dir or stage_dir(spark, "ingested_sales", data_dir))


def _sales(spark, data_dir) -> DataFrame:
    return load_inputs(spark, data_dir).sales


def add_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.add_revenue(_sales(spark, data_dir).select(*SALES))


def canonicalize_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.canonicalize_shops(_sales(spark, data_dir).select(*SALES))


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.filter_outliers(_sales(spark, data_dir).select(*SALES))


def exclude_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.exclude_shops(_sales(spark, data_dir).select(*SALES))


def drop_nonpositive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.drop_nonpositive_cells(_sales(spark, data_dir).select(*SALES))


def sanitize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.sanitize_numbers(_sales(spark, data_dir).select(*SALES))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    out = DM.enrich_sales(inp.sales.select(*SALES), inp.items, inp.categories, inp.shops)
    return out.select(*SALES, "item_name", "item_category_id", "item_category_name", "shop_name")


def restrict_to_requested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return CL.restrict_to_requested_categories(inp.sales.select(*SALES), inp.items, inp.requests)


def append_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return CL.append_horizon(CL.filter_outliers(inp.sales), inp.requests)


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = parse_sale_date("date")
    p = period_of(d)
    return _sales(spark, data_dir).select(
        "shop_id", "item_id", "date_block_num", d.alias("sale_date"), p.alias("period"),
        F.coalesce(p == F.col("date_block_num"), F.lit(False)).alias("period_matches"))


def attach_city_size(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.attach_city_size(inp.shops, inp.translations, inp.city_sizes)


def attach_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.period_calendar(spark, load_inputs(spark, data_dir).calendar)


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.month_bounds(LC.periods_through_forecast(load_inputs(spark, data_dir).sales))


def translate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.translate_names(inp.items, inp.translations)


def untranslated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.untranslated_names(inp.sales, inp.items, inp.translations)


def broad_category(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.broad_categories(inp.categories, inp.translations)


def broad_item(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.broad_items(inp.items, inp.translations)


def shop_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.shop_types(load_inputs(spark, data_dir).shops)


def shop_city(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return DM.shop_cities(inp.shops, inp.translations)


def translation_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Translated dimensions with their labels, stored for later stages, plus the list of
    sold item names still missing from the dictionary (stored beside them)."""
    inp = load_inputs(spark, data_dir)
    base = out_dir or stage_dir(spark, "translation_stage", data_dir)
    stage = DM.translation_stage(inp.items, inp.categories, inp.shops, inp.translations)
    save_stage(stage, os.path.join(base, "dimensions"), partition_by=("entity",))
    (DM.untranslated_names(inp.sales, inp.items, inp.translations)
     .write.mode("overwrite").parquet(os.path.join(base, "untranslated")))
    stored = load_stage(spark, os.path.join(base, "dimensions"))
    return stored.select("entity", "entity_id", "source_name", "translated_name", "label")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    city = DM.encode_labels(DM.shop_cities(inp.shops, inp.translations), "city", "shop_id", "city")
    cat = DM.encode_labels(DM.broad_categories(inp.categories, inp.translations), "broad_cat",
                           "item_category_id", "broad_cat")
    return city.unionByName(cat)


def map_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.category_taxonomy(load_inputs(spark, data_dir).categories)


def preprocess_rows(sd: SalesData) -> DataFrame:
    """Clean rows with revenue, category, city, city size and calendar attached.

    City sizes are restricted to cities of shops that remain in the clean rows. The shop
    and period attributes are small dimensions (bounded by shops and periods) and are
    broadcast; the item category join is left to adaptive execution.
    """
    inp = sd.inputs
    rows = sd.clean_rows
    live_shops = sd.cells.select("shop_id").distinct()
    cities = DM.shop_cities(inp.shops, inp.translations)
    live_cities = cities.join(live_shops, "shop_id", "left_semi")
    shop_attr = cities.join(DM.city_sizes_for(live_cities, inp.city_sizes), "city", "left")
    return (rows.join(sd.item_cats, "item_id", "left")
            .join(F.broadcast(shop_attr), "shop_id", "left")
            .join(F.broadcast(sd.calendar), PERIOD, "left")
            .select(parse_sale_date("date").alias("date"), F.col(PERIOD).cast("int"), "shop_id", "item_id",
                    "item_price", "item_cnt_day", (F.col("item_price") * F.col("item_cnt_day")).alias("revenue"),
                    "item_category_id", "city", "city_size", "mdays", "hdays"))


def preprocess_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned and enriched daily rows, stored partitioned by period and read back."""
    sd = SalesData(spark, data_dir)
    path = out_dir or stage_dir(spark, "preprocessed_sales", data_dir)
    df = preprocess_rows(sd)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PERIOD).parquet(path)
    stored = load_stage(spark, path)
    return stored.select("date", F.col(PERIOD).cast("int"), "shop_id", "item_id", "item_price", "item_cnt_day",
                         "revenue", "item_category_id", "city", "city_size", "mdays", "hdays")


def narrow_types(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The preprocessed sales stored in 32-bit columns, and per column how many rows that changed."""
    sales = preprocess_sales(spark, data_dir)
    path = save_stage(narrow_columns(sales), out_dir or stage_dir(spark, "narrow_sales", data_dir), partition_by=())
    return compare_columns(sales, load_stage(spark, path))


def observed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (period, shop, city, city size, days, non-working days) tuples of the clean rows.

    The attributes depend only on shop and period, so the distinct (period, shop) pairs of
    the cell table are enriched instead of deduplicating every row.
    """
    sd = SalesData(spark, data_dir, store=False)
    inp = sd.inputs
    shops_p = sd.cells.select(PERIOD, "shop_id").distinct()
    cities = DM.shop_cities(inp.shops, inp.translations)
    live_cities = cities.join(shops_p.select("shop_id"), "shop_id", "left_semi")
    shop_attr = cities.join(DM.city_sizes_for(live_cities, inp.city_sizes), "city", "left")
    return (shops_p.join(F.broadcast(shop_attr), "shop_id", "left")
            .join(F.broadcast(sd.calendar), PERIOD, "left")
            .select(F.col(PERIOD).cast("int"), "shop_id", "city", "city_size", "mdays", "hdays"))


def monthly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_table(SalesData(spark, data_dir, store=False).cells)


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    sd = SalesData(spark, data_dir, store=False)
    return sd.grid.select(*CELL)


# Independent SQL (DuckDB) of the jobs above, over tables registered under their names.
_SALES_COLS = "date, date_block_num, shop_id, item_id, item_price, item_cnt_day"
_CANON = "CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END"

ADD_REVENUE_SQL = f"SELECT {_SALES_COLS}, item_price * item_cnt_day AS revenue FROM sales_daily"
CANONICALIZE_SHOPS_SQL = (f"SELECT date, date_block_num, {_CANON} AS shop_id, item_id, item_price, item_cnt_day "
                          "FROM sales_daily")
FILTER_OUTLIERS_SQL = (f"SELECT {_SALES_COLS} FROM sales_daily WHERE item_price > 0 AND item_price < 51000 "
                       "AND item_cnt_day <= 1000")
EXCLUDE_SHOPS_SQL = f"SELECT {_SALES_COLS} FROM sales_daily WHERE shop_id NOT IN (9, 20)"
DROP_NONPOSITIVE_CELLS_SQL = f"""
SELECT {_SALES_COLS} FROM sales_daily s
WHERE item_cnt_day IS NOT NULL AND (shop_id, item_id, date_block_num) IN (
  SELECT (shop_id, item_id, date_block_num) FROM sales_daily WHERE item_cnt_day IS NOT NULL
  GROUP BY shop_id, item_id, date_block_num HAVING SUM(item_cnt_day) > 0)
"""
SANITIZE_NUMBERS_SQL = f"""
SELECT date, date_block_num, shop_id, item_id,
  CASE WHEN item_price IS NULL OR isnan(item_price) OR isinf(item_price) THEN 0.0 ELSE item_price END AS item_price,
  CASE WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) OR isinf(item_cnt_day) THEN 0.0 ELSE item_cnt_day END
    AS item_cnt_day
FROM sales_daily
"""
ENRICH_SALES_SQL = f"""
SELECT s.date, s.date_block_num, s.shop_id, s.item_id, s.item_price, s.item_cnt_day, i.item_name,
       i.item_category_id, c.item_category_name, h.shop_name
FROM sales_daily s LEFT JOIN catalog_items i USING (item_id)
LEFT JOIN categories c ON c.item_category_id = i.item_category_id LEFT JOIN shops h USING (shop_id)
"""
RESTRICT_TO_REQUESTED_CATEGORIES_SQL = f"""
SELECT {_SALES_COLS} FROM sales_daily WHERE item_id IN (
  SELECT item_id FROM catalog_items WHERE item_category_id IN (
    SELECT i.item_category_id FROM catalog_items i WHERE i.item_id IN (SELECT item_id FROM requests)))
"""
APPEND_HORIZON_SQL = """
SELECT date_block_num, shop_id, item_id, item_price, item_cnt_day, false AS is_horizon, NULL::BIGINT AS ID
FROM sales_daily WHERE item_price > 0 AND item_price < 51000 AND item_cnt_day <= 1000
UNION ALL
SELECT 34, shop_id, item_id, 0.01, 0.0, true, ID FROM requests
"""
SHOP_CITY_SQL = """
SELECT s.shop_id,
  CASE WHEN split_part(t.translated_name, ' ', 1) LIKE '%online%' OR split_part(t.translated_name, ' ', 1) LIKE '%Online%'
       THEN 'Internet' ELSE split_part(t.translated_name, ' ', 1) END AS city
FROM shops s LEFT JOIN (SELECT DISTINCT source_name, translated_name FROM name_translations
                        WHERE name_kind = 'shop') t ON t.source_name = s.shop_name
"""
BROAD_CATEGORY_SQL = """
SELECT c.item_category_id, split_part(t.translated_name, '-', 1) AS broad_cat
FROM categories c LEFT JOIN (SELECT DISTINCT source_name, translated_name FROM name_translations
                             WHERE name_kind = 'category') t ON t.source_name = c.item_category_name
"""
TRANSLATE_NAMES_SQL = """
SELECT i.item_id, i.item_name, t.translated_name AS trans_item
FROM catalog_items i LEFT JOIN (SELECT DISTINCT source_name, translated_name FROM name_translations
                                WHERE name_kind = 'item') t ON t.source_name = i.item_name
"""
BROAD_ITEM_SQL = """
SELECT i.item_id,
  replace(CASE WHEN strpos(t.translated_name, ' ') = 0 THEN t.translated_name
          ELSE split_part(t.translated_name, ' ', 1) || ' ' || split_part(t.translated_name, ' ', 2) END, ',', ' ')
  AS broad_item
FROM catalog_items i LEFT JOIN (SELECT DISTINCT source_name, translated_name FROM name_translations
                                WHERE name_kind = 'item') t ON t.source_name = i.item_name
"""
UNTRANSLATED_NAMES_SQL = """
SELECT DISTINCT item_name FROM catalog_items
WHERE item_id IN (SELECT item_id FROM sales_daily)
  AND item_name NOT IN (SELECT source_name FROM name_translations WHERE name_kind = 'item')
"""
ATTACH_CALENDAR_SQL = """
SELECT p AS date_block_num, w.mdays, w.mdays - w.wdays AS hdays
FROM (SELECT unnest(range(0, 35)) AS p) ps
LEFT JOIN (SELECT DISTINCT year, month, mdays, wdays FROM work_calendar) w
  ON w.year = 2013 + p // 12 AND w.month = p % 12 + 1
"""
MONTH_BOUNDS_SQL = """
SELECT p AS date_block_num, make_date(2013 + p // 12, p % 12 + 1, 1) AS month_start,
       last_day(make_date(2013 + p // 12, p % 12 + 1, 1)) AS month_end,
       day(last_day(make_date(2013 + p // 12, p % 12 + 1, 1))) AS month_days,
       p % 12 + 1 AS month, 12 - p % 12 AS seasonal
FROM (SELECT unnest(range(0, 35)) AS p) ps
"""
PARSE_SALE_DATES_SQL = """
SELECT shop_id, item_id, date_block_num, try_strptime(date, '%d.%m.%Y')::DATE AS sale_date,
  (year(try_strptime(date, '%d.%m.%Y')) - 2013) * 12 + month(try_strptime(date, '%d.%m.%Y')) - 1 AS period,
  COALESCE((year(try_strptime(date, '%d.%m.%Y')) - 2013) * 12 + month(try_strptime(date, '%d.%m.%Y')) - 1
           = date_block_num, false) AS period_matches
FROM sales_daily
"""
MONTHLY_CELLS_SQL = with_clean_cells(
    "SELECT shop_id, item_id, date_block_num, target, target_count, item_rate_month FROM cells")
DENSE_GRID_SQL = with_clean_cells("SELECT shop_id, item_id, date_block_num FROM grid")
READ_INPUTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ["sales_daily", "catalog_items", "categories", "shops", "requests", "city_sizes", "work_calendar",
              "name_translations"])
ENCODE_LABELS_SQL = "WITH city AS (" + SHOP_CITY_SQL + "), bcat AS (" + BROAD_CATEGORY_SQL + """),
vals AS (
  SELECT 'city' AS attribute, CAST(shop_id AS VARCHAR) AS entity_key, city AS value FROM city
  UNION ALL SELECT 'broad_cat', CAST(item_category_id AS VARCHAR), broad_cat FROM bcat),
codes AS (
  SELECT attribute, value, CAST(ROW_NUMBER() OVER (PARTITION BY attribute ORDER BY value) - 1 AS INT) AS code
  FROM (SELECT DISTINCT attribute, value FROM vals WHERE value IS NOT NULL))
SELECT v.attribute, v.entity_key, v.value, COALESCE(c.code, -1) AS code
FROM vals v LEFT JOIN codes c USING (attribute, value)
"""
ATTACH_CITY_SIZE_SQL = "WITH city AS (" + SHOP_CITY_SQL + """),
kept AS (
  SELECT replace(trans_city, ' ', '') AS name, city_size FROM city_sizes
  WHERE replace(trans_city, ' ', '') IN (SELECT city FROM city WHERE city IS NOT NULL)),
filled AS (SELECT name, COALESCE(city_size, (SELECT AVG(city_size) FROM kept)) AS city_size FROM kept)
SELECT c.shop_id, c.city, f.city_size FROM city c LEFT JOIN filled f ON f.name = c.city
"""
PREPROCESS_SALES_SQL = with_clean_cells(""",
city AS (""" + SHOP_CITY_SQL + """),
out_cities AS (SELECT DISTINCT c.city FROM clean cl JOIN city c USING (shop_id) WHERE c.city IS NOT NULL),
sized AS (
  SELECT replace(trans_city, ' ', '') AS name, city_size FROM city_sizes
  WHERE replace(trans_city, ' ', '') IN (SELECT city FROM out_cities)),
filled AS (SELECT name, COALESCE(city_size, (SELECT AVG(city_size) FROM sized)) AS city_size FROM sized),
cal AS (""" + ATTACH_CALENDAR_SQL + """)
SELECT CAST(strptime(cl.date, '%d.%m.%Y') AS DATE) AS date, CAST(cl.date_block_num AS INT) AS date_block_num,
       cl.shop_id, cl.item_id, cl.item_price, cl.item_cnt_day, cl.item_price * cl.item_cnt_day AS revenue,
       i.item_category_id, c.city, f.city_size, cal.mdays, cal.hdays
FROM clean cl LEFT JOIN catalog_items i USING (item_id) LEFT JOIN city c USING (shop_id)
LEFT JOIN filled f ON f.name = c.city LEFT JOIN cal USING (date_block_num)
""")
OBSERVED_ATTRIBUTES_SQL = ("SELECT DISTINCT date_block_num, shop_id, city, city_size, mdays, hdays FROM ("
                           + PREPROCESS_SALES_SQL + ")")
_NARROW = {"date": "date", "date_block_num": "int", "shop_id": "int", "item_id": "int", "item_price": "float",
           "item_cnt_day": "float", "revenue": "float", "item_category_id": "int", "city": "string",
           "city_size": "float", "mdays": "int", "hdays": "int"}
NARROW_TYPES_SQL = "WITH sales AS MATERIALIZED (" + PREPROCESS_SALES_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS stored_type, COUNT(*) AS rows, "
    + (f"COUNT(*) FILTER (WHERE CAST(CAST({name} AS FLOAT) AS DOUBLE) <> {name})" if kind == "float" else "0")
    + " AS changed_rows FROM sales" for name, kind in _NARROW.items())
SHOP_TYPE_SQL = r"""
SELECT shop_id, CASE
  WHEN contains(clean, 'мтрц') THEN 'мтрц' WHEN contains(clean, 'трц') THEN 'трц'
  WHEN contains(clean, 'трк') THEN 'трк' WHEN contains(clean, 'тц') THEN 'тц'
  WHEN contains(clean, 'тк') THEN 'тк' ELSE 'NO_DATA' END AS shop_type
FROM (SELECT shop_id, trim(regexp_replace(regexp_replace(lower(shop_name), '[^\p{L}\p{Nd}_\s]', '', 'g'),
                                          '\p{Nd}', '', 'g')) AS clean FROM shops)
"""
TRANSLATION_STAGE_SQL = "WITH bi AS (" + BROAD_ITEM_SQL + "), bc AS (" + BROAD_CATEGORY_SQL + "), st AS (" + \
    SHOP_TYPE_SQL + """),
tr AS (SELECT DISTINCT name_kind, source_name, translated_name FROM name_translations)
SELECT 'item' AS entity, i.item_id AS entity_id, i.item_name AS source_name, t.translated_name, bi.broad_item AS label
FROM catalog_items i LEFT JOIN tr t ON t.name_kind = 'item' AND t.source_name = i.item_name LEFT JOIN bi USING (item_id)
UNION ALL
SELECT 'category', CAST(c.item_category_id AS BIGINT), c.item_category_name, t.translated_name, bc.broad_cat
FROM categories c LEFT JOIN tr t ON t.name_kind = 'category' AND t.source_name = c.item_category_name
LEFT JOIN bc USING (item_category_id)
UNION ALL
SELECT 'shop', s.shop_id, s.shop_name, t.translated_name, st.shop_type
FROM shops s LEFT JOIN tr t ON t.name_kind = 'shop' AND t.source_name = s.shop_name LEFT JOIN st USING (shop_id)
"""
INGEST_SALES_FILES_SQL = """
WITH parsed AS (SELECT *, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS d FROM sales_daily)
SELECT d AS date, CAST(date_block_num AS INT) AS date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM parsed
WHERE d IS NOT NULL AND date_block_num = (year(d) - 2013) * 12 + month(d) - 1 AND date_block_num BETWEEN 0 AND 33
  AND item_price IS NOT NULL AND item_price > 0 AND item_price < 51000
  AND item_cnt_day IS NOT NULL AND item_cnt_day <= 1000
"""
