"""Declared schemas of the raw input tables; nothing is inferred."""

from pyspark.sql import types as T

SALES_DAILY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CATALOG_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category_id", T.IntegerType()),
])

CATEGORIES = T.StructType([
    T.StructField("item_category_id", T.IntegerType()),
    T.StructField("item_category_name", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

CITY_SIZES = T.StructType([
    T.StructField("trans_city", T.StringType()),
    T.StructField("city_size", T.DoubleType()),
])

WORK_CALENDAR = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("mdays", T.IntegerType()),
    T.StructField("wdays", T.IntegerType()),
])

NAME_TRANSLATIONS = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("translated_name", T.StringType()),
    T.StructField("name_kind", T.StringType()),
])

INPUT_SCHEMAS = {
    "sales_daily": SALES_DAILY,
    "catalog_items": CATALOG_ITEMS,
    "categories": CATEGORIES,
    "shops": SHOPS,
    "requests": REQUESTS,
    "city_sizes": CITY_SIZES,
    "work_calendar": WORK_CALENDAR,
    "name_translations": NAME_TRANSLATIONS,
}

# Monthly cell table maintained by the batch merge and the streaming ingest.
CELL_TABLE = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("date_block_num", T.IntegerType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("target_count", T.LongType()),
    T.StructField("item_rate_month", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampType()),
])
