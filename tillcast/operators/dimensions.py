"""Dimension attributes: translations, shop city and type, category groups, calendar.

Derived once per dimension row and joined to facts afterwards, so text work scales with
the catalogue, not with the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast import defaults as D
from tillcast.functions import text as TX
from tillcast.functions.calendar import period_month, period_year


def dictionary(translations: DataFrame, kind: str) -> DataFrame:
    """Source-to-translation lookup for one kind, unique on ``source_name``.

    Repeated entries are identical, so grouping keeps one and no join can multiply rows.
    """
    return (translations.filter(F.col("name_kind") == kind)
            .groupBy("source_name").agg(F.min("translated_name").alias("translated_name")))


def translate_names(items: DataFrame, translations: DataFrame) -> DataFrame:
    """Each catalogue item with ``trans_item``, null when the dictionary lacks its name."""
    lookup = dictionary(translations, "item").withColumnRenamed("source_name", "item_name")
    return items.join(lookup, "item_name", "left").select(
        "item_id", "item_name", F.col("translated_name").alias("trans_item"))


def untranslated_names(sales: DataFrame, items: DataFrame, translations: DataFrame) -> DataFrame:
    """Distinct names of sold catalogue items that the item dictionary does not cover."""
    sold = items.join(sales.select("item_id").distinct(), "item_id", "left_semi")
    known = dictionary(translations, "item").select(F.col("source_name").alias("item_name"))
    return sold.select("item_name").distinct().join(known, "item_name", "left_anti")


def shop_cities(shops: DataFrame, translations: DataFrame) -> DataFrame:
    """Each shop's city: the first token of its translated name."""
    lookup = dictionary(translations, "shop").withColumnRenamed("source_name", "shop_name")
    return (shops.join(lookup, "shop_name", "left")
            .select("shop_id", TX.city_from_name("translated_name").alias("city")))


def shop_types(shops: DataFrame) -> DataFrame:
    """Each shop's mall type from the keyword in its untranslated name."""
    return shops.select("shop_id", TX.shop_type("shop_name").alias("shop_type"))


def broad_categories(categories: DataFrame, translations: DataFrame) -> DataFrame:
    """Each category's broad group: its translated name up to the first '-'."""
    lookup = dictionary(translations, "category").withColumnRenamed("source_name", "item_category_name")
    return (categories.join(lookup, "item_category_name", "left")
            .select("item_category_id", TX.broad_category("translated_name").alias("broad_cat")))


def broad_items(items: DataFrame, translations: DataFrame) -> DataFrame:
    """Each item's broad label: the first two words of its translated name."""
    return translate_names(items, translations).select(
        "item_id", TX.broad_item("trans_item").alias("broad_item"))


def translation_stage(items: DataFrame, categories: DataFrame, shops: DataFrame,
                      translations: DataFrame) -> DataFrame:
    """Every item, category and shop with its translation and derived label."""
    item_d = dictionary(translations, "item")
    cat_d = dictionary(translations, "category")
    shop_d = dictionary(translations, "shop")
    it = (items.join(item_d, items.item_name == item_d.source_name, "left")
          .select(F.lit("item").alias("entity"), F.col("item_id").cast("long").alias("entity_id"),
                  F.col("item_name").alias("source_name"), "translated_name",
                  TX.broad_item("translated_name").alias("label")))
    ct = (categories.join(cat_d, categories.item_category_name == cat_d.source_name, "left")
          .select(F.lit("category").alias("entity"), F.col("item_category_id").cast("long").alias("entity_id"),
                  F.col("item_category_name").alias("source_name"), "translated_name",
                  TX.broad_category("translated_name").alias("label")))
    sh = (shops.join(shop_d, shops.shop_name == shop_d.source_name, "left")
          .select(F.lit("shop").alias("entity"), F.col("shop_id").cast("long").alias("entity_id"),
                  F.col("shop_name").alias("source_name"), "translated_name",
                  TX.shop_type("shop_name").alias("label")))
    return it.unionByName(ct).unionByName(sh)


def city_sizes_for(cities: DataFrame, city_sizes: DataFrame) -> DataFrame:
    """Population lookup restricted to the given cities.

    Spaces are removed from the lookup names, rows are kept where the name equals one of
    ``cities``, and null sizes take the mean of the kept non-null sizes. The lookup is a
    small dimension, so its mean is a window over the whole (tiny) table.
    """
    seen = cities.select("city").where(F.col("city").isNotNull()).distinct()
    kept = (city_sizes.select(F.regexp_replace("trans_city", " ", "").alias("city"), "city_size")
            .join(seen, "city", "left_semi"))
    mean = F.avg("city_size").over(Window.partitionBy())
    filled = kept.select("city", F.coalesce(F.col("city_size"), mean).alias("city_size"))
    return filled.groupBy("city").agg(F.max("city_size").alias("city_size"))


def attach_city_size(shops: DataFrame, translations: DataFrame, city_sizes: DataFrame) -> DataFrame:
    """Each shop with its city and the city's population."""
    sc = shop_cities(shops, translations)
    return sc.join(city_sizes_for(sc, city_sizes), "city", "left").select("shop_id", "city", "city_size")


def period_calendar(spark: SparkSession, calendar: DataFrame, last_period: int = D.HORIZON_PERIOD,
                    origin_year: int = D.ORIGIN_YEAR) -> DataFrame:
    """Days and non-working days of periods 0..last_period; missing months give nulls."""
    periods = spark.range(0, last_period + 1).select(F.col("id").cast("int").alias("date_block_num"))
    periods = periods.withColumns({"year": period_year("date_block_num", origin_year),
                                   "month": period_month("date_block_num")})
    cal = calendar.select("year", "month", "mdays", "wdays").distinct()
    return (periods.join(F.broadcast(cal), ["year", "month"], "left")
            .select("date_block_num", F.col("mdays").cast("int"),
                    (F.col("mdays") - F.col("wdays")).cast("int").alias("hdays")))


def enrich_sales(sales: DataFrame, items: DataFrame, categories: DataFrame, shops: DataFrame) -> DataFrame:
    """Attach item, category and shop attributes; unique dimension keys never multiply rows."""
    return (sales.join(items, "item_id", "left")
            .join(categories, "item_category_id", "left")
            .join(shops, "shop_id", "left"))


def encode_labels(values: DataFrame, attribute: str, key_col: str, value_col: str) -> DataFrame:
    """Dense codes from 0 in ascending code-point order of the distinct non-null values;
    null is -1. ``values`` is a dimension (one row per entity)."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    codes = distinct.select(value_col, (F.dense_rank().over(Window.orderBy(value_col)) - 1).alias("code"))
    return (values.join(codes, value_col, "left")
            .select(F.lit(attribute).alias("attribute"), F.col(key_col).cast("string").alias("entity_key"),
                    F.col(value_col).alias("value"), F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("code")))


def category_taxonomy(categories: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Supercategory and platform of every category.

    ``mapping`` is a hand-made table (item_category_id, supercategory, platform). Without
    one, the supercategory is the trimmed group before the first '-' of the category name
    and the platform the trimmed subgroup after it with trailing numbers removed; both get
    dense integer ids in name order.
    """
    if mapping is None:
        name = F.col("item_category_name")
        group = F.trim(F.substring_index(name, "-", 1))
        sub = F.when(name.contains("-"), F.trim(F.regexp_replace(F.substring_index(name, "-", -1), r"\s*\d+\s*$", "")))
        mapping = categories.select("item_category_id", group.alias("supercategory"),
                                    F.coalesce(sub, group).alias("platform"))
    sup = Window.orderBy("supercategory")
    plat = Window.orderBy("platform")
    return mapping.select(
        "item_category_id", "supercategory", "platform",
        (F.dense_rank().over(sup) - 1).cast("int").alias("supercategory_id"),
        (F.dense_rank().over(plat) - 1).cast("int").alias("platform_id"))
