"""Catalogue text jobs; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import catalog as CT
from tillcast.sources.tables import read_table


def _items(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "catalog_items")


def clean_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.clean_item_names(_items(spark, data_dir))


def extract_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.extract_artist(_items(spark, data_dir))


def first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.first_words(_items(spark, data_dir))


def artist_or_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.artist_or_first_word(_items(spark, data_dir))


def name_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.name_tfidf(_items(spark, data_dir))


def group_adjacent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.group_adjacent_names(_items(spark, data_dir))


def one_hot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.one_hot_categories(_items(spark, data_dir), read_table(spark, data_dir, "categories"))


# Independent SQL (DuckDB) of the one-hot job, over tables registered under their names.
ONE_HOT_ATTRIBUTES_SQL = """
WITH cats AS (SELECT item_category_id, ROW_NUMBER() OVER (ORDER BY item_category_id) - 1 AS pos FROM categories),
width AS (SELECT COUNT(*) - 1 AS n FROM categories),
placed AS (SELECT i.item_id, c.pos FROM catalog_items i LEFT JOIN cats c USING (item_category_id))
SELECT p.item_id, CAST([CASE WHEN p.pos = k THEN 1 ELSE 0 END FOR k IN range(0, w.n)] AS INT[]) AS cat_onehot
FROM placed p CROSS JOIN width w
"""
CLEAN_ITEM_NAMES_SQL = r"""
SELECT item_id, clean_name, CAST(length(item_name) AS INT) AS name_length, CAST(length(clean_name) AS INT) AS clean_length
FROM (SELECT item_id, item_name,
             lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(item_name,
               '\[[^\]]*\]', '', 'g'), '\([^)]*\)', '', 'g'), '[^A-Za-zА-Яа-я0-9 ]', '', 'g'), '\s{2,}', ' ', 'g'))
               AS clean_name
      FROM catalog_items)
"""
