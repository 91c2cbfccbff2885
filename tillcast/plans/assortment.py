"""Features of the month's assortment: name groups, artists, categories and price bands.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import assortment as AS
from tillcast.operators import catalog as CT
from tillcast.operators import price_bands as PB
from tillcast.operators.cells import CELL, PERIOD
from tillcast.operators.joins import join_shop_lists
from tillcast.plans.context import SalesData, materialize, with_clean_cells
from tillcast.plans.features import BANDS

BAND_LAGS = (1, 2, 3, 6, 9, 12)


def price_band_lags(spark: SparkSession, data_dir: str, bands: int = BANDS, lags=BAND_LAGS) -> DataFrame:
    """How many grid cells lay in the price band of the cell's item 1 to 12 months before."""
    sd = SalesData(spark, data_dir)
    # Stored once, so that a price can't differ in its last digit from the edge it became.
    prices = materialize(PB.item_prices(sd.cells))
    rows = PB.band_rows(prices, PB.fit_edges(prices, bands))
    shops = sd.present("shop_id")
    lagged = PB.band_row_lags(rows, sd.present("item_id"), shops, lags)
    return join_shop_lists(lagged, shops).select(*CELL, *[f"band_rows_lag_{k}" for k in lags])


def name_group_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued item and month, the items and new items with its name group and with its artist."""
    sd = SalesData(spark, data_dir)
    labels = (sd.item_cats.join(CT.group_adjacent_names(sd.inputs.items), "item_id")
              .join(CT.artist_labels(sd.inputs.items).withColumnRenamed("artist_name_or_first_word", "artist"), "item_id"))
    rows = materialize(AS.mark_new(sd.present("item_id")).join(labels, "item_id"))
    kinds = [f"{name}_{kind}" for kind in ("items", "cat_items") for name in ("group", "artist")]
    return AS.label_assortment(rows, {"item_name_group": "group", "artist": "artist"}).select(
        "item_id", PERIOD, "item_name_group", "artist", *kinds, *[f"new_{kind}" for kind in kinds])


def assortment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell, its category's share of the month's items and its name group's share of the new ones."""
    sd = SalesData(spark, data_dir)
    labels = sd.item_cats.join(CT.group_adjacent_names(sd.inputs.items), "item_id")
    rows = materialize(AS.mark_new(sd.present("item_id")).join(labels, "item_id", "left"))
    return join_shop_lists(AS.assortment_shares(rows), sd.present("shop_id")).select(
        *CELL, "item_name_group", "cat_items_proportion", "name_group_new_proportion_month")


# Independent DuckDB statements. The last two also read a view ``labels`` of each item's name group and
# artist, which SQL can't derive.
PRICE_BAND_LAGS_SQL = with_clean_cells(""",
prices AS MATERIALIZED (
  SELECT item_id, date_block_num, SUM(price_sum) / SUM(target_count) AS x FROM cells GROUP BY ALL),
hist AS (SELECT g.item_id, g.date_block_num, p.x FROM grid g JOIN prices p USING (item_id, date_block_num)),
edges AS MATERIALIZED (
  SELECT DISTINCT unnest(quantile_cont(x, [i / 12 FOR i IN range(0, 13)])) AS e FROM hist),
banded AS (
  SELECT item_id, date_block_num, (SELECT COUNT(*) FROM edges WHERE e < x AND e > (SELECT MIN(e) FROM edges)
                                   AND e < (SELECT MAX(e) FROM edges)) AS band FROM prices),
sizes AS (SELECT date_block_num, band, COUNT(*) AS n FROM hist JOIN banded USING (item_id, date_block_num) GROUP BY ALL),
v AS (
  SELECT g.shop_id, g.item_id, g.date_block_num, k.k, COALESCE(s.n, 0) AS n
  FROM grid g CROSS JOIN (SELECT unnest([1, 2, 3, 6, 9, 12]) AS k) k
  LEFT JOIN grid o ON o.shop_id = g.shop_id AND o.item_id = g.item_id AND o.date_block_num = g.date_block_num - k.k
  LEFT JOIN banded b ON b.item_id = o.item_id AND b.date_block_num = o.date_block_num
  LEFT JOIN sizes s ON s.date_block_num = b.date_block_num AND s.band = b.band),
filled AS (
  SELECT shop_id, item_id, date_block_num, k,
         CASE WHEN n <> 0 THEN n ELSE MAX(n) OVER (PARTITION BY item_id, date_block_num, k) END AS n FROM v)
SELECT shop_id, item_id, date_block_num, """ + ", ".join(
    f"CAST(MAX(n) FILTER (WHERE k = {k}) AS BIGINT) AS band_rows_lag_{k}" for k in BAND_LAGS) + """
FROM filled GROUP BY shop_id, item_id, date_block_num
""")
_ITEM_MONTHS = """,
gi AS (SELECT DISTINCT item_id, date_block_num FROM grid),
known AS (
  SELECT gi.*, i.item_category_id AS cat, l.item_name_group, l.artist,
         gi.date_block_num = (SELECT MIN(f.date_block_num) FROM gi f WHERE f.item_id = gi.item_id) AS is_new
  FROM gi LEFT JOIN catalog_items i USING (item_id) LEFT JOIN labels l USING (item_id))
"""
_SHARING = {"group_items": "o.item_name_group = k.item_name_group", "artist_items": "o.artist = k.artist",
            "group_cat_items": "o.item_name_group = k.item_name_group AND o.cat = k.cat",
            "artist_cat_items": "o.artist = k.artist AND o.cat = k.cat"}
NAME_GROUP_ASSORTMENT_SQL = with_clean_cells(
    _ITEM_MONTHS + "SELECT k.item_id, k.date_block_num, k.item_name_group, k.artist, "
    + ", ".join(f"COUNT(*) FILTER (WHERE {same}) AS {name}" for name, same in _SHARING.items()) + ", "
    + ", ".join(f"COUNT(*) FILTER (WHERE k.is_new AND o.is_new AND {same}) AS new_{name}"
                for name, same in _SHARING.items())
    + """ FROM known k JOIN known o ON o.date_block_num = k.date_block_num
      AND (o.item_name_group = k.item_name_group OR o.artist = k.artist)
    WHERE k.cat IS NOT NULL GROUP BY k.item_id, k.date_block_num, k.item_name_group, k.artist""")
ASSORTMENT_SHARES_SQL = with_clean_cells(_ITEM_MONTHS + """,
whole AS (SELECT date_block_num, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_new) AS n_new FROM known GROUP BY ALL),
cats AS (SELECT date_block_num, cat, COUNT(*) AS n FROM known GROUP BY ALL),
groups AS (SELECT date_block_num, item_name_group, COUNT(*) AS n FROM known WHERE is_new GROUP BY ALL)
SELECT g.shop_id, g.item_id, g.date_block_num, k.item_name_group,
       COALESCE(c.n / w.n, 0) AS cat_items_proportion,
       CASE WHEN k.is_new THEN COALESCE(s.n / w.n_new, 0) ELSE 0 END AS name_group_new_proportion_month
FROM grid g JOIN known k USING (item_id, date_block_num) JOIN whole w USING (date_block_num)
LEFT JOIN cats c ON c.date_block_num = g.date_block_num AND c.cat = k.cat
LEFT JOIN groups s ON s.date_block_num = g.date_block_num AND s.item_name_group = k.item_name_group
""")
