"""Shared intermediate tables of one data folder.

``SalesData`` builds each intermediate once, on first use: the cleaned cell table, the
dense grid, the target panel and the dimension attributes. Tables that many later steps
read are stored in the session's shared folder, which cuts their lineage so that a lost
executor recomputes from the stored copy, not from the raw sales.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.operators import cells as C
from tillcast.operators import cleaning as CL
from tillcast.operators import dimensions as DM
from tillcast.operators import grid_series as GS
from tillcast.operators import lifecycle as LC
from tillcast.session import stage_dir
from tillcast.sources.tables import Inputs, load_inputs


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's shared folder and read it back, which cuts its lineage.

    Parquet takes a small part of the room of a checkpoint, whose rows are neither packed nor compressed.
    """
    path = stage_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SalesData:
    """Lazily derived tables of the forecasting domain for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, inputs: Inputs | None = None,
                 store: bool = True):
        self.spark = spark
        self.inputs = inputs if inputs is not None else load_inputs(spark, data_dir)
        self.store = store

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.store else df

    # --- raw and cleaned facts -------------------------------------------------------
    @property
    def sales(self) -> DataFrame:
        return self.inputs.sales

    @cached_property
    def requests(self) -> DataFrame:
        """Requests with canonical shop ids."""
        return CL.mapped_requests(self.inputs.requests)

    @cached_property
    def clean_rows(self) -> DataFrame:
        """Daily rows after outlier, shop and non-positive-cell cleaning (repeats kept)."""
        return CL.clean_rows(self.sales)

    @cached_property
    def cells(self) -> DataFrame:
        """Clean monthly cells with all measures (see ``cell_measures``)."""
        return self._keep(C.cell_measures(self.sales))

    # --- dimensions ----------------------------------------------------------------
    @cached_property
    def shop_attrs(self) -> DataFrame:
        """shop_id, city, city_size, shop_type."""
        inp = self.inputs
        return (DM.attach_city_size(inp.shops, inp.translations, inp.city_sizes)
                .join(DM.shop_types(inp.shops), "shop_id", "left"))

    @cached_property
    def item_cats(self) -> DataFrame:
        return self.inputs.items.select("item_id", "item_category_id")

    @cached_property
    def cells_attr(self) -> DataFrame:
        """Cells with the item's category and the shop's city (a small broadcast side)."""
        shops = self.shop_attrs.select("shop_id", "city")
        return (self.cells.join(self.item_cats, "item_id", "left")
                .join(F.broadcast(shops), "shop_id", "left"))

    @cached_property
    def bounds(self) -> DataFrame:
        return LC.month_bounds(self.spark.range(D.HORIZON_PERIOD + 1).select(F.col("id").cast("int").alias(C.PERIOD)))

    @cached_property
    def calendar(self) -> DataFrame:
        return DM.period_calendar(self.spark, self.inputs.calendar)

    # --- grid and panel -----------------------------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        return C.dense_grid(self.cells, self.requests)

    def present(self, column: str) -> DataFrame:
        """Each shop or item (``column``) with the periods in which the grid has it, the horizon included."""
        asked = self.requests.select(column, F.lit(D.HORIZON_PERIOD).alias(C.PERIOD))
        return self.cells.select(column, C.PERIOD).unionByName(asked).distinct()

    @cached_property
    def panel(self) -> DataFrame:
        """Grid cells with ``target`` (0 where absent and for the horizon)."""
        return self.lag_panel.select(*C.CELL, "target")

    @cached_property
    def lag_panel(self) -> DataFrame:
        """Panel with target lags 1, 2, 3, 6, 12 and trailing means over 3, 6, 12 months."""
        return GS.lag_panel(self.cells, self.requests)

    @cached_property
    def first_dates(self) -> DataFrame:
        return LC.first_sale_dates(self.cells)

    @cached_property
    def first_seen(self) -> DataFrame:
        return LC.first_seen_period(self.cells, self.requests, self.inputs.items)

    def dormant(self, as_of: int, lookback: int = D.DORMANT_LOOKBACK) -> DataFrame:
        return LC.dormant_at(self.cells, as_of, lookback)


# Independent SQL (DuckDB) of the clean cell table, the dense grid and the target panel,
# written as plain joins and self-joins, to check the Spark plans against. Statements
# that use it start with ``WITH`` + this text + ``,``.
CLEAN_CELLS_SQL = """
kept AS (
  SELECT date, date_block_num,
         CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END AS shop_id,
         item_id, item_price, item_cnt_day
  FROM sales_daily
  WHERE item_price IS NOT NULL AND item_cnt_day IS NOT NULL
    AND item_price > 0 AND item_price < 51000 AND item_cnt_day <= 1000
),
outlets AS (SELECT * FROM kept WHERE shop_id NOT IN (9, 20)),
positive AS (
  SELECT shop_id, item_id, date_block_num FROM outlets
  GROUP BY shop_id, item_id, date_block_num HAVING SUM(item_cnt_day) > 0
),
clean AS (SELECT o.* FROM outlets o JOIN positive USING (shop_id, item_id, date_block_num)),
cells AS (
  SELECT shop_id, item_id, date_block_num, SUM(item_cnt_day) AS target, COUNT(*) AS target_count,
         COUNT(*) FILTER (WHERE item_cnt_day > 0) AS item_rate_month,
         SUM(item_price) AS price_sum, SUM(item_price * item_cnt_day) AS revenue,
         MIN(strptime(date, '%d.%m.%Y')::DATE) AS first_date, MAX(strptime(date, '%d.%m.%Y')::DATE) AS last_date
  FROM clean GROUP BY shop_id, item_id, date_block_num
),
req AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END AS shop_id,
         item_id FROM requests
),
grid AS (
  SELECT s.shop_id, i.item_id, s.date_block_num
  FROM (SELECT DISTINCT date_block_num, shop_id FROM cells) s
  JOIN (SELECT DISTINCT date_block_num, item_id FROM cells) i USING (date_block_num)
  UNION ALL
  SELECT s.shop_id, i.item_id, 34 AS date_block_num
  FROM (SELECT DISTINCT shop_id FROM req) s, (SELECT DISTINCT item_id FROM req) i
),
panel AS (
  SELECT g.shop_id, g.item_id, g.date_block_num, COALESCE(c.target, 0.0) AS target
  FROM grid g LEFT JOIN cells c USING (shop_id, item_id, date_block_num)
),
lags AS (
  SELECT p.shop_id, p.item_id, p.date_block_num, p.target,
         COALESCE(l1.target, 0.0) AS target_lag_1, COALESCE(l2.target, 0.0) AS target_lag_2,
         COALESCE(l3.target, 0.0) AS target_lag_3, COALESCE(l6.target, 0.0) AS target_lag_6,
         COALESCE(l12.target, 0.0) AS target_lag_12
  FROM panel p
  LEFT JOIN panel l1 ON l1.shop_id = p.shop_id AND l1.item_id = p.item_id AND l1.date_block_num = p.date_block_num - 1
  LEFT JOIN panel l2 ON l2.shop_id = p.shop_id AND l2.item_id = p.item_id AND l2.date_block_num = p.date_block_num - 2
  LEFT JOIN panel l3 ON l3.shop_id = p.shop_id AND l3.item_id = p.item_id AND l3.date_block_num = p.date_block_num - 3
  LEFT JOIN panel l6 ON l6.shop_id = p.shop_id AND l6.item_id = p.item_id AND l6.date_block_num = p.date_block_num - 6
  LEFT JOIN panel l12 ON l12.shop_id = p.shop_id AND l12.item_id = p.item_id AND l12.date_block_num = p.date_block_num - 12
),
rolls AS (
  SELECT p.shop_id, p.item_id, p.date_block_num,
         COALESCE(SUM(h.target) FILTER (WHERE h.date_block_num >= p.date_block_num - 3), 0) / 3.0 AS target_roll_3_mean,
         COALESCE(SUM(h.target) FILTER (WHERE h.date_block_num >= p.date_block_num - 6), 0) / 6.0 AS target_roll_6_mean,
         COALESCE(SUM(h.target), 0) / 12.0 AS target_roll_12_mean
  FROM panel p LEFT JOIN cells h
    ON h.shop_id = p.shop_id AND h.item_id = p.item_id
   AND h.date_block_num BETWEEN p.date_block_num - 12 AND p.date_block_num - 1
  GROUP BY p.shop_id, p.item_id, p.date_block_num
),
item_act AS (SELECT DISTINCT item_id, date_block_num FROM cells),
dormant AS (
  SELECT t.as_of, a.item_id FROM (SELECT unnest(range(28, 35)) AS as_of) t
  JOIN item_act a ON a.date_block_num < t.as_of
  GROUP BY t.as_of, a.item_id HAVING MAX(a.date_block_num) < t.as_of - 6
)
"""


def with_clean_cells(select_sql: str) -> str:
    """A full statement over the shared CTEs above."""
    return "WITH " + CLEAN_CELLS_SQL + select_sql
