"""Grid cells made from their items' rows."""

import re

from pyspark.sql import functions as F

from tillcast.operators import cells as C
from tillcast.operators import temporal as TP
from tillcast.operators.grid_series import grid_pairs, item_level_lags, lag_panel


def test_lags_equal_windows_over_the_grid_and_need_none(spark):
    """Pairs with gaps, a pair that never sold, an item that is only asked for and a shop that closed."""
    sold = [(1, 7, 0, 2.0), (1, 7, 3, 5.0), (1, 7, 33, 1.0), (2, 7, 1, 4.0), (2, 8, 3, 3.0), (3, 8, 2, 6.0), (2, 8, 32, 9.0)]
    cells = spark.createDataFrame(sold, "shop_id long, item_id long, date_block_num int, target double")
    requests = spark.createDataFrame([(1, 7), (2, 9), (4, 8)], "shop_id long, item_id long")
    found = lag_panel(cells, requests)
    panel = C.target_panel(C.dense_grid(cells, requests), cells)
    wanted = TP.trailing_means(TP.period_lags(panel))
    rounded = lambda df: sorted(tuple(r) for r in df.select(*C.CELL, *[
        F.round(c, 9) for c in df.columns if c not in C.CELL]).collect())
    assert found.columns == wanted.columns and rounded(found) == rounded(wanted)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_item_lags_fill_new_pairs_from_the_items_other_pairs(spark):
    """Shop 2 opens in period 1 and shop 3 in period 2, so the item's units before that come from shop 1."""
    sold = [(1, 7, 0, 2.0), (1, 7, 1, 5.0), (2, 7, 1, 1.0), (3, 7, 2, 4.0), (1, 8, 2, 3.0), (2, 8, 2, 6.0)]
    cells = spark.createDataFrame(sold, "shop_id long, item_id long, date_block_num int, target double")
    requests = spark.createDataFrame([(4, 7)], "shop_id long, item_id long")
    found = item_level_lags(cells, requests, C.item_periods(cells), (1, 2))
    assert {tuple(r) for r in found.collect()} == {
        (1, 7, 0, 0.0, 0.0), (1, 7, 1, 2.0, 0.0), (2, 7, 1, 2.0, 0.0),
        *((shop, 7, 2, 6.0, 2.0) for shop in (1, 2, 3)), *((shop, 8, 2, 0.0, 0.0) for shop in (1, 2, 3)), (4, 7, 34, 0.0, 0.0)}
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_pasts_are_dealt_out_once(spark):
    """Neither requested items nor facts of items make Spark shuffle the collected pasts."""
    cells = spark.createDataFrame([(1, 7, 0, 2.0), (2, 8, 1, 3.0)], "shop_id long, item_id long, date_block_num int, target double")
    requests = spark.createDataFrame([(1, 9)], "shop_id long, item_id long")
    facts = spark.createDataFrame([(7, 70), (9, 90)], "item_id long, fact int")
    pairs = grid_pairs(cells, requests, facts=facts)
    assert {(r.shop_id, r.item_id, r.fact, *r["_months"]) for r in pairs.collect() if r["_months"]} == {
        (1, 7, 70, 0), (2, 8, None, 1), (1, 9, 90, 34)}
    plan = pairs._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "_pasts" in plan
    assert not re.search(r"\) Exchange\s*\nInput \[\d+\]: \[[^\n]*_pasts", plan)
