"""Sketch estimates against exact answers within their stated error, least-squares fits
against numpy, and the stated properties of the learned forecasts."""

import math
import os

import numpy as np
import pytest

from sql_comparison import data_root, duck_for
from tillcast.operators import models as M
from tillcast.plans import reports as RP
from tillcast.plans.context import with_clean_cells

EXACT_DISTINCT = with_clean_cells("""
SELECT shop_id, date_block_num, COUNT(DISTINCT item_id) AS n FROM clean GROUP BY shop_id, date_block_num
""")
CATEGORY_PRICES = with_clean_cells("""
SELECT i.item_category_id, c.item_price FROM clean c JOIN catalog_items i USING (item_id)
""")
ITEM_SHARES = with_clean_cells(""",
per_item AS (SELECT date_block_num, item_id, COUNT(*) AS n FROM clean WHERE date_block_num <= 33
             GROUP BY date_block_num, item_id),
totals AS (SELECT date_block_num, SUM(n) AS total FROM per_item GROUP BY date_block_num)
SELECT date_block_num, item_id, n / total AS share FROM per_item JOIN totals USING (date_block_num)
""")
LINEAR_ROWS = with_clean_cells("""
SELECT LEAST(GREATEST(target, 0), 20) AS label, target_lag_1, target_lag_2, target_lag_3, target_lag_6, target_lag_12
FROM lags WHERE date_block_num <= 33
""")

FOLDERS = ["sf0.01", "odd"]


def folder_path(folder):
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_items_within_error(spark, folder):
    path = folder_path(folder)
    exact = {(r[0], r[1]): r[2] for r in duck_for(path).execute(EXACT_DISTINCT).fetchall()}
    got = {(r["shop_id"], r["date_block_num"]): r["approx_items"]
           for r in RP.approx_distinct_items(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] > 0
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_price_quantiles_within_rank_error(spark, folder):
    path = folder_path(folder)
    pdf = duck_for(path).execute(CATEGORY_PRICES).df()
    prices = {cat: np.sort(g.item_price.to_numpy()) for cat, g in pdf.groupby("item_category_id")}
    got = {r["item_category_id"]: r for r in RP.approx_price_quantiles(spark, path).collect()}
    assert set(got) == set(prices)
    for cat, sorted_prices in prices.items():
        n = len(sorted_prices)
        assert got[cat]["rows"] == n
        for col, q in (("price_p50", 0.5), ("price_p90", 0.9)):
            v = got[cat][col]
            positions = np.nonzero(sorted_prices == v)[0]
            assert len(positions) > 0, (cat, col, v)
            target = q * n
            nearest = min(abs(p - target) for p in positions)
            assert nearest <= 0.01 * n + 1, (cat, col, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_items_within_error(spark, folder):
    path = folder_path(folder)
    true = {(r[0], r[1]): r[2] for r in duck_for(path).execute(ITEM_SHARES).fetchall()}
    got = {(r["date_block_num"], r["item_id"]): r["share"] for r in RP.approx_heavy_items(spark, path).collect()}
    for key, share in true.items():
        if share >= 0.011:
            assert key in got, key
        if key in got:
            assert share >= 0.009, key
            assert abs(got[key] - share) <= 0.001, key
    assert set(got) <= set(true)


def test_score_frame_example(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0), (4.0, 3.0)], "label double, prediction double")
    row = M.score_frame(df).collect()[0]
    assert math.isclose(row["rmse"], math.sqrt(2 / 3), rel_tol=1e-9)
    assert math.isclose(row["r2"], 0.75, rel_tol=1e-9)


def _lstsq(y, x):
    design = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    return coef, design
