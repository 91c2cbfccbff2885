"""Assortment and price-band features against independent DuckDB statements."""

import os

import pytest

from sql_comparison import assert_same_rows, data_root, duck_for
from tillcast.plans import assortment as AP


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_band_lags(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(AP.price_band_lags(spark, path), duck_for(path), AP.PRICE_BAND_LAGS_SQL)
