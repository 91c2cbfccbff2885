"""Jobs on past months against independent DuckDB statements."""

import os

import pytest

from sql_comparison import assert_same_rows, data_root, duck_for
from tillcast.plans import features as FE
from tillcast.plans import history as HI


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_point_in_time_backtest(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(HI.point_in_time_backtest(spark, path), duck_for(path), HI.POINT_IN_TIME_BACKTEST_SQL)


def test_lagged_level_measures(spark, sf0001):
    assert_same_rows(FE.lagged_level_measures(spark, sf0001), duck_for(sf0001), FE.LAGGED_LEVEL_MEASURES_SQL)
