"""Demand plan and dormancy report against independent DuckDB statements."""

import os

import pytest

from sql_comparison import assert_same_rows, data_root, duck_for
from tillcast.plans import planning as PL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dormancy_lookbacks(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(PL.dormancy_lookbacks(spark, path), duck_for(path), PL.DORMANCY_LOOKBACKS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_demand_plan(spark, folder):
    """Cities are checked against the shops' rows, which the statement covers."""
    path = os.path.join(data_root(), folder)
    plan = PL.demand_plan(spark, path).cache()
    assert_same_rows(plan.where("level <> 'city'"), duck_for(path), PL.DEMAND_PLAN_SQL)
    cities, total = (plan.where(f"level = '{level}'").groupBy().sum("requests", "forecast_units").first()
                     for level in ("city", "total"))
    assert cities[0] == total[0] and cities[1] == pytest.approx(total[1])
