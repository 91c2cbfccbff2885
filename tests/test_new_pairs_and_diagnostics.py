"""Forecasts for new pairs, narrow storage and diagnostics against independent DuckDB statements."""

import os

import pytest

from sql_comparison import assert_same_rows, data_root, duck_for
from tillcast.plans import diagnostics as DG
from tillcast.plans import forecasting as FC
from tillcast.plans import preparation as PR
from tillcast.sources.narrow import compare_columns, narrow_columns

CASES = {"cold_start_forecast": (FC.cold_start_forecast, FC.COLD_START_FORECAST_SQL),
         "narrow_types": (PR.narrow_types, PR.NARROW_TYPES_SQL),
         "error_by_segment": (DG.error_by_segment, DG.ERROR_BY_SEGMENT_SQL),
         "price_elasticity": (DG.price_elasticity, DG.PRICE_ELASTICITY_SQL)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(name, folder, spark):
    job, sql = CASES[name]
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_narrow_storage_keeps_large_keys_and_counts_repeats(spark, tmp_path):
    nan = float("nan")
    rows = [(2**31, 5, 0.5, "a"), (1, 5, 0.1, None), (1, None, 0.1, None), (2, -2**31, nan, "b"), (3, 5, None, "b")]
    table = spark.createDataFrame(rows, "key long, small long, price double, label string")
    narrow_columns(table).write.parquet(str(tmp_path / "narrow"))
    got = compare_columns(table, spark.read.parquet(str(tmp_path / "narrow"))).collect()
    assert sorted(map(tuple, got)) == [("key", "bigint", 5, 0), ("label", "string", 5, 0), ("price", "float", 5, 2),
                                       ("small", "int", 5, 0)]
    empty = table.limit(0)
    assert {tuple(r)[2:] for r in compare_columns(empty, narrow_columns(empty)).collect()} == {(0, 0)}
