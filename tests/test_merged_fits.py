"""Fits on merged rows and forecasts scored together."""

import pytest
from pyspark.sql import functions as F

from tillcast.operators import models as M


@pytest.fixture(scope="module")
def rows(spark):
    """1,200 rows of which 24 differ."""
    n = F.col("id")
    return spark.range(1200).select((n % 4).cast("double").alias("a"), (n % 3).cast("double").alias("b"),
                                    F.when(n % 8 < 3, n % 4 * 2.0).otherwise(n % 3 * 1.0).alias("label"))


def test_a_fit_of_merged_rows_is_that_of_all_rows(rows):
    merged = M.merge_equal(rows, ["a", "b"])
    assert merged.count() <= 24 and merged.agg(F.sum("weight")).first()[0] == 1200
    every, few = M.assemble(rows, ["a", "b"]), M.assemble(merged, ["a", "b"])
    plain, weighted = M.linear().fit(every), M.linear().setWeightCol("weight").fit(few)
    assert [*weighted.coefficients, weighted.intercept] == pytest.approx([*plain.coefficients, plain.intercept])
    trees = dict(maxIter=5, maxDepth=3, seed=1)
    plain, weighted = M.boosted(trees).fit(every), M.boosted(trees).setWeightCol("weight").fit(few)
    values = lambda model: [r[0] for r in model.transform(few).orderBy("a", "b", "label").select("prediction").collect()]
    assert values(weighted) == pytest.approx(values(plain))
