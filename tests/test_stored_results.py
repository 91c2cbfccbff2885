"""Stored tables in a session whose overwrite mode is left at Spark's default."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.feature import VectorAssembler

from tillcast.functions.text import common_subsequence
from tillcast.operators.models import after_rounds
from tillcast.session import stage_dir
from tillcast.sources.sinks import load_predictions, save_predictions


@pytest.fixture
def plain(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield spark
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_saving_one_model_keeps_the_others(plain, tmp_path):
    path = str(tmp_path / "predictions")
    for model_id, prediction in ((0, 1.0), (1, 2.0), (1, 3.0)):
        save_predictions(plain.createDataFrame([(model_id, prediction)], "model_id int, prediction double"), path)
    found = {(r["model_id"], r["prediction"]) for r in load_predictions(plain, path).collect()}
    assert found == {(0, 1.0), (1, 3.0)}


def test_stages_of_two_data_folders_are_apart(spark):
    assert stage_dir(spark, "stage", "/data/a/") == stage_dir(spark, "stage", "/data/a") != stage_dir(spark, "stage", "/data/b")


def test_first_trees_are_the_model_of_fewer_rounds(spark):
    rows = spark.range(400).selectExpr("cast(id % 17 as double) x", "cast(id % 5 as double) y", "sin(id % 17) * (id % 5) label")
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows).coalesce(1)
    learner = lambda rounds: GBTRegressor(maxIter=rounds, maxDepth=3, subsamplingRate=0.8, seed=5)
    few = {(r["x"], r["y"]): r["prediction"] for r in learner(3).fit(data).transform(data).collect()}
    again = after_rounds(learner(7).fit(data), data, {1: 3, 2: 7}, "model_id").where("model_id = 1").collect()
    assert all(r["prediction"] == pytest.approx(few[r["x"], r["y"]]) for r in again)


def test_common_subsequence():
    assert [common_subsequence(*pair) for pair in (("abcbdab", "bdcaba"), ("", "x"), ("same", "same"), ("ab", "cd"))] \
        == [4, 0, 4, 0]
