"""Model matrices, fits, walk-forward backtests and their metrics, on Spark ML.

Fits are distributed Spark ML jobs; the only driver-side loop is over backtest folds and
parameter sets, and only metrics and coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip, finite_or_zero
from tillcast.operators.cells import CELL, PERIOD

# Boosted-tree presets. Spark's trees grow by depth and have no leaf penalty, so these are
# the nearest settings to the leaf-wise learners the recipes were tuned with.
PRESETS = {
    "backtest": dict(maxDepth=9, minInstancesPerNode=20, subsamplingRate=0.6, stepSize=0.04, maxIter=100, seed=128),
    "final_fast": dict(maxDepth=9, minInstancesPerNode=20, subsamplingRate=0.75, featureSubsetStrategy="0.75",
                       stepSize=0.04, maxIter=100, seed=128),
    "final_slow": dict(maxDepth=9, minInstancesPerNode=20, subsamplingRate=0.75, featureSubsetStrategy="0.75",
                       stepSize=0.004, maxIter=1000, seed=128),
    "depth7": dict(maxDepth=7, stepSize=0.05, subsamplingRate=0.6, maxIter=100, seed=128),
    "column_sampled": dict(maxDepth=7, stepSize=0.04, subsamplingRate=0.6, featureSubsetStrategy="0.6",
                           maxIter=100, seed=128),
    # Fewer, faster-learning rounds: backtests fit it once for every scored period.
    "quick": dict(maxDepth=5, minInstancesPerNode=20, subsamplingRate=0.8, stepSize=0.2, maxIter=20, seed=128),
}


# Trees choose among this many thresholds of a number, and split nominal features of up to as many values.
MOST_BINS = 128


def assemble(df: DataFrame, features, out: str = "features", nominal: Mapping[str, int] | None = None) -> DataFrame:
    """Feature vector of finite numbers (nulls and non-finite values become 0).

    ``nominal`` names features that are codes from 0 and how many codes each has. Trees split these
    into sets of codes; an unknown code (null or -1) is a value of its own. A feature with more codes
    than trees can tell apart stays a number.
    """
    tmp = [f"_feature_{i}" for i in range(len(features))]
    sizes = {f: n + 1 for f, n in (nominal or {}).items() if n < MOST_BINS}

    def value(name: str, feature: str):
        if feature not in sizes:
            return finite_or_zero(feature).alias(name)
        code = (F.coalesce(F.col(feature), F.lit(-1)) + 1).cast("double")
        return code.alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": max(2, sizes[feature])}})

    clean = df.select("*", *map(value, tmp, features))
    return VectorAssembler(inputCols=tmp, outputCol=out).transform(clean).drop(*tmp)


def merge_equal(rows: DataFrame, features, label: str = "label", weight: str = "weight") -> DataFrame:
    """Each distinct combination of ``features`` and ``label`` once, with its number of rows as ``weight``.

    A fit with these weights is that of all rows. Monthly units are small whole numbers and mostly 0, so
    few rows remain however large the grid is.
    """
    return rows.groupBy(*features, label).agg(F.count("*").cast("double").alias(weight))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over one partition per executor core.

    Tree learners make one pass over their input per tree level; adaptive execution may have
    merged a small frame into very few partitions, which would leave cores idle on every pass.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def time_split(frame: DataFrame, t: int) -> tuple[DataFrame, DataFrame]:
    """Train on periods before ``t`` and score period ``t``."""
    return frame.filter(F.col(PERIOD) < t), frame.filter(F.col(PERIOD) == t)


def boosted(preset: str | dict = "quick", **overrides) -> GBTRegressor:
    params = dict(PRESETS[preset]) if isinstance(preset, str) else dict(preset)
    params = {"maxBins": MOST_BINS} | params | overrides
    return GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                        lossType="squared", **params)


def after_rounds(model, data: DataFrame, rounds: dict, name: str) -> DataFrame:
    """Predictions of a boosted model after fewer rounds: one copy of ``data`` per entry of
    ``rounds``, which maps an id (column ``name``) to a number of trees.

    Boosting adds trees one after the other, so its first k are the model of k rounds.
    """
    kept, parts = data.columns, []
    for i, tree in enumerate(model.trees):
        data = tree.setFeaturesCol("features").setPredictionCol(f"_tree_{i}").transform(data)
        parts.append(F.col(f"_tree_{i}") * float(model.treeWeights[i]))
    each = F.array(*(F.struct(F.lit(key).alias(name), sum(parts[1:k], parts[0]).alias("prediction"))
                     for key, k in rounds.items()))
    return data.select(*kept, F.explode(each).alias("_each")).select(*kept, "_each.*")


def linear() -> LinearRegression:
    """Ordinary least squares with intercept, solved by distributed normal equations."""
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")


def coefficients(model, names) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, model.coefficients)]


def score_frame(pred: DataFrame, label: str = "label", prediction: str = "prediction", by=()) -> DataFrame:
    """rows, RMSE and R-squared per group in one aggregate; R-squared is null when the
    labels do not vary."""
    e = F.col(label) - F.col(prediction)
    agg = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(e * e).alias("_sse"), F.sum(label).alias("_sy"),
        F.sum(F.col(label) * F.col(label)).alias("_syy"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("rows")
    return agg.select(*by, "rows", F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"),
                      F.when(sst > 1e-9, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def invert_target(pred: DataFrame, mode: str, base_col: str | None = None, col: str = "prediction") -> DataFrame:
    """Undo a label transform, then clip: ``log`` -> e^q - 1; ``diff`` -> d + clipped base."""
    c = F.col(col)
    if mode == "log":
        c = F.expm1(c)
    elif mode == "diff":
        c = c + clip(base_col)
    return pred.withColumn(col, clip(c))


def zero_items(pred: DataFrame, items: DataFrame, col: str = "prediction") -> DataFrame:
    """Force ``col`` to 0 for rows whose item is in ``items``."""
    flagged = items.select("item_id").distinct().withColumn("_z", F.lit(True))
    return (pred.join(flagged, "item_id", "left")
            .withColumn(col, F.when(F.col("_z"), F.lit(0.0)).otherwise(F.col(col))).drop("_z"))


def walk_forward(frame: DataFrame, features, estimator_factory: Callable, periods, dormant_at: Callable,
                 parallelism: int = 2, keep=(), nominal: Mapping[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Expanding-window backtest.

    For each scored period t: fit on periods before t, predict t, clip to [0, 20] and
    zero items dormant at t. ``frame`` must hold ``label`` (null where unknown) and the
    features, all from strictly earlier periods. Folds run ``parallelism`` at a time as
    concurrent Spark jobs. Returns (per-cell predictions of every fold, metrics per
    period and split).
    """
    data = assemble(frame, features, nominal=nominal)

    def fold(t):
        train, test = time_split(data, t)
        model = estimator_factory().fit(train.filter(F.col("label").isNotNull()))
        dormant = dormant_at(t)
        cols = [*CELL, "label", *keep]
        valid = zero_items(invert_target(model.transform(test), "none").select(*cols, "prediction"), dormant)
        fitted = invert_target(model.transform(train.filter(F.col("label").isNotNull())), "none")
        metrics = (score_frame(valid).withColumn("split", F.lit("valid"))
                   .unionByName(score_frame(fitted).withColumn("split", F.lit("train")))
                   .withColumn(PERIOD, F.lit(t).cast("int")))
        return valid.withColumn("fold", F.lit(t).cast("int")), metrics

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(fold, list(periods)))
    preds = results[0][0]
    metrics = results[0][1]
    for p, m in results[1:]:
        preds = preds.unionByName(p)
        metrics = metrics.unionByName(m)
    return preds, metrics


def tree_nodes(model_path: str, spark) -> DataFrame:
    """Nodes of a saved tree ensemble as a table: tree, node, split feature, threshold or the codes
    that go left (-1: unknown), gain, prediction, children and tree weight."""
    data = spark.read.parquet(f"{model_path}/data")
    meta = spark.read.parquet(f"{model_path}/treesMetadata").select(
        F.col("_1").alias("treeID"), F.col("_3").alias("weights"))
    n = F.col("nodeData")
    is_set, values = n.split.numCategories >= 0, n.split.leftCategoriesOrThreshold
    return (data.join(meta, "treeID", "left").select(
        F.col("treeID").cast("int").alias("tree_id"), n.id.cast("int").alias("node_id"),
        (n.leftChild < 0).alias("is_leaf"),
        F.when(n.leftChild >= 0, n.split.featureIndex).cast("int").alias("feature_index"),
        F.when((n.leftChild >= 0) & ~is_set, F.get(values, 0)).alias("threshold"),
        F.when((n.leftChild >= 0) & is_set, F.transform(values, lambda v: v.cast("int") - 1)).alias("left_codes"),
        F.when(n.leftChild >= 0, n.gain).alias("gain"), n.prediction.alias("prediction"),
        n.impurity.alias("impurity"), n.rawCount.alias("rows"),
        F.when(n.leftChild >= 0, n.leftChild).cast("int").alias("left_child"),
        F.when(n.rightChild >= 0, n.rightChild).cast("int").alias("right_child"),
        F.col("weights").alias("tree_weight")))
