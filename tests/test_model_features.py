"""What models may read: no feature depends on the units of its own month or of later ones."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from tillcast.operators import models as M
from tillcast.plans.context import SalesData

KEYS = ["shop_id", "item_id", "date_block_num"]
PERIOD = 30


def features_at(sd: SalesData, build) -> dict:
    """The features of the month's cells, rounded, by cell."""
    frame = build(sd).where(F.col("date_block_num") == PERIOD)
    names = [c for c in frame.columns if c not in [*KEYS, "label", "target"]]
    values = [F.round(F.col(c).cast("double"), 6) for c in names]
    return {tuple(r[k] for k in KEYS): dict(zip(names, r["found"])) for r in
            frame.select(*KEYS, F.array(*values).alias("found")).collect()}


def test_nominal_features_are_split_as_sets(spark, tmp_path):
    """Kinds 1 and 3 sell 9, the others and the unknown ones nothing; one split of a set tells them apart."""
    rows = [(i % 5 if i % 7 else None, float(i % 3), 9.0 if i % 7 and i % 5 in (1, 3) else 0.0) for i in range(700)]
    data = M.assemble(spark.createDataFrame(rows, "kind int, size double, label double"), ["size", "kind"], nominal={"kind": 5})
    model = M.boosted({"maxDepth": 1, "maxIter": 1, "seed": 1}).fit(data)
    assert model.transform(data).where("abs(prediction - label) > 1e-6").count() == 0
    model.write().save(str(tmp_path / "model"))
    split = M.tree_nodes(str(tmp_path / "model"), spark).where("NOT is_leaf").collect()
    assert len(split) == 1 and split[0]["feature_index"] == 1 and split[0]["threshold"] is None
    assert set(split[0]["left_codes"]) in ({1, 3}, {-1, 0, 2, 4})
