"""The grid with each pair's past.

A month's grid is all its shops by all its items, so it follows from one row per item and the short
list of shops. Cells are grouped by item once. Each grid cell then reads its pair's other months, and
what is known of its item, from the row that it comes from: no join, sort or shuffle handles the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.operators.cells import CELL, PERIOD
from tillcast.operators.temporal import fill_from_group_max, lag_name, roll_name

PAST, MONTHS = "_past", "_months"


def by_period(rows: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """One row per group with its ``value`` of each period, as a map."""
    return rows.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col(PERIOD), value))).alias(name))


def grid_pairs(cells: DataFrame, requests: DataFrame, measures: Sequence[str] = ("target",),
               facts: DataFrame | None = None, horizon: int = D.HORIZON_PERIOD) -> DataFrame:
    """Every pair of the grid with its periods in ``_months`` and its ``measures`` by period in ``_past``.

    ``facts``, with one row per item, adds its columns. Exploding the months gives the grid.
    """
    # A fixed number of partitions: the items are few beside the cells that come of them.
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = lambda key: requests.select(key).distinct().withColumn(f"_asked_{key}", F.lit(True))
    # Requested items come along as rows without sales: a join with them would deal out all pasts once more.
    rows = cells.select(*CELL, *measures).unionByName(asked("item_id"), allowMissingColumns=True).repartition(parts, "item_id")
    of_sales = lambda value: F.collect_list(F.when(F.col("_asked_item_id").isNull(), value))
    pasts = rows.groupBy("item_id", "shop_id", "_asked_item_id").agg(
        F.map_from_entries(of_sales(F.struct(F.col(PERIOD), F.struct(*measures)))).alias(PAST))
    items = pasts.groupBy("item_id").agg(F.map_from_entries(of_sales(F.struct("shop_id", PAST))).alias("_pasts"),
                                         F.max("_asked_item_id").alias("_asked_item_id")) \
        .withColumn("_sold", F.array_distinct(F.flatten(F.transform(F.map_values("_pasts"), F.map_keys))))
    if facts is not None:
        items = items.join(facts, "item_id", "left")
    shops = cells.groupBy("shop_id").agg(F.collect_set(PERIOD).alias("_open")).join(asked("shop_id"), "shop_id", "full")
    none = F.array().cast("array<int>")
    months = F.concat(F.coalesce(F.array_intersect("_sold", "_open"), none),
                      F.when(F.col("_asked_item_id") & F.col("_asked_shop_id"), F.array(F.lit(horizon))).otherwise(none))
    known = [c for c in facts.columns if c != "item_id"] if facts is not None else []
    return items.crossJoin(F.broadcast(shops)).select(
        "shop_id", "item_id", months.alias(MONTHS), F.col("_pasts")[F.col("shop_id")].alias(PAST), *known)


def grid_cells(pairs: DataFrame) -> DataFrame:
    """One row per grid cell; the pair's columns stay."""
    return pairs.withColumn(PERIOD, F.explode(MONTHS))


def past(measure: str, k: int = 0) -> Column:
    """The pair's ``measure`` of ``k`` periods earlier; null without sales."""
    return F.col(PAST)[F.col(PERIOD) - k][measure]


def looking_back(name: str, value, lags: Sequence[int], spans: Sequence[int] = ()) -> list[Column]:
    """Lags and trailing means as columns; ``value(k)`` is the number of ``k`` periods earlier."""
    sums, total = {}, F.lit(0.0)
    for k in range(1, max(spans, default=0) + 1):
        total = total + value(k)
        sums[k] = total
    return [value(k).cast("double").alias(lag_name(name, k)) for k in lags] + \
        [(sums[n] / F.lit(float(n))).alias(roll_name(name, n)) for n in spans]


def lag_panel(cells: DataFrame, requests: DataFrame, lags: Sequence[int] = D.LAGS, spans: Sequence[int] = D.ROLL_SPANS,
              facts: DataFrame | None = None) -> DataFrame:
    """Grid cells with ``target``, its lags and trailing means, where months without sales count 0, and
    the columns of ``facts``."""
    units = lambda k: F.coalesce(past("target", k), F.lit(0.0))
    known = [c for c in facts.columns if c != "item_id"] if facts is not None else []
    return grid_cells(grid_pairs(cells, requests, facts=facts)).select(
        *CELL, units(0).alias("target"), *looking_back("target", units, lags, spans), *known)


def item_level_lags(cells: DataFrame, requests: DataFrame, item_units: DataFrame, lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Item-level units lagged along the pair's own series.

    ``v_k`` is the item's total units at ``t - k`` when the pair had a grid cell then, else
    0; then ``fill_from_group_max`` over (item, period) gives a new pair the largest value
    carried by the item's other pairs.
    """
    pairs = grid_pairs(cells, requests, facts=by_period(item_units, ["item_id"], F.col("units"), "_item_units"))
    before = lambda k: F.col(PERIOD) - k
    values = {lag_name("item_units", k): F.coalesce(F.when(F.array_contains(MONTHS, before(k)), F.col("_item_units")[before(k)]), F.lit(0.0))
              for k in lags}
    frame = grid_cells(pairs).select(*CELL, *[value.cast("double").alias(name) for name, value in values.items()])
    return fill_from_group_max(frame, list(values), ["item_id"]).select(*CELL, *values)
