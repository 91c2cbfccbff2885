"""Lag features over calendar months.

All frames are ``rangeBetween`` on the period, so a gap in the pair's series reads as 0
instead of shifting to an older month as a row-based ``lag`` would. Frames sharing one
window specification are evaluated after a single exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import defaults as D
from tillcast.functions.numeric import clip, ratio_or_zero
from tillcast.operators.cells import CELL, PERIOD, pair_window


def lag_name(col: str, k: int) -> str:
    return f"{col}_lag_{k}"


def roll_name(col: str, n: int) -> str:
    return f"{col}_roll_{n}_mean"


def lag_exprs(col: str = "target", lags=D.LAGS, window=None) -> dict:
    """``{col}_lag_k``: the value exactly k periods earlier, 0 if that cell is absent."""
    w = window or pair_window()
    return {lag_name(col, k): F.coalesce(F.max(col).over(w.rangeBetween(-k, -k)), F.lit(0.0)).cast("double")
            for k in lags}


def roll_exprs(col: str = "target", spans=D.ROLL_SPANS, window=None) -> dict:
    """``{col}_roll_n_mean``: sum over the previous n periods divided by n, gaps as 0."""
    w = window or pair_window()
    return {roll_name(col, n): (F.coalesce(F.sum(col).over(w.rangeBetween(-n, -1)), F.lit(0.0)) / F.lit(float(n)))
            for n in spans}


def period_lags(panel: DataFrame, cols=("target",), lags=D.LAGS) -> DataFrame:
    exprs = {}
    for c in cols:
        exprs.update(lag_exprs(c, lags))
    return panel.withColumns(exprs)


def trailing_means(panel: DataFrame, cols=("target",), spans=D.ROLL_SPANS) -> DataFrame:
    exprs = {}
    for c in cols:
        exprs.update(roll_exprs(c, spans))
    return panel.withColumns(exprs)


def lag_ratios(panel: DataFrame) -> DataFrame:
    """Ratios of lag 1 to lag 2 and lag 2 to lag 3; a zero divisor gives 0."""
    return panel.withColumns({
        "target_ratio_1_2": ratio_or_zero("target_lag_1", "target_lag_2"),
        "target_ratio_2_3": ratio_or_zero("target_lag_2", "target_lag_3"),
    })


def clip_measures(df: DataFrame, cols, low: float = D.CLIP_LOW, high: float = D.CLIP_HIGH,
                  suffix: str = "_clipped") -> DataFrame:
    """Clamp each column to [low, high] as a double; nulls stay null."""
    return df.withColumns({f"{c}{suffix}": clip(c, low, high) for c in cols})


def fill_from_group_max(panel: DataFrame, cols, group_keys, broadcast: bool = False,
                        attach: DataFrame | None = None, attach_on=None) -> DataFrame:
    """Treat 0 and non-finite values as missing and fill them with the largest value in
    the same period and group, then with 0.

    The group maximum is an aggregate joined back rather than a window, so a group with
    many cells is combined partially before its shuffle. ``broadcast`` marks a group table
    whose size is bounded whatever the data (groups of fixed dimensions times periods).
    ``attach``, a table keyed by ``attach_on`` (a subset of the group keys), is joined to
    the group table first, so its columns reach the panel in the same join.
    """
    keys = [PERIOD, *group_keys]
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == 0) | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
    cleaned = panel.withColumns({c: F.when(missing(c), F.lit(None)).otherwise(F.col(c)) for c in cols})
    maxima = cleaned.groupBy(*keys).agg(*[F.max(c).alias(f"_max_{c}") for c in cols])
    if attach is not None:
        maxima = maxima.join(attach, list(attach_on), "left")
    out = cleaned.join(F.broadcast(maxima) if broadcast else maxima, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_max_{c}"), F.lit(0.0)) for c in cols}).drop(
        *[f"_max_{c}" for c in cols])


def group_lags(groups: DataFrame, keys, col: str, lags=D.LAGS) -> DataFrame:
    """``{col}_lag_k`` of each group for every month that looks back on one of its months.

    ``groups`` has one row per group and month. Each value is sent to the months that ask for it, so
    a group has its lags also in months without sales of its own. A lag without a value is null.
    """
    sent = groups.select(*keys, col, PERIOD, F.explode(F.array(*map(F.lit, lags))).alias("_lag"))
    return sent.groupBy(*keys, (F.col(PERIOD) + F.col("_lag")).alias(PERIOD)).agg(
        *[F.max(F.when(F.col("_lag") == k, F.col(col))).cast("double").alias(lag_name(col, k)) for k in lags])


def group_mean_of_lags(panel: DataFrame, attrs: DataFrame, levels: dict, cols) -> DataFrame:
    """Per-period mean of lagged columns over grid cells within each attribute group.

    ``levels`` maps a level name to an attribute column of ``attrs`` (keyed by item_id).
    The result is long: level, level_key, period and one mean per column.
    """
    # Summed per item first: the grid itself then needs no shuffle.
    sums = panel.groupBy("item_id", PERIOD).agg(*[f(c).alias(f"_{n}_{c}") for c in cols for n, f in (("sum", F.sum), ("n", F.count))])
    groups = F.array(*[F.struct(F.lit(level).alias("level"), F.col(key).cast("string").alias("level_key"))
                       for level, key in levels.items()])
    return (sums.join(attrs, "item_id", "left").withColumn("_group", F.explode(groups)).where("_group.level_key IS NOT NULL")
            .groupBy("_group.level", "_group.level_key", PERIOD)
            .agg(*[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(f"{c}_mean") for c in cols]))
