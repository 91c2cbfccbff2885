"""Stores a table in 32-bit columns and measures what that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_RANGE = (-2**31, 2**31 - 1)


def narrow_columns(df: DataFrame) -> DataFrame:
    """Doubles as floats, and longs as ints where every value fits; other columns as they are."""
    longs = [name for name, kind in df.dtypes if kind == "bigint"]
    fits = {}
    if longs:
        low, high = map(F.lit, INT_RANGE)
        fits = df.agg(*[F.coalesce(F.min(F.col(c).between(low, high)), F.lit(True)).alias(c) for c in longs]).first().asDict()
    target = lambda name, kind: "float" if kind == "double" else "int" if fits.get(name) else kind
    return df.select(*[F.col(name).cast(target(name, kind)) for name, kind in df.dtypes])


def compare_columns(original: DataFrame, stored: DataFrame) -> DataFrame:
    """Per column: its stored type, the stored rows, and how many rows of ``original`` have a value that
    ``stored`` doesn't have as often; null equals null and NaN equals NaN.

    Rows need no common order or key: each column's values are counted on both sides. A value that
    rounds is gone afterwards and one that doesn't is still there, so the missing ones are the changed
    rows, repeated ones included. All columns are counted in one aggregate, combined before its shuffle.
    """
    names = original.columns
    wide = stored.select(*[F.col(name).cast(kind) for name, kind in original.dtypes])
    both = original.withColumn("_side", F.lit(0)).unionByName(wide.withColumn("_side", F.lit(1)))
    values = both.groupingSets([[name] for name in names], *names).agg(
        F.count_if(F.col("_side") == 0).alias("before"), F.count_if(F.col("_side") == 1).alias("after"),
        F.grouping_id(*names).alias("_set"))
    counts = values.groupBy("_set").agg(F.sum("after").alias("rows"),
                                        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("changed_rows"))
    # A grouping set's number has a 1 for every column that it leaves out, the first column's bit on top.
    every = 2 ** len(names) - 1
    columns = original.sparkSession.createDataFrame(
        [(every - 2 ** (len(names) - 1 - i), name, kind) for i, (name, kind) in enumerate(stored.dtypes)],
        "_set long, column_name string, stored_type string")
    zero = F.lit(0).cast("long")
    return columns.join(counts, "_set", "left").select(
        "column_name", "stored_type", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("changed_rows", zero).alias("changed_rows"))
