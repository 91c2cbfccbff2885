"""Reading the raw input tables under their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _stored_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    The stored footer schema is compared with the declaration first (a metadata read), so
    a mismatch fails fast with the table named instead of deep inside a task.
    """
    declared = INPUT_SCHEMAS[name]
    path = _stored_path(data_dir, name)
    if validate:
        _check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Inputs:
    """The raw tables of one data folder, read lazily under declared schemas."""

    sales: DataFrame
    items: DataFrame
    categories: DataFrame
    shops: DataFrame
    requests: DataFrame
    city_sizes: DataFrame
    calendar: DataFrame
    translations: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """All eight raw tables of ``data_dir``."""
    return Inputs(
        sales=read_table(spark, data_dir, "sales_daily"),
        items=read_table(spark, data_dir, "catalog_items"),
        categories=read_table(spark, data_dir, "categories"),
        shops=read_table(spark, data_dir, "shops"),
        requests=read_table(spark, data_dir, "requests"),
        city_sizes=read_table(spark, data_dir, "city_sizes"),
        calendar=read_table(spark, data_dir, "work_calendar"),
        translations=read_table(spark, data_dir, "name_translations"),
    )


def input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows delivered by each raw table.

    Each table is grouped by all of its columns (nulls group together), with partial
    aggregation before the shuffle; the multiplicities then give both counts in one pass.
    """
    parts = []
    for name in INPUT_SCHEMAS:
        df = read_table(spark, data_dir, name)
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
