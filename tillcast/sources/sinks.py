"""Stored stages, prediction runs and exported files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillcast.operators.cells import PERIOD


def save_stage(df: DataFrame, path: str, partition_by=(PERIOD,)) -> str:
    """Store a table as Parquet partitioned by period.

    A rerun replaces the partitions it produces, whatever the session's overwrite mode, and
    never appends a second copy.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; works on any file system."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_predictions(pred: DataFrame, path: str) -> str:
    """Store one or more runs' predictions partitioned by ``model_id``.

    Rerunning one model replaces only its partition, whatever the session's overwrite mode.
    """
    pred.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(path)
    return path


def load_predictions(spark: SparkSession, path: str, model_ids=None) -> DataFrame:
    """Read stored runs; a model_id filter prunes partitions at the scan."""
    df = spark.read.parquet(path)
    if model_ids is not None:
        df = df.filter(df.model_id.isin(list(model_ids)))
    return df


def export_csv(df: DataFrame, path: str, cols, order_by) -> str:
    """Write ``cols`` as CSV with a header, globally ordered by ``order_by``.

    The sort is a range-partitioned distributed sort; part files follow the order, so
    reading the folder back in name order gives the ordered table.
    """
    (df.select(*cols).orderBy(*order_by).write.mode("overwrite")
     .option("header", True).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
