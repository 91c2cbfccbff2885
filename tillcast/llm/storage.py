"""Intermediate tables kept in the shared folder, so that a lost executor costs no rerun."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import checkpoint_root


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the one that ``spark.checkpoint.dir`` names."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = (configured or checkpoint_root(spark)).rstrip("/")
    return f"{root}/tillcast-llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python, so that batches of texts take little memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(setting))
    spark.conf.set(setting, min(rows, before) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage.

    Joins of two stored tables shuffle both sides afresh, so that adaptive execution can
    split the partition of a key that holds a large share of the rows.
    """
    path = working_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
