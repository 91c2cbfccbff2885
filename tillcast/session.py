"""Spark session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for. Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; ANSI mode stays on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster pass ``master=None`` and let the launcher decide; ``shuffle_partitions``
    should then be sized so that one partition of the largest shuffle fits an executor core.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local-mode session has none (a laptop run or a test), a fresh folder is created
    and set, so that ``DataFrame.checkpoint`` and stored stages always have a home. On a
    cluster the setting is required: a folder on the driver's disk is not visible to the
    executors and would not survive them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tillcast-")
    sc.setCheckpointDir(configured)
    got = sc.getCheckpointDir() or configured
    return got.removeprefix("file:")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (not the per-application subfolder Spark adds
    for checkpoints), so stored stages keep their paths across sessions."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.removeprefix("file:")
    return checkpoint_root(spark)


def stage_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for a stored stage under the shared root.

    With ``source``, the folder the stage's inputs came from, the path is stable: a rerun on the
    same inputs replaces the previous output, and runs on other folders keep their own. Without
    it a unique folder is returned for this run.
    """
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest() if source else uuid.uuid4().hex
    return os.path.join(shared_root(spark), "tillcast-stages", f"{name}-{key[:12]}")
