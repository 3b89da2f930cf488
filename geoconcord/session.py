"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep tables between runs write under the folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the running
session; :func:`ensure_checkpoint_dir` only sets one where none is configured,
as in local tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "geoconcord",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution on.

    ``shuffle_partitions`` is left to the cluster unless given: adaptive execution
    merges partitions but never adds any.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.files.openCostInBytes", str(256 * 1024))
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only for a local master.

    Executors of a cluster do not share the machine's temporary folder, so there
    an unset ``spark.checkpoint.dir`` is an error.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
    local = tempfile.mkdtemp(prefix="geoconcord-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the shared checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/geoconcord/{name or uuid.uuid4().hex}"
