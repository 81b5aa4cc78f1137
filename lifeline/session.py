"""Spark session settings the library relies on, and the shared work folder.

All times are UTC.  Adaptive query execution is on so that shuffle partition
counts follow the real data size and skewed join partitions are split at run
time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lifeline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the
    SparkContext's checkpoint folder when only that was set).

    Jobs that cut lineage or keep state between runs write below it, so on a
    cluster it must be a shared file system.  The setting is read from the
    session; a caller (a test, a local run) sets it when it is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that keep state")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark).rstrip("/"),
                        f"{purpose}-{uuid.uuid4().hex[:12]}")
