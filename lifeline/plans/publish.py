"""Published facts: a fact derived from the raw tables is written once per
version of its input and read back by every report that needs it, the way
a daily run publishes its gold tables for the dashboards.

The input version is taken from file-system metadata of the raw table
(total bytes, file and folder counts, modification time of the table
path), so a new or re-sent file gives a new version and the fact is built
again.  Nothing is brought to the driver but that metadata.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lifeline.session import checkpoint_root
from lifeline.sources import storage


def input_version(spark: SparkSession, paths: list[str]) -> str:
    h = hashlib.sha1()
    for p in paths:
        fs, path = storage._fs(spark, p)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        h.update(repr((os.path.abspath(p) if "://" not in p else p, summary.getLength(),
                       summary.getFileCount(), summary.getDirectoryCount(),
                       status.getModificationTime())).encode())
    return h.hexdigest()[:16]


def published(spark: SparkSession, inputs: list[str], name: str,
              build: Callable[[], DataFrame], cluster_by: str | None = None) -> DataFrame:
    """The stored ``name`` fact for the current version of ``inputs``,
    built with ``build`` when it is missing.  ``cluster_by`` sorts rows
    within each file so that filters on that column skip row groups."""
    path = os.path.join(checkpoint_root(spark), "published",
                        f"{name}-{input_version(spark, inputs)}")
    if not storage.exists(spark, path + "/_SUCCESS"):
        df = build()
        if cluster_by:
            df = df.sortWithinPartitions(cluster_by)
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
