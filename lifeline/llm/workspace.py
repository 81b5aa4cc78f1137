"""Intermediate tables of one job in the shared checkpoint folder.

A job that runs in steps writes each step's table below
``spark.checkpoint.dir`` and reads it back.  That cuts the lineage: a lost
executor repeats only the running step, and every later plan starts from a
table whose size Spark knows, so it broadcasts a side only when it is small.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.session import fresh_dir
from lifeline.sources.storage import remove_tree

# While a table is being written: shuffle files go as soon as the write is
# done, since the table replaces them; and Python workers get batches of few
# rows, so that a batch of very long texts fits into memory.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


BROADCAST_BYTES = 16 << 20


def is_small(table: DataFrame) -> bool:
    """Whether a saved table may be sent to every executor, by its measured size."""
    values = F.sum(F.octet_length(F.concat_ws("", *table.columns)))
    rows, letters = table.agg(F.count("*"), F.coalesce(values, F.lit(0))).first()
    return rows * 16 * len(table.columns) + letters <= BROADCAST_BYTES


def sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if is_small(table) else table


@contextmanager
def write_settings(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in WRITE_CONF}
    for key, value in WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Workspace:
    """A fresh folder for the tables of one run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_dir(spark, purpose)
        self._saved: dict[str, str] = {}

    def save(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = f"{self.folder}/{name}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        with write_settings(self.spark):
            writer.parquet(path)
        self._saved[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run saved and no longer needs."""
        for name in names:
            remove_tree(self.spark, self._saved.pop(name))

    def keep_only(self, *names: str) -> None:
        """Remove every table of this run but the named ones."""
        self.drop(*[name for name in self._saved if name not in names])
