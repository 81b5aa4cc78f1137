"""Rows dealt out by key to tasks of a bounded number of rows.

Rows in order of their entity shrink so much in a shuffle that adaptive
execution, which goes by shuffled bytes, joins millions of them in one task.
Windows over them then no longer fit into its memory and spill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def dealt_out(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one task, and about ``ROWS_PER_TASK`` rows in each.

    ``rows`` is how many there are at most.  Without it they are counted, which for a
    stored table reads no more than the ends of its files.  Rows that fit into one task
    are left to adaptive execution."""
    rows = df.count() if rows is None else rows
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
