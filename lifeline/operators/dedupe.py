"""Keep the first row per key under an ordering.

``row_number() == 1`` lets Catalyst plan a WindowGroupLimit: each map task
keeps only its local first row per key before the shuffle, so a key that
holds a large share of the rows (a file sent many times) is reduced
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column],
               order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (give a full
    tie-break in ``order`` when rows that tie are not identical)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
