"""Keyed merges over DataFrames (Parquet tables have no MERGE statement).

Each function is pure: it returns the new version of the target and never
writes.  Joins are shuffle joins on the key, so target and source may both
be large; keys compared with ``eqNullSafe`` when asked, so NULL key parts
match each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cond(t: DataFrame, s: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = t[k].eqNullSafe(s[k]) if null_safe else (t[k] == s[k])
        cond = c if cond is None else cond & c
    return cond


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 null_safe: bool = False) -> DataFrame:
    """Target plus the source rows whose key is absent from the target (all
    such rows, repeated ones included).  Re-running with the same source
    adds nothing."""
    return target.unionByName(new_rows(target, source, keys, null_safe))


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
             null_safe: bool = False) -> DataFrame:
    """Source rows whose key is not in the target."""
    t = target.select(*keys).distinct()
    if null_safe:
        return source.join(t, _cond(source, t, keys, True), "left_anti")
    return source.join(t, list(keys), "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 set_exprs: Mapping[str, Column] | None = None,
                 insert_exprs: Mapping[str, Column] | None = None) -> DataFrame:
    """Matched rows take ``set_exprs`` (expressions over ``t.<col>`` and
    ``s.<col>``; default: every source column), unmatched source rows are
    inserted with ``insert_exprs`` (default: the source columns), other
    target rows stay as they are.  Source keys must be unique."""
    cols = target.columns
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    matched = F.col(f"t.{keys[0]}").isNotNull() & F.col(f"s.{keys[0]}").isNotNull()
    only_s = F.col(f"t.{keys[0]}").isNull()
    out = []
    set_exprs = dict(set_exprs or {})
    insert_exprs = dict(insert_exprs or {})
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
            continue
        upd = set_exprs.get(c, F.col(f"s.{c}") if c in source.columns else F.col(f"t.{c}"))
        ins = insert_exprs.get(c, F.col(f"s.{c}") if c in source.columns else F.lit(None))
        out.append(F.when(matched, upd).when(only_s, ins).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out)


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 set_exprs: Mapping[str, Column], condition: Column | None = None,
                 null_safe: bool = False) -> DataFrame:
    """Update matched target rows (optionally only those meeting
    ``condition``, an expression over ``t.`` and ``s.`` columns); unmatched
    target rows and non-qualifying matches keep their values; source rows
    without a target are ignored.  Source keys must be unique."""
    t = target.alias("t")
    s = source.withColumn("__hit", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        a, b = F.col(f"t.{k}"), F.col(f"s.{k}")
        c = a.eqNullSafe(b) if null_safe else a == b
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "left")
    hit = F.coalesce(F.col("s.__hit"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    out = []
    for c in target.columns:
        if c in set_exprs:
            out.append(F.when(hit, set_exprs[c]).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def merge_delete(target: DataFrame, source: DataFrame, keys: Sequence[str] | Mapping[str, str],
                 null_safe: bool = True) -> DataFrame:
    """Target rows whose key does not appear in the source.  ``keys`` may
    map target columns to differently named source columns."""
    mapping = dict(keys) if isinstance(keys, Mapping) else {k: k for k in keys}
    s = source.select(*[F.col(v).alias(f"__k_{k}") for k, v in mapping.items()]).distinct()
    cond = None
    for k in mapping:
        c = target[k].eqNullSafe(s[f"__k_{k}"]) if null_safe else target[k] == s[f"__k_{k}"]
        cond = c if cond is None else cond & c
    return target.join(s, cond, "left_anti")


def apply_corrections(df: DataFrame, corrections: DataFrame, keys: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """Point corrections: rows matching a correction's key take its values
    for ``columns``.  Corrections are a curated list, one row per key."""
    c = corrections.select(*keys, *[F.col(x).alias(f"__fix_{x}") for x in columns]) \
        .withColumn("__fix_hit", F.lit(True))
    joined = df.join(c, list(keys), "left")
    for x in columns:
        joined = joined.withColumn(
            x, F.when(F.col("__fix_hit"), F.col(f"__fix_{x}")).otherwise(F.col(x)))
    return joined.drop("__fix_hit", *[f"__fix_{x}" for x in columns]).select(*df.columns)
