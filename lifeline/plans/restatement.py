"""Correct the published daily fact when late or re-sent files arrive.

A late row may change the later rows of its entity too: deltas, first
sighting, stages and events.  So the entities in the new files are worked out
afresh, and only the days on which one of their rows really changed are written
again.  Other days stay as stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.operators.dealing import dealt_out
from lifeline.operators.dedupe import keep_first
from lifeline.operators.lifecycle import behavior_fact
from lifeline.plans.daily import FACT_COLUMNS, daily_rows, latest_fetch_order
from lifeline.sources.releases import Releases


def restate_daily_fact(spark: SparkSession, arrived: DataFrame, root: str) -> dict[str, Any]:
    """Take up the raw rows that ``arrived``, whatever their day, in the fact at
    ``root``; returns its release.

    Of an entity's rows for a day the latest fetched counts, also among files of
    different runs.  So the fact does not depend on how files are spread over runs.  Rows
    taken up before change nothing.
    """
    store = Releases(spark, root)
    before = store.latest()
    incoming = daily_rows(arrived)
    if before:
        known = spark.read.parquet(*before["rows"])
        incoming = incoming.join(known.select("entity", "snapshot_date", "raw_file_id"),
                                 ["entity", "snapshot_date", "raw_file_id"], "left_anti")
    part = store.write(incoming, "rows")
    incoming = spark.read.parquet(part)
    if incoming.isEmpty():
        return before

    entities = incoming.select("entity").distinct()
    taken_up = spark.read.parquet(*before.get("rows", []), part)
    touched = taken_up.join(entities, "entity", "left_semi") if before else taken_up
    rows = dealt_out(touched, "entity", rows=taken_up.count())
    afresh = behavior_fact(keep_first(rows, ["entity", "snapshot_date"], latest_fetch_order()), "entity") \
        .select(*FACT_COLUMNS)
    afresh = spark.read.parquet(store.write(afresh, "afresh"))
    changed = afresh
    if before:
        stored = read_fact(spark, before)
        changed = afresh.exceptAll(stored.join(entities, "entity", "left_semi").select(*FACT_COLUMNS))
    # At most one value for each day of the calendar.
    days = [row[0] for row in changed.select("snapshot_date").distinct().collect()]
    release = {"rows": [*before.get("rows", []), part], "days": before.get("days", {}), "facts": before.get("facts", {})}
    if days:
        run = str(before.get("run", 0) + 1)
        rewritten = afresh.where(F.col("snapshot_date").isin(days))
        if before:
            others = stored.where(F.col("snapshot_date").isin(days)).join(entities, "entity", "left_anti")
            rewritten = rewritten.unionByName(others.select(*FACT_COLUMNS))
        release["facts"] = release["facts"] | {run: store.write(rewritten, "facts")}
        release["days"] = release["days"] | {day.isoformat(): run for day in days}
    return store.commit(before, **release)


def read_fact(spark: SparkSession, release: dict[str, Any]) -> DataFrame:
    """The fact of a release: each day from the run that wrote it last, which is
    ``written_by``."""
    parts = []
    for run, path in release["facts"].items():
        days = [dt.date.fromisoformat(day) for day, owner in release["days"].items() if owner == run]
        if days:
            parts.append(spark.read.parquet(path).where(F.col("snapshot_date").isin(days)).withColumn("written_by", F.lit(int(run))))
    return reduce(DataFrame.unionByName, parts)


def fact_changes(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``new`` with ``change``: added, changed in one of ``columns``, or kept."""
    key = ["snapshot_date", "entity"]
    values = [c for c in columns if c not in key]
    was = old.select(*key, F.struct(*values).alias("was"))
    change = F.when(F.col("was").isNull(), "added").when(~F.col("was").eqNullSafe(F.struct(*values)), "changed").otherwise("kept")
    return new.join(was, key, "left").select(*columns, change.alias("change"))
