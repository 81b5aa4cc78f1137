"""Daily and periodic facts that grow with the days that arrive.

A run adds what is new and leaves the rest as published.  All that it needs of
the past lies in the published fact and in one row per entity, so its work
grows with the new days and not with the history.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.functions.periods import GRANULARITIES
from lifeline.operators.dealing import dealt_out
from lifeline.operators.lifecycle import (
    DAY_NUMBER, LAG_DAYS, activity_flags, calendar_lag_delta, lifecycle_event, lifecycle_stage, with_day_number,
)
from lifeline.operators.periods import bucket_periods, period_aggregate, period_deltas
from lifeline.plans.daily import daily_rows
from lifeline.plans.periodic import CARRY
from lifeline.sources.releases import Releases

# What later rows of an entity need to know of an earlier one.
CARRIED = ["entity", "snapshot_date", "level", "last_login_at", "first_seen_date", "lifecycle_stage"]


def behavior_after(daily: DataFrame, past: DataFrame) -> DataFrame:
    """The behaviour fact of ``daily``, new rows that all lie after ``past``.

    ``past`` has the ``CARRIED`` columns of published rows: for each entity its last
    one, and those of as many days back as the longest level delta reaches."""
    known = past.select(*CARRIED).withColumnsRenamed({"first_seen_date": "known_first", "lifecycle_stage": "known_stage"})
    rows = with_day_number(daily.unionByName(known.withColumn("is_past", F.lit(True)), allowMissingColumns=True), "snapshot_date")
    whole = Window.partitionBy("entity").orderBy(DAY_NUMBER).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = calendar_lag_delta(rows, "entity") \
        .withColumn("first_seen_date", F.min(F.coalesce("known_first", "snapshot_date")).over(whole))
    rows = lifecycle_stage(activity_flags(rows), "entity") \
        .withColumn("lifecycle_stage", F.coalesce("known_stage", "lifecycle_stage"))
    return lifecycle_event(rows, "entity").where("is_past IS NULL") \
        .drop(DAY_NUMBER, "known_first", "known_stage", "is_past")


def extend_daily_fact(spark: SparkSession, snapshots: DataFrame, root: str) -> dict[str, Any]:
    """Add the days of ``snapshots`` after the last published one to the daily
    fact at ``root``; returns its release.  Without such days nothing changes.

    Published rows stay as they are, so files that arrive late for a published
    day are not taken up here.
    """
    store = Releases(spark, root)
    before = store.latest()
    if before:
        snapshots = snapshots.where(F.col("source_file_date") > F.lit(dt.date.fromisoformat(before["last_day"])))
    first, last = snapshots.agg(F.min("source_file_date"), F.max("source_file_date")).first()
    if last is None:
        return before

    daily = daily_rows(snapshots)
    if before:
        reach = F.lit(first - dt.timedelta(max(LAG_DAYS)))
        latest = spark.read.parquet(before["entities"])
        recent = spark.read.parquet(*before["parts"]).where(F.col("snapshot_date") >= reach).select(*CARRIED)
        past = recent.union(latest.where(F.col("snapshot_date") < reach))
    else:
        past = latest = spark.createDataFrame([], daily.select("entity", "snapshot_date", "level", "last_login_at").schema) \
            .withColumns({"first_seen_date": F.lit(None).cast("date"), "lifecycle_stage": F.lit(None).cast("string")})
    run = before.get("run", 0) + 1
    part = store.write(behavior_after(daily, past).withColumn("published_run", F.lit(run)), "days")
    rows = latest.select(*CARRIED).union(spark.read.parquet(part).select(*CARRIED))
    entities = rows.groupBy("entity").agg(F.max_by(F.struct(*CARRIED[1:]), "snapshot_date").alias("row")).select("entity", "row.*")
    return store.commit(before, last_day=last.isoformat(), parts=[*before.get("parts", []), part],
                        entities=store.write(entities, "entities"))


def read_daily_fact(spark: SparkSession, release: dict[str, Any]) -> DataFrame:
    return spark.read.parquet(*release["parts"])


PERIOD_KEY = ["granularity", "period_start"]


def _owners(spark: SparkSession, release: dict[str, Any]) -> DataFrame:
    """Which run's rows count for each period: a few rows per day."""
    rows = [(granularity, dt.date.fromisoformat(start), run)
            for granularity, starts in release["periods"].items() for start, run in starts.items()]
    return spark.createDataFrame(rows, "granularity string, period_start date, published_run int")


def read_periods(spark: SparkSession, release: dict[str, Any]) -> DataFrame:
    """The periodic fact: each period from the last run that rebuilt it."""
    parts = spark.read.parquet(*release["parts"])
    return parts.join(F.broadcast(_owners(spark, release)), [*PERIOD_KEY, "published_run"])


def refresh_periods(spark: SparkSession, fact: DataFrame, root: str) -> dict[str, Any]:
    """Rebuild those periods of the periodic fact at ``root`` that hold a day of
    the daily ``fact`` that no earlier run saw; returns the release.

    ``fact`` has all days so far.  Only the touched periods are read from it, and from the
    published periods only the levels that deltas compare with.  Other periods
    stay as published; without a new day nothing changes.
    """
    store = Releases(spark, root)
    before = store.latest()
    days = {row[0].isoformat() for row in fact.select("snapshot_date").distinct().collect()}
    new = sorted(days - set(before.get("days", [])))
    if not new:
        return before
    run = before.get("run", 0) + 1
    new_days = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in new], "snapshot_date date")
    touched = bucket_periods(new_days).select(*PERIOD_KEY, "period_end").distinct().collect()
    keys = F.broadcast(spark.createDataFrame([tuple(t[:2]) for t in touched], "granularity string, period_start date"))

    # Quarters are the longest periods, so no touched one starts before the first of these.
    rows = fact.where(F.col("snapshot_date").between(min(t["period_start"] for t in touched), max(t["period_end"] for t in touched)))
    rebuilt = period_aggregate(dealt_out(rows, "entity"), "entity", CARRY).join(keys, PERIOD_KEY, "left_semi")
    rebuilt = rebuilt.withColumnRenamed("period_event", "lifecycle_event").withColumn("published_run", F.lit(run))
    if before:
        earlier = read_periods(spark, before).join(keys, PERIOD_KEY, "left_anti") \
            .select(*PERIOD_KEY, "period_ordinal", "entity", "level")
        rebuilt = rebuilt.unionByName(earlier, allowMissingColumns=True)
    # A day lies in one period of each granularity.
    rebuilt = dealt_out(rebuilt, "entity", rows=len(GRANULARITIES) * fact.count())
    part = store.write(period_deltas(rebuilt, "entity").where("published_run IS NOT NULL"), "periods")

    periods = {granularity: dict(starts) for granularity, starts in before.get("periods", {}).items()}
    for t in touched:
        periods.setdefault(t["granularity"], {})[t["period_start"].isoformat()] = run
    owning = {r for starts in periods.values() for r in starts.values()}
    parts = {**before.get("by_run", {}), str(run): part}
    parts = {r: path for r, path in parts.items() if int(r) in owning}
    return store.commit(before, days=sorted(days | set(before.get("days", []))), periods=periods, by_run=parts,
                        parts=list(parts.values()))
