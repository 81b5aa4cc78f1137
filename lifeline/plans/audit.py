"""Audit trails: period coverage against the calendar, and one entity's
daily and periodic rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.functions.normalize import group_id
from lifeline.functions.periods import GRANULARITIES, period_start
from lifeline.operators.periods import STATUS_PARTIAL_MISSING, period_aggregate, period_coverage
from lifeline.plans.calendar import build_calendar_from
from lifeline.plans.daily import published_behavior
from lifeline.plans.groups import group_dimension, normalize_groups
from lifeline.plans.periodic import CARRY, COVERAGE_CTE, coverage_of, published_days
from lifeline.sources.tables import character_snapshots, world_snapshots


def coverage_audit(snapshots: DataFrame) -> DataFrame:
    """Expected periods from the calendar over the snapshot span, joined to
    observed coverage: ratio, missing flag, running missing count and rate.
    The running window runs over periods (bounded by the calendar span),
    never over entity rows."""
    cal = build_calendar_from(snapshots, to_year_end=False).select("full_date")
    expected = None
    for g in GRANULARITIES:
        e = cal.select(F.lit(g).alias("granularity"), period_start(g, F.col("full_date")).alias("period_start"))
        expected = e if expected is None else expected.unionByName(e)
    expected = expected.distinct()
    cov = coverage_of(snapshots).select("granularity", "period_start", "period_days",
                                       "observed_days", "period_status")
    last_obs = cov.groupBy("granularity").agg(F.max("period_start").alias("__last"))
    rows = (expected.join(last_obs, "granularity")
                    .where(F.col("period_start") <= F.col("__last"))
                    .join(cov, ["granularity", "period_start"], "left"))
    missing = F.col("period_status").isNull() | (F.col("period_status") == STATUS_PARTIAL_MISSING)
    w = Window.partitionBy("granularity").orderBy("period_start")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("is_missing", missing)
                .withColumn("coverage_ratio",
                            F.coalesce(F.round(F.col("observed_days") / F.col("period_days"), 4),
                                       F.lit(0.0)))
                .withColumn("missing_running",
                            F.sum(F.col("is_missing").cast("long")).over(running))
                .withColumn("missing_rate",
                            F.round(F.col("missing_running") / F.row_number().over(w), 6))
                .select("granularity", "period_start", "period_status", "coverage_ratio",
                        "is_missing", "missing_running", "missing_rate"))


def periodic_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage audit of every granularity over the whole snapshot span."""
    return coverage_audit(character_snapshots(spark, base_dir))


def busiest_entity(daily: DataFrame) -> DataFrame:
    """The trimmed name with the most daily rows (ties: smallest name), as
    a one-row frame; a top-1 report by design."""
    return (daily.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("entity").asc()).limit(1).select("entity"))


def audit_entity_daily(spark: SparkSession, base_dir: str, entity: DataFrame | None = None,
                       start: str = "2025-10-01", end: str = "2026-12-31") -> DataFrame:
    """One entity's daily fact rows with its group's location and PvP type
    (default entity: the most observed one)."""
    fact = published_behavior(spark, base_dir)
    who = entity if entity is not None else busiest_entity(fact)
    dim = group_dimension(normalize_groups(world_snapshots(spark, base_dir))).select(
        "world_id", "location", "pvp_type")
    rows = (fact.join(F.broadcast(who), "entity", "left_semi")
                .where(F.col("snapshot_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
                .withColumn("world_id", group_id(F.col("world")))
                .join(dim, "world_id", "left"))
    return rows.select("snapshot_date", "entity", "world", "location", "pvp_type", "level",
                       "level_delta_1d", "days_since_last_login", "lifecycle_stage",
                       "lifecycle_event")


def audit_entity_periodic(spark: SparkSession, base_dir: str, entity: DataFrame | None = None,
                          granularity: str = "Month") -> DataFrame:
    """One entity's periodic rows of one granularity with period status."""
    fact = published_behavior(spark, base_dir)
    who = entity if entity is not None else busiest_entity(fact)
    agg = period_aggregate(fact.join(F.broadcast(who), "entity", "left_semi"), "entity", CARRY,
                           granularities=[granularity]).withColumnRenamed("period_event", "lifecycle_event")
    cov = period_coverage(published_days(spark, base_dir)).where(F.col("granularity") == granularity) \
        .select("period_start", "period_status")
    return agg.join(cov, "period_start", "left").select(
        "period_start", "entity", "period_status", "level_start", "level", "level_delta_period",
        "is_active_in_period", "lifecycle_stage", "lifecycle_event", "new_events",
        "returning_events", "dormant_events", "churned_events")


# --- reference SQL (DuckDB) used by the tests ---------------------------------

PERIODIC_COVERAGE_AUDIT_SQL = "WITH " + COVERAGE_CTE.strip() + """,
days AS (SELECT unnest(generate_series((SELECT min(d) FROM dates), (SELECT max(d) FROM dates),
                                       INTERVAL 1 DAY))::DATE AS d),
expected AS (
  SELECT DISTINCT 'Day' AS granularity, d AS period_start FROM days
  UNION SELECT 'Week', CAST(date_trunc('week', d) AS DATE) FROM days
  UNION SELECT 'Month', CAST(date_trunc('month', d) AS DATE) FROM days
  UNION SELECT 'Quarter', CAST(date_trunc('quarter', d) AS DATE) FROM days
),
rows AS (
  SELECT e.granularity, e.period_start, c.period_status, c.observed_days, c.period_days
    FROM expected e LEFT JOIN coverage_status c USING (granularity, period_start)
   WHERE e.period_start <= (SELECT max(period_start) FROM coverage_status x
                             WHERE x.granularity = e.granularity)
)
SELECT granularity, period_start, period_status,
       coalesce(round(observed_days / period_days, 4), 0) AS coverage_ratio,
       (period_status IS NULL OR period_status = 'partial_missing') AS is_missing,
       sum(CASE WHEN period_status IS NULL OR period_status = 'partial_missing' THEN 1 ELSE 0 END)
         OVER (PARTITION BY granularity ORDER BY period_start) AS missing_running,
       round(sum(CASE WHEN period_status IS NULL OR period_status = 'partial_missing' THEN 1 ELSE 0 END)
         OVER (PARTITION BY granularity ORDER BY period_start)
         / row_number() OVER (PARTITION BY granularity ORDER BY period_start), 6) AS missing_rate
  FROM rows"""
