"""Period roll-ups of the daily fact by name: Day, Week (Monday start),
Month and Quarter, with global coverage status and period-over-period
deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.operators.dealing import dealt_out
from lifeline.operators.periods import (
    bucket_periods, period_aggregate, period_coverage, period_deltas,
)
from lifeline.plans.daily import published_behavior
from lifeline.plans.publish import published
from lifeline.sources.tables import character_snapshots, snapshots_path

# Attributes taken from the entity's last daily row in a period.
CARRY = ["level", "lifecycle_stage", "days_since_last_login", "last_login_date",
         "is_active_1d", "is_active_7d", "is_active_30d", "is_active_90d",
         "in_guild", "owns_house", "is_married", "account_status", "sex", "world",
         "vocation_normalized", "loyalty_title", "achievement_points"]

COVERAGE_COLUMNS = ["granularity", "period_start", "period_end", "period_days",
                    "observed_days", "first_snapshot_date", "last_snapshot_date",
                    "period_status", "is_partial_period"]


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(F.col("source_file_date").alias("snapshot_date")).distinct()


def published_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot days of the raw entity table, read from it once per version."""
    return published(spark, [snapshots_path(base_dir)], "snapshot_days",
                     lambda: snapshot_dates(character_snapshots(spark, base_dir)).coalesce(1))


def coverage_of(snapshots: DataFrame) -> DataFrame:
    return period_coverage(snapshot_dates(snapshots))


def attach_coverage(periodic: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add period status columns.  The coverage relation has at most four
    rows per calendar day of the data span, whatever the entity count;
    adaptive execution broadcasts it at run time when its measured size is
    under the broadcast threshold and keeps a shuffle join otherwise."""
    cov = coverage.select("granularity", "period_start", "observed_days",
                          "first_snapshot_date", "last_snapshot_date",
                          "period_status", "is_partial_period")
    return periodic.join(cov, ["granularity", "period_start"], "left")


def periodic_fact(fact: DataFrame, coverage: DataFrame, entity: str,
                  carry=CARRY) -> DataFrame:
    """The full periodic fact for any entity key."""
    agg = period_aggregate(fact, entity, carry)
    agg = period_deltas(agg, entity)
    agg = agg.withColumnRenamed("period_event", "lifecycle_event")
    return attach_coverage(agg, coverage)


def published_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-entity period aggregate of every granularity (by name), built
    once per version of the raw entity table; rows are clustered by
    granularity so that reading one granularity skips the others."""
    def build():
        return (period_aggregate(dealt_out(published_behavior(spark, base_dir), "entity"), "entity", CARRY)
                .withColumnRenamed("period_event", "lifecycle_event"))
    return published(spark, [snapshots_path(base_dir)], "periods_by_name", build,
                     cluster_by="granularity")


def _agg_by_name(spark, base_dir) -> DataFrame:
    return published_periods(spark, base_dir)


# --- registered queries -----------------------------------------------------

def period_bucketing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day / Week / Month / Quarter period of every snapshot day."""
    d = snapshot_dates(character_snapshots(spark, base_dir))
    return bucket_periods(d).select("snapshot_date", "granularity", "period_start",
                                    "period_end", "period_days")


def period_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed days and completeness status of every period with data."""
    return coverage_of(character_snapshots(spark, base_dir)).select(*COVERAGE_COLUMNS)


def period_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level at the first and last snapshot of each entity and period."""
    return _agg_by_name(spark, base_dir).select(
        "granularity", "period_start", "entity", "level_start", "level",
        "level_delta_period", "observed_rows")


def period_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the entity shows activity dated inside the period."""
    return _agg_by_name(spark, base_dir).select(
        "granularity", "period_start", "entity", "is_active_in_period")


def period_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifecycle events per entity and period and the dominant one."""
    return _agg_by_name(spark, base_dir).select(
        "granularity", "period_start", "entity", "new_events", "returning_events",
        "dormant_events", "churned_events", "lifecycle_event")


def period_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes of the entity's last snapshot in each period."""
    return _agg_by_name(spark, base_dir).select(
        "granularity", "period_start", "entity", "snapshot_date", "level",
        "lifecycle_stage", "days_since_last_login", "is_active_7d", "is_active_30d",
        "in_guild", "owns_house", "is_married", "account_status")


def period_deltas_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level change against the period a fixed offset earlier."""
    return period_deltas(dealt_out(_agg_by_name(spark, base_dir), "entity"), "entity").select(
        "granularity", "period_start", "entity", "level", "level_delta_short",
        "level_delta_medium", "level_delta_long", "level_delta_xlong")


# --- reference SQL (DuckDB) used by the tests ---------------------------------

# Periods of a date column `d` of relation `src`, as four UNION ALL branches.
def _periods_sql(src: str, cols: str) -> str:
    return f"""
  SELECT 'Day' AS granularity, d AS period_start, d AS period_end, {cols} FROM {src}
  UNION ALL
  SELECT 'Week', CAST(date_trunc('week', d) AS DATE), CAST(date_trunc('week', d) AS DATE) + 6,
         {cols} FROM {src}
  UNION ALL
  SELECT 'Month', CAST(date_trunc('month', d) AS DATE), CAST(last_day(d) AS DATE), {cols} FROM {src}
  UNION ALL
  SELECT 'Quarter', CAST(date_trunc('quarter', d) AS DATE),
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), {cols} FROM {src}"""


COVERAGE_CTE = """
dates AS (SELECT DISTINCT source_file_date AS d FROM character_snapshots),
date_periods AS (""" + _periods_sql("dates", "d AS snapshot_date") + """
),
coverage AS (
  SELECT granularity, period_start, period_end,
         CAST(date_diff('day', period_start, period_end) + 1 AS INTEGER) AS period_days,
         CAST(count(*) AS INTEGER) AS observed_days,
         min(snapshot_date) AS first_snapshot_date,
         max(snapshot_date) AS last_snapshot_date
    FROM date_periods GROUP BY ALL
),
coverage_status AS (
  SELECT *,
         CASE WHEN observed_days = period_days THEN 'complete'
              WHEN first_snapshot_date > period_start THEN 'partial_start'
              WHEN period_end >= (SELECT max(d) FROM dates) THEN 'partial_current'
              ELSE 'partial_missing' END AS period_status
    FROM coverage
)"""

PERIOD_BUCKETING_SQL = "WITH " + COVERAGE_CTE + """
SELECT snapshot_date, granularity, period_start, period_end,
       CAST(date_diff('day', period_start, period_end) + 1 AS INTEGER) AS period_days
  FROM date_periods"""

PERIOD_COVERAGE_SQL = "WITH " + COVERAGE_CTE + """
SELECT granularity, period_start, period_end, period_days, observed_days,
       first_snapshot_date, last_snapshot_date, period_status,
       period_status <> 'complete' AS is_partial_period
  FROM coverage_status"""
