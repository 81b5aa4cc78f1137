"""Cohort retention over the period rows by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.operators.cohort import (
    COHORT_DIMS, cohort_anchor, cohort_retention, cohort_size, retention_by_segment,
)
from lifeline.operators.dealing import dealt_out
from lifeline.operators.periods import period_coverage
from lifeline.plans.periodic import published_days, published_periods

OBSERVED_STATUSES = ("complete", "partial_missing")
# Segment column per cohort-curve dimension; 'All' pools everything.
SEGMENTS = {"account_status": "account_status", "vocation": "vocation_normalized",
            "world": "world", "All": None}


def _periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    return published_periods(spark, base_dir)


def cube_of(spark: SparkSession, base_dir: str) -> DataFrame:
    periodic = dealt_out(_periodic(spark, base_dir), "granularity", "entity")
    return cohort_retention(cohort_anchor(periodic), periodic)


def observed_month_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month cube rows whose cohort and observation months are complete or
    miss days only in the middle."""
    cov = period_coverage(published_days(spark, base_dir)).where(F.col("granularity") == "Month") \
        .where(F.col("period_status").isin(*OBSERVED_STATUSES)).select("period_start")
    cube = cube_of(spark, base_dir).where(F.col("granularity") == "Month")
    return (cube.join(cov.withColumnRenamed("period_start", "cohort_start"), "cohort_start", "left_semi")
                .join(cov.withColumnRenamed("period_start", "observation_start"),
                      "observation_start", "left_semi"))


# --- registered queries -----------------------------------------------------

def cohort_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 'new' period per entity and granularity with frozen dims."""
    return cohort_anchor(_periodic(spark, base_dir)).select(
        "granularity", "entity", "cohort_start", *COHORT_DIMS)


def cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities per cohort and anchor dimensions."""
    return cohort_size(cohort_anchor(_periodic(spark, base_dir)))


def cohort_retention_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of every cohort group in every later observed period."""
    return cube_of(spark, base_dir).select(
        "granularity", "cohort_start", *COHORT_DIMS, "observation_start", "periods_elapsed",
        "cohort_size", "retained_count", "retention_rate")


def cohort_curves(spark: SparkSession, base_dir: str, dimension: str = "All") -> DataFrame:
    """Monthly retention by months elapsed, split by ``dimension``
    (account_status, vocation, world or All)."""
    if dimension not in SEGMENTS:
        raise ValueError(f"dimension must be one of {sorted(SEGMENTS)}")
    col = SEGMENTS[dimension]
    seg = F.lit("All") if col is None else F.col(col)
    cube = observed_month_cube(spark, base_dir)
    return retention_by_segment(cube, seg, ["periods_elapsed", "segment"]).select(
        "periods_elapsed", "segment", "cohort_size", "retained_count", "retention_rate")


def cohort_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention by cohort month and months elapsed."""
    cube = observed_month_cube(spark, base_dir)
    return retention_by_segment(cube, F.lit("All"), ["cohort_start", "periods_elapsed"]).select(
        "cohort_start", "periods_elapsed", "cohort_size", "retained_count", "retention_rate")
