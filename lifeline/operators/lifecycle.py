"""Daily lifecycle operators over one row per (entity, snapshot day).

All windows partition by the entity and order by the day, so every operator
here shares one shuffle and one sort; a single entity holds at most one row
per day, so no window partition can grow beyond the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAG_DAYS = (1, 7, 30, 90)
ACTIVITY_DAYS = (1, 7, 30, 90)
ACTIVE_DAYS = 7
DORMANT_DAYS = 30


# Day number column that every window of the fact orders by: one shared
# sort per entity instead of one per window expression.
DAY_NUMBER = "__day_number"


def with_day_number(df: DataFrame, date_col: str) -> DataFrame:
    if DAY_NUMBER in df.columns:
        return df
    return df.withColumn(DAY_NUMBER, F.unix_date(F.col(date_col)))


def _by_day(entity: str, df: DataFrame, date_col: str):
    order = F.col(DAY_NUMBER) if DAY_NUMBER in df.columns else F.col(date_col)
    return Window.partitionBy(entity).orderBy(order)


def calendar_lag_delta(df: DataFrame, entity: str, value: str = "level",
                       date_col: str = "snapshot_date",
                       days: Sequence[int] = LAG_DAYS,
                       prefix: str = "level_delta_") -> DataFrame:
    """``value`` minus the value of the same entity's row dated exactly N
    calendar days earlier; NULL when there is no row on that exact day.

    A RANGE frame ``[-N, -N]`` over the day number selects exactly that row
    (one row per entity and day), replacing N self-joins."""
    added = DAY_NUMBER not in df.columns
    df = with_day_number(df, date_col)
    base = Window.partitionBy(entity).orderBy(F.col(DAY_NUMBER))
    out = df
    for n in days:
        past = F.max(F.col(value)).over(base.rangeBetween(-n, -n))
        out = out.withColumn(f"{prefix}{n}d", (F.col(value) - past).cast("int"))
    return out.drop(DAY_NUMBER) if added else out


def activity_flags(df: DataFrame, last_activity: str = "last_login_at",
                   date_col: str = "snapshot_date",
                   days: Sequence[int] = ACTIVITY_DAYS) -> DataFrame:
    """Days since the last activity and activity within N days.

    ``is_active_Nd`` is "last activity at or after midnight of day − N",
    which for a date-granular day equals ``days_since <= N``.  All NULL when
    the last activity is unknown."""
    last_date = F.to_date(F.col(last_activity))
    out = (df.withColumn("last_login_date", last_date)
             .withColumn("days_since_last_login",
                         F.datediff(F.col(date_col), F.col("last_login_date"))))
    for n in days:
        out = out.withColumn(f"is_active_{n}d", F.col("days_since_last_login") <= n)
    return out


def lifecycle_stage(df: DataFrame, entity: str, date_col: str = "snapshot_date",
                    active_days: int = ACTIVE_DAYS,
                    dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """new / returning / active / dormant / churned per row.

    base: active within ``active_days`` of the last activity, dormant within
    ``dormant_days``, else churned (also when the last activity is unknown).
    stage: 'new' on the entity's first day; 'returning' when base is active
    and the previous row's base was dormant or churned; otherwise the base.
    Needs ``first_seen_date`` and ``days_since_last_login``."""
    g = F.col("days_since_last_login")
    base = (F.when(g <= active_days, F.lit("active"))
              .when(g <= dormant_days, F.lit("dormant"))
              .otherwise(F.lit("churned")))
    w = _by_day(entity, df, date_col)
    prev_base = F.lag(F.col("__base")).over(w)
    stage = (F.when(F.col(date_col) == F.col("first_seen_date"), F.lit("new"))
               .when((F.col("__base") == "active") & prev_base.isin("dormant", "churned"),
                     F.lit("returning"))
               .otherwise(F.col("__base")))
    return df.withColumn("__base", base).withColumn("lifecycle_stage", stage).drop("__base")


def lifecycle_event(df: DataFrame, entity: str, date_col: str = "snapshot_date") -> DataFrame:
    """Transition events off the stage: 'new' on the first day, 'returning'
    with the stage, 'dormant' right after an active row, 'churned' right
    after a dormant row; otherwise NULL (jumps such as active → churned emit
    nothing)."""
    w = _by_day(entity, df, date_col)
    prev = F.lag(F.col("lifecycle_stage")).over(w)
    stage = F.col("lifecycle_stage")
    event = (F.when(F.col(date_col) == F.col("first_seen_date"), F.lit("new"))
               .when(stage == "returning", F.lit("returning"))
               .when((stage == "dormant") & (prev == "active"), F.lit("dormant"))
               .when((stage == "churned") & (prev == "dormant"), F.lit("churned")))
    return df.withColumn("lifecycle_event", event)


def first_seen(df: DataFrame, entity: str, date_col: str = "snapshot_date") -> DataFrame:
    """Earliest day of the entity within the frame given (over the whole
    ordered partition, so it shares the sort of the other fact windows)."""
    w = _by_day(entity, df, date_col).rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    return df.withColumn("first_seen_date", F.min(F.col(date_col)).over(w))


def behavior_fact(daily: DataFrame, entity: str, date_col: str = "snapshot_date",
                  first_seen_col: str | None = None) -> DataFrame:
    """Deltas, first sighting, activity flags, stage and event in one pass.

    ``first_seen_col`` names an existing column that already carries the
    entity's first day (for incremental runs over a lookback slice); when it
    is None the first day is the minimum over ``daily``."""
    out = calendar_lag_delta(with_day_number(daily, date_col), entity, date_col=date_col)
    if first_seen_col is None:
        out = first_seen(out, entity, date_col)
    elif first_seen_col != "first_seen_date":
        out = out.withColumn("first_seen_date", F.col(first_seen_col))
    out = activity_flags(out, date_col=date_col)
    out = lifecycle_stage(out, entity, date_col)
    return lifecycle_event(out, entity, date_col).drop(DAY_NUMBER)
