"""Period roll-up operators: bucketing, global coverage, the per-entity
period aggregate and period-over-period deltas.

The per-entity aggregate reads an entity's days once, in order, for all
granularities: running counts at the last day of a period, less those before
its first day.  So a daily row is shuffled and sorted once, not once for each
granularity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeline.functions.periods import (
    GRANULARITIES, period_end, period_ordinal, period_start, periods_struct_array,
)

STATUS_COMPLETE = "complete"
STATUS_PARTIAL_START = "partial_start"
STATUS_PARTIAL_CURRENT = "partial_current"
STATUS_PARTIAL_MISSING = "partial_missing"
EVENTS = ("new", "returning", "dormant", "churned")

# Period-over-period offsets in periods of the row's own granularity:
# Day 1/7/30/90 days; Week 7/28/84/364 days; Month 1/3/12 months;
# Quarter 3/12 months.  None = horizon not defined for that granularity.
DELTA_OFFSETS = {
    "short": {"Day": 1, "Week": 1, "Month": 1, "Quarter": 1},
    "medium": {"Day": 7, "Week": 4, "Month": 3, "Quarter": 4},
    "long": {"Day": 30, "Week": 12, "Month": 12, "Quarter": None},
    "xlong": {"Day": 90, "Week": 52, "Month": None, "Quarter": None},
}


def bucket_periods(df: DataFrame, date_col: str = "snapshot_date",
                   granularities=GRANULARITIES) -> DataFrame:
    """Each row once per granularity with granularity, period_start,
    period_end, period_days and period_ordinal."""
    arr = periods_struct_array(F.col(date_col), granularities)
    return (df.withColumn("__p", F.explode(arr))
              .select("*", "__p.*").drop("__p"))


def period_coverage(snapshot_dates: DataFrame, date_col: str = "snapshot_date",
                    granularities=GRANULARITIES) -> DataFrame:
    """Global coverage per (granularity, period_start) from distinct days.

    Status, first rule wins: all days observed → complete; first observed
    day after the period start → partial_start; period reaches the newest
    day → partial_current; else partial_missing."""
    days = snapshot_dates.select(F.col(date_col).alias("snapshot_date")).distinct()
    newest = days.agg(F.max("snapshot_date").alias("__newest"))
    cov = (bucket_periods(days, granularities=granularities)
           .groupBy("granularity", "period_start", "period_end", "period_days", "period_ordinal")
           .agg(F.count(F.lit(1)).cast("int").alias("observed_days"),
                F.min("snapshot_date").alias("first_snapshot_date"),
                F.max("snapshot_date").alias("last_snapshot_date"))
           .crossJoin(F.broadcast(newest)))
    status = (F.when(F.col("observed_days") == F.col("period_days"), F.lit(STATUS_COMPLETE))
                .when(F.col("first_snapshot_date") > F.col("period_start"), F.lit(STATUS_PARTIAL_START))
                .when(F.col("period_end") >= F.col("__newest"), F.lit(STATUS_PARTIAL_CURRENT))
                .otherwise(F.lit(STATUS_PARTIAL_MISSING)))
    return (cov.withColumn("period_status", status)
               .withColumn("is_partial_period", F.col("period_status") != STATUS_COMPLETE)
               .drop("__newest"))


def period_aggregate(fact: DataFrame, entity: str, carry: Sequence[str],
                     date_col: str = "snapshot_date",
                     granularities=GRANULARITIES) -> DataFrame:
    """One row per (granularity, period_start, entity).

    level_start / level: level of the first / last row in the period;
    is_active_in_period: some row's last activity date lies in the period;
    <event>_events: rows with that event; lifecycle_event: new > returning
    > dormant > churned; ``carry`` columns come from the period's last row.
    """
    by_day = Window.partitionBy(entity).orderBy(date_col)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_event = {e: F.when(F.col("lifecycle_event") == e, 1).otherwise(0) for e in EVENTS}
    periods = {f"__{g}": (g, period_start(g, date_col)) for g in granularities}

    rows = fact.select(*dict.fromkeys([entity, date_col, "level", "last_login_date", "lifecycle_event", *carry]))
    running = {"__rows": F.row_number().over(so_far)} | {f"__{e}": F.sum(n).over(so_far) for e, n in is_event.items()}
    is_inside = {}
    for p, (g, start) in periods.items():
        inside = F.col("last_login_date").between(start, period_end(g, start))
        is_inside[p] = F.when(inside, 1).otherwise(0)
        running |= {f"{p}_inside": F.sum(is_inside[p]).over(so_far),
                    f"{p}_first": ~F.struct(start).eqNullSafe(F.lag(F.struct(start)).over(by_day)),
                    f"{p}_last": ~F.struct(start).eqNullSafe(F.lead(F.struct(start)).over(by_day))}
    rows = rows.withColumns(running)
    # What had been counted before the first row of the current period.
    rows = rows.withColumns({f"{p}_before": F.last(F.when(F.col(f"{p}_first"), F.struct(
        F.col("level").alias("level"), (F.col("__rows") - 1).alias("rows"), (F.col(f"{p}_inside") - is_inside[p]).alias("inside"),
        *[(F.col(f"__{e}") - n).alias(e) for e, n in is_event.items()])), ignorenulls=True).over(so_far) for p in periods})
    found = []
    for p, (g, start) in periods.items():
        before, end = F.col(f"{p}_before"), period_end(g, start)
        found.append(F.when(F.col(f"{p}_last"), F.struct(
            F.lit(g).alias("granularity"), start.alias("period_start"), end.alias("period_end"),
            (F.datediff(end, start) + 1).alias("period_days"), period_ordinal(g, start).cast("int").alias("period_ordinal"),
            before["level"].alias("level_start"), (F.col("__rows") - before["rows"]).cast("long").alias("observed_rows"),
            (F.col(f"{p}_inside") > before["inside"]).alias("is_active_in_period"),
            *[(F.col(f"__{e}") - before[e]).cast("int").alias(f"{e}_events") for e in EVENTS])))
    counted = ["level_start", "observed_rows", "is_active_in_period", *[f"{e}_events" for e in EVENTS]]
    out = rows.withColumn("__p", F.explode(F.filter(F.array(*found), lambda p: p.isNotNull()))).select(
        *[f"__p.{c}" for c in ("granularity", "period_start", "period_end", "period_days", "period_ordinal")], entity,
        *[f"__p.{c}" for c in counted], date_col, *carry)
    priority = None
    for e in EVENTS:
        cond = F.col(f"{e}_events") > 0
        priority = F.when(cond, F.lit(e)) if priority is None else priority.when(cond, F.lit(e))
    return (out.withColumn("period_event", priority)
               .withColumn("level_delta_period", (F.col("level") - F.col("level_start")).cast("int")))


def period_deltas(periodic: DataFrame, entity: str, value: str = "level") -> DataFrame:
    """``level_delta_{short,medium,long,xlong}``: value minus the entity's
    value in the period exactly the granularity's offset earlier.

    One window partitioned by (granularity, entity) and ordered by the
    period ordinal; RANGE frames ``[-k, -k]`` pick the row k periods back."""
    base = Window.partitionBy("granularity", entity).orderBy(F.col("period_ordinal"))
    offsets = sorted({k for h in DELTA_OFFSETS.values() for k in h.values() if k})
    out = periodic
    for k in offsets:
        out = out.withColumn(f"__back{k}", F.max(F.col(value)).over(base.rangeBetween(-k, -k)))
    for horizon, per_g in DELTA_OFFSETS.items():
        expr = None
        for g, k in per_g.items():
            v = (F.col(value) - F.col(f"__back{k}")) if k else F.lit(None)
            expr = F.when(F.col("granularity") == g, v) if expr is None else expr.when(F.col("granularity") == g, v)
        out = out.withColumn(f"level_delta_{horizon}", expr.cast("int"))
    return out.drop(*[f"__back{k}" for k in offsets])
