"""Calendar periods used by the roll-ups: Day, Week (Monday start), Month and
Quarter, each with a start, an end, its length and an ordinal that counts
periods of the same granularity (so "k periods earlier" is ordinal − k).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRANULARITIES = ("Day", "Week", "Month", "Quarter")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(granularity: str, d) -> Column:
    d = _col(d)
    if granularity == "Day":
        return d
    if granularity == "Week":
        return F.date_trunc("week", d).cast("date")
    if granularity == "Month":
        return F.trunc(d, "month")
    if granularity == "Quarter":
        return F.date_trunc("quarter", d).cast("date")
    raise ValueError(f"unknown granularity {granularity!r}")


def period_end(granularity: str, start) -> Column:
    s = _col(start)
    if granularity == "Day":
        return s
    if granularity == "Week":
        return F.date_add(s, 6)
    if granularity == "Month":
        return F.last_day(s)
    if granularity == "Quarter":
        return F.date_sub(F.add_months(s, 3), 1)
    raise ValueError(f"unknown granularity {granularity!r}")


def period_ordinal(granularity: str, start) -> Column:
    """Consecutive integer per period of one granularity."""
    s = _col(start)
    if granularity == "Day":
        return F.unix_date(s)
    if granularity == "Week":
        # 1970-01-05 is a Monday: week starts map to consecutive integers.
        return F.floor((F.unix_date(s) - F.lit(4)) / F.lit(7)).cast("int")
    if granularity == "Month":
        return F.year(s) * 12 + F.month(s) - 1
    if granularity == "Quarter":
        return F.year(s) * 4 + F.quarter(s) - 1
    raise ValueError(f"unknown granularity {granularity!r}")


def periods_struct_array(d, granularities=GRANULARITIES) -> Column:
    """Array of one struct per granularity for a date: granularity,
    period_start, period_end, period_days, period_ordinal.  Exploding it
    assigns a row to all four periods in one pass over the data."""
    items = []
    for g in granularities:
        start = period_start(g, d)
        end = period_end(g, start)
        items.append(F.struct(
            F.lit(g).alias("granularity"),
            start.alias("period_start"),
            end.alias("period_end"),
            (F.datediff(end, start) + 1).alias("period_days"),
            period_ordinal(g, start).cast("int").alias("period_ordinal"),
        ))
    return F.array(*items)


def granularity_ordinal(granularity_col, start_col) -> Column:
    """Ordinal of ``start_col`` for a row whose granularity is a column."""
    g = _col(granularity_col)
    expr = None
    for name in GRANULARITIES:
        o = period_ordinal(name, start_col)
        expr = F.when(g == name, o) if expr is None else expr.when(g == name, o)
    return expr.cast("int")
