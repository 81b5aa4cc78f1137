"""Dashboard dimension filters (list, tri-state Yes/No/All, date range).

A parameter left at 'All' (or None) adds no predicate at all, so Catalyst
sees only the filters that really apply and can push them down."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "All"


def in_list(col: str, values: Iterable[str] | str | None) -> Column | None:
    if values is None or values == ALL:
        return None
    values = [values] if isinstance(values, str) else list(values)
    if not values or ALL in values:
        return None
    return F.col(col).isin(values)


def tri_state(col: str, choice: str | None) -> Column | None:
    """'Yes' → true, 'No' → false, 'All'/None → no predicate."""
    if choice is None or choice == ALL:
        return None
    if choice not in ("Yes", "No"):
        raise ValueError(f"tri-state filter on {col} takes Yes, No or All, not {choice!r}")
    return F.col(col) == F.lit(choice == "Yes")


def date_range(col: str, start: dt.date | str | None, end: dt.date | str | None) -> Column | None:
    preds = []
    if start is not None:
        preds.append(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        preds.append(F.col(col) <= F.lit(end).cast("date"))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def apply_filters(df: DataFrame, *predicates: Column | None) -> DataFrame:
    out = df
    for p in predicates:
        if p is not None:
            out = out.where(p)
    return out
