"""Cleaning rules for entity and group attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base categories recognised inside promoted or differently cased category
# text, checked in this order; the first one contained in the lower-case
# trimmed value wins.
BASE_VOCATIONS = ("Druid", "Knight", "Monk", "Paladin", "Sorcerer")
NO_VOCATION = "No Vocation"
# Loyalty labels used when the account block is missing or has no title.
LOYALTY_NOT_INFORMED = "Not Informed"
LOYALTY_NONE = "No Loyalty Title"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL, empty or nothing but white space (tabs and line ends too)."""
    return _col(c).isNull() | ~_col(c).rlike(r"\S")


def none_to_null(c) -> Column:
    """Values written as the word 'none' (any case, blanks around) → NULL."""
    v = _col(c)
    return F.when(F.lower(F.trim(v)) == "none", F.lit(None).cast("string")).otherwise(v)


def vocation_normalized(c) -> Column:
    """Base category of a raw category value (promotion prefixes removed).

    'No Vocation' for the word 'none'; anything else is kept as written.
    """
    raw = _col(c)
    v = F.lower(F.trim(raw))
    expr = None
    for base in BASE_VOCATIONS:
        cond = v.contains(base.lower())
        expr = F.when(cond, F.lit(base)) if expr is None else expr.when(cond, F.lit(base))
    return expr.when(v == "none", F.lit(NO_VOCATION)).otherwise(raw)


def group_id(c) -> Column:
    """Stable group key: SHA-1 of the lower-case trimmed group name."""
    return F.sha1(F.lower(F.trim(_col(c))))


def loyalty_title(account_information) -> Column:
    """Loyalty title with explicit labels for a missing account block."""
    ai = _col(account_information)
    all_null = (ai.getField("position").isNull() & ai.getField("loyalty_title").isNull()
                & ai.getField("created").isNull())
    return (F.when(ai.isNull() | all_null, F.lit(LOYALTY_NOT_INFORMED))
            .when(ai.getField("loyalty_title").isNull(), F.lit(LOYALTY_NONE))
            .otherwise(ai.getField("loyalty_title")))


def null_if_all_null(struct_col, fields) -> Column:
    """A struct whose listed fields are all NULL becomes a NULL struct."""
    s = _col(struct_col)
    cond = None
    for f in fields:
        c = s.getField(f).isNull()
        cond = c if cond is None else cond & c
    return F.when(s.isNull() | cond, F.lit(None)).otherwise(s)
