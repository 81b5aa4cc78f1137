"""Tolerant parsing of the text timestamps and dates found in raw payloads.

Raw values are ISO-8601 UTC text such as ``2026-02-25T09:43:24Z``; junk
('not available', empty text, impossible dates) must become NULL instead of
failing the job, so only ``try_*`` parsers are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(c) -> Column:
    """ISO-8601 UTC text → TIMESTAMP, NULL when empty or invalid."""
    text = F.trim(_col(c))
    return F.when(text == "", F.lit(None).cast("timestamp")).otherwise(
        F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


def iso_date(c) -> Column:
    """``YYYY-MM-DD`` text → DATE, NULL when empty or invalid."""
    text = F.trim(_col(c))
    return F.when(text == "", F.lit(None).cast("date")).otherwise(
        F.try_to_date(text, ISO_DATE_FORMAT))


def conform_json(c, schema) -> Column:
    """JSON text → the declared struct: fields the schema does not declare
    are dropped, declared fields the text lacks are NULL, and the text
    ``null`` (or unparsable text) gives a NULL struct."""
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE"})
