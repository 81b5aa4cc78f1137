"""Date dimension: one row per day with keys, calendar attributes and
flags, built with ``sequence`` + ``explode`` and seeded once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.session import checkpoint_root
from lifeline.sources import storage

FIRST_DAY, LAST_DAY = "2025-01-01", "2030-12-31"


def build_calendar(spark: SparkSession, start, end) -> DataFrame:
    """Calendar rows for every day in [start, end].  Weeks start on Monday;
    iso_year is the year of the week's Thursday, so 2029-12-31 belongs to
    ISO year 2030.  The day sequence is generated in one row and exploded;
    use ``build_calendar_from`` to derive the range from data instead."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame, date_col: str = "full_date") -> DataFrame:
    d = F.col(date_col)
    week_start = F.date_trunc("week", d).cast("date")
    quarter_start = F.date_trunc("quarter", d).cast("date")
    iso_year = F.year(F.date_add(week_start, 3))
    dow_iso = F.pmod(F.dayofweek(d) + 5, 7) + 1
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year_key"),
        (F.year(d) * 100 + F.quarter(d)).alias("quarter_key"),
        F.date_format(d, "yyyyMM").cast("int").alias("month_key"),
        (iso_year * 100 + F.weekofyear(d)).alias("week_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.concat(F.year(d), F.lit("-Q"), F.quarter(d)).alias("quarter_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.date_format(d, "MMM/yy").alias("month_year_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
        F.weekofyear(d).alias("iso_week"),
        iso_year.alias("iso_year"),
        (iso_year * 100 + F.weekofyear(d)).alias("iso_year_week"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("day_of_year"),
        dow_iso.alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short_name"),
        (F.dayofmonth(d) == 1).alias("is_first_day_of_month"),
        (d == F.last_day(d)).alias("is_last_day_of_month"),
        (dow_iso <= 5).alias("is_weekday"),
        (dow_iso >= 6).alias("is_weekend"),
    )


def build_calendar_from(dates: DataFrame, date_col: str = "source_file_date",
                        to_year_end: bool = True) -> DataFrame:
    """Calendar spanning the dates of a DataFrame (first day to the end of
    the last day's year), generated next to the data with no driver round
    trip."""
    span = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    hi = F.make_date(F.year("hi"), F.lit(12), F.lit(31)) if to_year_end else F.col("hi")
    days = span.select(F.explode(F.sequence(F.col("lo"), hi, F.expr("INTERVAL 1 DAY")))
                       .alias("full_date"))
    return calendar_attributes(days)


def is_seeded(spark: SparkSession, path: str) -> bool:
    """True when a calendar is already stored at ``path``."""
    return storage.exists(spark, path) and not spark.read.schema("full_date date").parquet(path).isEmpty()


def seed_calendar(spark: SparkSession, path: str, start: dt.date | str,
                  end: dt.date | str) -> bool:
    """Write the calendar once; returns False when it was already there."""
    if is_seeded(spark, path):
        return False
    build_calendar(spark, start, end).write.mode("overwrite").parquet(path)
    return True


def calendar_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored calendar of a fixed range, written by the first call only."""
    path = f"{checkpoint_root(spark).rstrip('/')}/calendar-{FIRST_DAY}-{LAST_DAY}"
    seed_calendar(spark, path, FIRST_DAY, LAST_DAY)
    return spark.read.parquet(path)
