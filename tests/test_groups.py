"""The group history and dimension as group lists arrive."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lifeline.operators.merge import merge_update
from lifeline.plans import groups
from lifeline.sources.tables import world_snapshots


def test_late_second_file_is_taken_up(spark, sf001, tmp_path):
    lists, root = world_snapshots(spark, sf001), str(tmp_path)
    first = F.min("source_file_modified_at").over(Window.partitionBy("source_file_date"))
    late = lists.withColumn("first", first).where("source_file_modified_at > first").select("raw_file_id")
    assert not late.isEmpty()
    groups.load_groups(spark, lists.join(late, "raw_file_id", "left_anti"), root)
    release = groups.load_groups(spark, lists, root)
    want = groups.group_dimension(groups.normalize_groups(lists))
    got = groups.stored_dimension(spark, release)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    history = spark.read.parquet(*release["history"])
    assert history.count() == groups.normalize_groups(lists).count()
    assert groups.load_groups(spark, lists, root) == release


def test_only_inactive_groups_are_updated(spark):
    # Invented groups: one inactive, one active, one not seen.
    rows = [("a", dt.date(2026, 1, 1), False), ("b", dt.date(2026, 1, 1), True), ("c", dt.date(2026, 1, 1), False)]
    table = spark.createDataFrame(rows, "world_id string, last_seen_date date, is_active boolean")
    seen = spark.createDataFrame([("a", dt.date(2026, 2, 1)), ("b", dt.date(2026, 2, 1)), ("x", dt.date(2026, 2, 1))], "world_id string, source_file_date date")
    found = merge_update(table, seen, ["world_id"], {"is_active": F.lit(True), "last_seen_date": F.col("s.source_file_date")}, ~F.col("t.is_active"))
    assert {tuple(r) for r in found.collect()} == {("a", dt.date(2026, 2, 1), True), rows[1], rows[2]}
