"""Rows are dealt out to tasks of a bounded size, whatever their bytes."""

from pyspark.sql import functions as F

from lifeline.operators import dealing


def test_tasks_stay_small_when_rows_shrink_to_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    # Made-up days of 1000 entities; a shuffle packs them into a few kilobytes.
    days = spark.range(20_000).select((F.col("id") % 1000).alias("entity"), F.lit("same").alias("world"))
    dealt = dealing.dealt_out(days, "entity").withColumn("task", F.spark_partition_id())
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 2_000
    assert dealt.select("entity", "task").distinct().count() == 1000
    assert dealt.count() == 20_000
