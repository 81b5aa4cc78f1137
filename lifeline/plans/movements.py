"""Where entities go and what the collector missed: moves between groups, deaths
and their aftermath, and lists that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.functions.normalize import group_id, is_blank
from lifeline.functions.parse import utc_timestamp
from lifeline.plans.daily import published_behavior
from lifeline.plans.groups import group_dimension_of
from lifeline.sources.tables import character_snapshots, ranking_pages, world_snapshots

AFTER_DAYS = 30


def _rows_after(fact: DataFrame, flag: str) -> DataFrame:
    """(entity, since, seen_later, active_later): whether an entity was active
    ``AFTER_DAYS`` days after the day ``since``; one row for each day it was seen then."""
    return fact.select("entity", F.date_sub("snapshot_date", AFTER_DAYS).alias("since"), F.lit(True).alias("seen_later"),
                       F.coalesce(F.col(flag), F.lit(False)).alias("active_later"))


def transfer_flows(fact: DataFrame) -> DataFrame:
    """Monthly moves between groups in a daily fact (entity, snapshot_date, world,
    is_active_30d).  Days without a group are skipped, so a move counts however long
    the entity was away; moving back and forth counts each time."""
    placed = fact.where(~is_blank("world")).select("entity", "snapshot_date", F.lower(F.trim("world")).alias("to_world"))
    before = F.lag("to_world").over(Window.partitionBy("entity").orderBy("snapshot_date"))
    moves = placed.withColumn("from_world", before).where("from_world <> to_world")
    later = _rows_after(fact, "is_active_30d").withColumnRenamed("since", "snapshot_date")
    return moves.join(later, ["entity", "snapshot_date"], "left") \
        .groupBy(F.trunc("snapshot_date", "month").alias("month"), "from_world", "to_world") \
        .agg(F.count("*").alias("transfers"), F.countDistinct("entity").alias("entities"),
             F.count_if("active_later").alias("active_30d_later"))


def group_transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly moves of entities between groups, and how many movers stay active."""
    return transfer_flows(published_behavior(spark, base_dir))


def listed_deaths(snapshots: DataFrame) -> DataFrame:
    """Each death once, however often it is listed: entity, died_at, whether a
    player took part in the kill, and the day that listed it first."""
    listed = snapshots.where(~is_blank("profile.name")).select(
        F.trim("profile.name").alias("entity"), "source_file_date", F.explode("deaths").alias("death"))
    by_player = F.exists("death.killers", lambda killer: F.coalesce(killer["player"], F.lit(False)))
    return listed.select("entity", "source_file_date", utc_timestamp("death.time").alias("died_at"),
                         F.coalesce(by_player, F.lit(False)).alias("by_player")) \
        .where("died_at IS NOT NULL").groupBy("entity", "died_at") \
        .agg(F.bool_or("by_player").alias("killed_by_player"), F.min("source_file_date").alias("listed_on"))


def death_retention(deaths: DataFrame, fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly deaths by kind of group and killer, and who is seen and active
    30 days later.  The group is that of the day the death was first listed."""
    home = fact.select("entity", F.col("snapshot_date").alias("listed_on"), group_id("world").alias("world_id"))
    later = _rows_after(fact, "is_active_7d")
    return deaths.withColumn("since", F.to_date("died_at")).join(home, ["entity", "listed_on"], "left") \
        .join(groups.select("world_id", "pvp_type"), "world_id", "left").join(later, ["entity", "since"], "left") \
        .groupBy(F.trunc("since", "month").alias("month"), "pvp_type", "killed_by_player") \
        .agg(F.count("*").alias("deaths"), F.countDistinct("entity").alias("entities"),
             F.count_if("seen_later").alias("observed_30d_later"), F.count_if("active_later").alias("active_30d_later"))


def death_retention_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether deaths drive entities away."""
    return death_retention(listed_deaths(character_snapshots(spark, base_dir)), published_behavior(spark, base_dir),
                           group_dimension_of(spark, base_dir))


def reconcile_collection(worlds: DataFrame, rankings: DataFrame, entities: DataFrame) -> DataFrame:
    """Per day and group whether the group list, the ranking and the entity
    snapshots have it, and how many ranked names were not fetched that day.

    Groups compare trimmed and without case, names as written."""
    day = "source_file_date"
    same = lambda group: F.lower(F.trim(group)).alias("world")
    listed = worlds.select(day, F.explode("worlds.regular_worlds.name").alias("name")).select(day, same("name"))
    pages = rankings.select(day, same("highscores.world"), F.explode_outer("highscores.highscore_list.name").alias("name"))
    fetched = entities.select(day, same("profile.world"), F.col("profile.name").alias("name"))
    anywhere = fetched.select(day, "name").distinct().withColumn("is_fetched", F.lit(True))
    named = lambda rows: rows.withColumn("name", F.when(~is_blank("name"), F.col("name"))).distinct()

    # One row per source, day, group and name, so that counts are plain counts.
    ranked = named(pages).join(anywhere, [day, "name"], "left")
    rows = listed.distinct().withColumn("source", F.lit("listed")) \
        .unionByName(ranked.withColumn("source", F.lit("ranked")), allowMissingColumns=True) \
        .unionByName(named(fetched).withColumn("source", F.lit("fetched")), allowMissingColumns=True)
    has = lambda source: F.bool_or(F.col("source") == source).alias(source)
    names = lambda source: F.count_if((F.col("source") == source) & F.col("name").isNotNull()).alias(f"{source}_names")
    missed = F.count_if((F.col("source") == "ranked") & F.col("name").isNotNull() & F.col("is_fetched").isNull())
    return rows.where(~is_blank("world")).groupBy(day, "world").agg(
        has("listed"), has("ranked"), has("fetched"), names("ranked"), names("fetched"), missed.alias("unfetched_names"))


def collection_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the collector missed, per day and group."""
    return reconcile_collection(world_snapshots(spark, base_dir), ranking_pages(spark, base_dir), character_snapshots(spark, base_dir))


# --- the same results for tests, over views of the raw tables -------------------

COLLECTION_RECONCILIATION_SQL = r"""
WITH listed AS (
  SELECT DISTINCT source_file_date AS d, lower(trim(g.name)) AS w FROM world_snapshots, unnest(worlds.regular_worlds) AS t(g)
), pages AS (
  SELECT DISTINCT source_file_date AS d, lower(trim(highscores.world)) AS w, highscores.highscore_list AS entries FROM ranking_pages
), ranked AS (
  SELECT DISTINCT d, w, h.name AS n FROM pages, unnest(entries) AS t(h) WHERE regexp_matches(h.name, '\S')
), fetched AS (
  SELECT DISTINCT source_file_date AS d, lower(trim(profile.world)) AS w, profile.name AS n FROM character_snapshots
), keys AS (SELECT d, w FROM listed UNION SELECT d, w FROM pages UNION SELECT d, w FROM fetched)
SELECT d AS source_file_date, w AS world,
       (d, w) IN (SELECT (d, w) FROM listed) AS listed, (d, w) IN (SELECT (d, w) FROM pages) AS ranked,
       EXISTS (SELECT 1 FROM fetched f WHERE f.d = k.d AND f.w = k.w) AS fetched,
       (SELECT count(*) FROM ranked r WHERE r.d = k.d AND r.w = k.w) AS ranked_names,
       (SELECT count(*) FROM fetched f WHERE f.d = k.d AND f.w = k.w AND regexp_matches(f.n, '\S')) AS fetched_names,
       (SELECT count(*) FROM ranked r WHERE r.d = k.d AND r.w = k.w
           AND NOT EXISTS (SELECT 1 FROM fetched f WHERE f.d = r.d AND f.n = r.n)) AS unfetched_names
  FROM keys k WHERE regexp_matches(w, '\S')"""
