"""Group (game world) snapshots: normalisation of the daily group lists and
the current group dimension with its lifespan."""

from __future__ import annotations

import hashlib
import os
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.functions.normalize import group_id
from lifeline.functions.parse import iso_date
from lifeline.operators.dedupe import keep_first
from lifeline.operators.merge import merge_update, merge_upsert
from lifeline.session import checkpoint_root
from lifeline.sources import storage
from lifeline.sources.releases import Releases
from lifeline.sources.tables import world_snapshots

STALE_DAYS = 7

GROUP_COLUMNS = ["snapshot_id", "world_id", "world", "status", "players_online", "location",
                 "pvp_type", "premium_only", "transfer_type", "battleye_protected",
                 "battleye_date", "world_type", "tournament_type", "source_file_date"]

DIMENSION_COLUMNS = ["world_id", "world_name", "location", "pvp_type", "premium_only",
                     "transfer_type", "battleye_protected", "battleye_date", "world_type",
                     "tournament_type", "first_seen_date", "last_seen_date", "is_active"]

# A list that names the same group twice is settled by these attributes,
# ascending, so the choice does not depend on row order.
TIE_BREAK = ["location", "pvp_type", "transfer_type", "world_type"]

ATTRIBUTES = ["world_name", "location", "pvp_type", "premium_only", "transfer_type",
              "battleye_protected", "battleye_date", "world_type", "tournament_type"]


def normalize_groups(raw: DataFrame) -> DataFrame:
    """One typed row per element of the regular and tournament lists.

    world_id = SHA-1 of the lower-case trimmed name, so case and blanks do
    not split a group; battleye_date is NULL for 'release', empty or invalid
    text; tournament_type is NULL for regular groups."""
    def part(list_col: str, tournament: bool) -> DataFrame:
        g = F.col("__g")
        return (raw.select("raw_file_id", "source_file_date", "source_file_modified_at",
                           F.explode(F.col(f"worlds.{list_col}")).alias("__g"))
                   .select(F.col("raw_file_id").alias("snapshot_id"),
                           group_id(g.getField("name")).alias("world_id"),
                           g.getField("name").alias("world"),
                           g.getField("status").alias("status"),
                           g.getField("players_online").alias("players_online"),
                           g.getField("location").alias("location"),
                           g.getField("pvp_type").alias("pvp_type"),
                           g.getField("premium_only").alias("premium_only"),
                           g.getField("transfer_type").alias("transfer_type"),
                           g.getField("battleye_protected").alias("battleye_protected"),
                           iso_date(g.getField("battleye_date")).alias("battleye_date"),
                           g.getField("game_world_type").alias("world_type"),
                           (g.getField("tournament_world_type") if tournament
                            else F.lit(None).cast("string")).alias("tournament_type"),
                           "source_file_date", "source_file_modified_at"))
    return part("regular_worlds", False).unionByName(part("tournament_worlds", True))


def group_dimension(groups: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """One row per group id: attributes of its newest sighting (later file
    of a re-sent day wins), first and last sighting, and whether it was seen
    within ``stale_days`` of the newest day of any group."""
    return mark_active(newest_sightings(groups).withColumn("is_active", F.lit(True))
                       .select(*DIMENSION_COLUMNS), stale_days)


def newest_first(name: str) -> list[Column]:
    """The order in which a group's rows count; ``name`` is the column of its name."""
    return [F.col("source_file_date").desc(), F.col("source_file_modified_at").desc_nulls_last(),
            F.col("snapshot_id").desc(), *[F.col(c).asc_nulls_last() for c in (name, *TIE_BREAK)]]


def newest_sightings(groups: DataFrame) -> DataFrame:
    """Per group id of a batch of group rows: attributes of its newest
    sighting and the first and last day it was seen in the batch."""
    named = groups.withColumnRenamed("world", "world_name")
    latest = keep_first(named, ["world_id"],
                        newest_first("world_name"))
    span = named.groupBy("world_id").agg(F.min("source_file_date").alias("first_seen_date"),
                                         F.max("source_file_date").alias("last_seen_date"))
    return latest.select("world_id", *ATTRIBUTES).join(span, "world_id")


def mark_active(dimension: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """is_active = seen within ``stale_days`` of the newest sighting of any
    group (a one-row aggregate broadcast to every row)."""
    newest = dimension.agg(F.max("last_seen_date").alias("__newest"))
    return (dimension.crossJoin(F.broadcast(newest))
                     .withColumn("is_active",
                                 F.col("last_seen_date") >= F.date_sub(F.col("__newest"), stale_days))
                     .select(*DIMENSION_COLUMNS))


def upsert_dimension(dimension: DataFrame, groups: DataFrame,
                     stale_days: int = STALE_DAYS) -> DataFrame:
    """Upsert a batch of group rows newer than the dimension: matched groups
    take the newest attributes and last sighting and keep their first
    sighting, new groups are inserted, others stay; then stale groups are
    marked inactive.

    Folding several days in one batch gives the same rows as one day per
    step: the newest sighting wins either way and first/last sightings are
    a min and a max."""
    src = newest_sightings(groups).withColumn("is_active", F.lit(True))
    merged = merge_upsert(
        dimension.select(*DIMENSION_COLUMNS), src.select(*DIMENSION_COLUMNS), ["world_id"],
        set_exprs={"first_seen_date": F.least(F.col("t.first_seen_date"), F.col("s.first_seen_date")),
                   "last_seen_date": F.greatest(F.col("t.last_seen_date"), F.col("s.last_seen_date"))})
    return mark_active(merged, stale_days)


def reactivate_seen(dimension: DataFrame, sightings: DataFrame) -> DataFrame:
    """Set inactive groups found in ``sightings`` (world_id, source_file_date)
    active again, with last_seen_date the later of both; active groups,
    unmatched groups and every other column stay as they are."""
    return merge_update(
        dimension, sightings, ["world_id"],
        {"is_active": F.lit(True),
         "last_seen_date": F.greatest(F.col("t.last_seen_date"), F.col("s.source_file_date"))},
        condition=~F.col("t.is_active"))


def load_groups(spark: SparkSession, worlds: DataFrame, root: str) -> dict[str, Any]:
    """Add the files of ``worlds`` that are not in the store at ``root`` yet, and
    bring the newest sighting of each group up to date; returns the release.

    Files are known by their key, so a second file for a stored day is taken up too:
    of a group's rows for its last day, that of the later file counts.
    """
    store = Releases(spark, root)
    before = store.latest()
    if before:
        loaded = spark.read.parquet(*before["history"]).select(F.col("snapshot_id").alias("raw_file_id")).distinct()
        worlds = worlds.join(loaded, "raw_file_id", "left_anti")
    part = store.write(normalize_groups(worlds), "history")
    new = spark.read.parquet(part)
    if new.isEmpty():
        return before
    rows = new.withColumn("first_seen_date", F.col("source_file_date"))
    if before:
        rows = rows.unionByName(spark.read.parquet(before["sightings"]))
    first = rows.groupBy("world_id").agg(F.min("first_seen_date").alias("first_seen_date"))
    newest = keep_first(rows.drop("first_seen_date"), ["world_id"], newest_first("world")).join(first, "world_id")
    return store.commit(before, history=[*before.get("history", []), part], sightings=store.write(newest, "sightings"))


def stored_dimension(spark: SparkSession, release: dict[str, Any]) -> DataFrame:
    """The current group dimension of a release."""
    sightings = spark.read.parquet(release["sightings"]).withColumnsRenamed({"world": "world_name", "source_file_date": "last_seen_date"})
    return mark_active(sightings.withColumn("is_active", F.lit(True)).select(*DIMENSION_COLUMNS))


def _load_all(spark: SparkSession, base_dir: str) -> dict[str, Any]:
    key = hashlib.sha1(storage.full_path(spark, base_dir).encode()).hexdigest()[:16]
    return load_groups(spark, world_snapshots(spark, base_dir), os.path.join(checkpoint_root(spark), f"groups-{key}"))


def group_dimension_lifespan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current group dimension, kept up to date as group lists arrive."""
    return stored_dimension(spark, _load_all(spark, base_dir))


def group_dimension_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_dimension(normalize_groups(world_snapshots(spark, base_dir)))


def group_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group history: every element of every daily list as a typed row, each
    file loaded once."""
    return spark.read.parquet(*_load_all(spark, base_dir)["history"]).select(*GROUP_COLUMNS)


# --- reference SQL (DuckDB) used by the tests ---------------------------------

GROUPS_CTE = """
groups AS (
  SELECT raw_file_id AS snapshot_id, sha1(lower(trim(g.name))) AS world_id, g.name AS world,
         g.status, g.players_online, g.location, g.pvp_type, g.premium_only, g.transfer_type,
         g.battleye_protected, try_strptime(trim(g.battleye_date), '%Y-%m-%d')::DATE AS battleye_date,
         g.game_world_type AS world_type, NULL::VARCHAR AS tournament_type, source_file_date,
         source_file_modified_at
    FROM world_snapshots, unnest(worlds.regular_worlds) AS t(g)
  UNION ALL
  SELECT raw_file_id, sha1(lower(trim(g.name))), g.name, g.status, g.players_online, g.location,
         g.pvp_type, g.premium_only, g.transfer_type, g.battleye_protected,
         try_strptime(trim(g.battleye_date), '%Y-%m-%d')::DATE, g.game_world_type,
         g.tournament_world_type, source_file_date, source_file_modified_at
    FROM world_snapshots, unnest(worlds.tournament_worlds) AS t(g)
),
group_dim AS (
  SELECT l.world_id, l.world AS world_name, l.location, l.pvp_type, l.premium_only,
         l.transfer_type, l.battleye_protected, l.battleye_date, l.world_type, l.tournament_type,
         s.first_seen_date, s.last_seen_date,
         s.last_seen_date >= (SELECT max(source_file_date) FROM groups) - 7 AS is_active
    FROM (SELECT * FROM groups
          QUALIFY row_number() OVER (PARTITION BY world_id ORDER BY source_file_date DESC,
                  source_file_modified_at DESC NULLS LAST, snapshot_id DESC, world NULLS LAST,
                  location NULLS LAST, pvp_type NULLS LAST, transfer_type NULLS LAST,
                  world_type NULLS LAST) = 1) l
    JOIN (SELECT world_id, min(source_file_date) AS first_seen_date,
                 max(source_file_date) AS last_seen_date FROM groups GROUP BY 1) s
      USING (world_id)
)"""

GROUP_SNAPSHOT_NORMALIZE_SQL = "WITH " + GROUPS_CTE + """
SELECT snapshot_id, world_id, world, status, players_online, location, pvp_type, premium_only,
       transfer_type, battleye_protected, battleye_date, world_type, tournament_type,
       source_file_date FROM groups"""

GROUP_DIMENSION_LIFESPAN_SQL = "WITH " + GROUPS_CTE + """
SELECT * FROM group_dim"""
