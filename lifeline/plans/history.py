"""Entity snapshot history: flatten, clean and type raw entity rows, and
insert each file's rows once into a history dataset partitioned by the
snapshot day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.functions.normalize import (
    group_id, loyalty_title, none_to_null, null_if_all_null, vocation_normalized,
)
from lifeline.functions.parse import iso_date, utc_timestamp
from lifeline.operators.merge import apply_corrections, new_rows
from lifeline.sources import storage
from lifeline.sources.tables import character_snapshots

HISTORY_COLUMNS = [
    "snapshot_id", "name", "traded", "deletion_at", "former_names", "title", "unlocked_titles",
    "sex", "vocation", "vocation_normalized", "level", "achievement_points", "world_id", "world",
    "former_worlds", "residence", "married_to", "guild", "last_login_at", "comment", "position",
    "account_status", "loyalty_title", "source_file_date", "api_timestamp",
]


def _person(x):
    return F.struct(x.getField("name").alias("name"), x.getField("player").alias("player"),
                    x.getField("traded").alias("traded"),
                    F.nullif(F.trim(x.getField("summon")), F.lit("")).alias("summon"))


def normalize_entities(raw: DataFrame) -> DataFrame:
    """One typed history row per raw row (repeated rows and re-sent files
    kept, each under its own file key)."""
    def p(field):
        return F.col(f"profile.{field}")

    ai = F.col("account_information")
    ai_empty = ai.isNull() | (ai.getField("position").isNull()
                              & ai.getField("loyalty_title").isNull()
                              & ai.getField("created").isNull())
    houses = F.transform(p("houses"), lambda h: F.struct(
        h.getField("houseid").cast("string").alias("house_id"), h.getField("name").alias("name"),
        h.getField("town").alias("town"), iso_date(h.getField("paid")).alias("paid_until_date")))
    deaths = F.transform(F.col("deaths"), lambda d: F.struct(
        utc_timestamp(d.getField("time")).alias("death_at"), d.getField("level").alias("level"),
        d.getField("reason").alias("reason"),
        F.transform(d.getField("assists"), _person).alias("assists"),
        F.transform(d.getField("killers"), _person).alias("killers")))
    return raw.select(
        F.col("raw_file_id").alias("snapshot_id"),
        p("name").alias("name"),
        F.coalesce(p("traded"), F.lit(False)).alias("traded"),
        utc_timestamp(p("deletion_date")).alias("deletion_at"),
        p("former_names").alias("former_names"),
        none_to_null(p("title")).alias("title"),
        p("unlocked_titles").alias("unlocked_titles"),
        p("sex").alias("sex"),
        none_to_null(p("vocation")).alias("vocation"),
        vocation_normalized(p("vocation")).alias("vocation_normalized"),
        p("level").alias("level"),
        p("achievement_points").alias("achievement_points"),
        group_id(p("world")).alias("world_id"),
        p("world").alias("world"),
        p("former_worlds").alias("former_worlds"),
        p("residence").alias("residence"),
        p("married_to").alias("married_to"),
        null_if_all_null(p("guild"), ["name", "rank"]).alias("guild"),
        utc_timestamp(p("last_login")).alias("last_login_at"),
        p("comment").alias("comment"),
        p("position").alias("position"),
        p("account_status").alias("account_status"),
        loyalty_title(ai).alias("loyalty_title"),
        "source_file_date",
        utc_timestamp("information.timestamp").alias("api_timestamp"),
        houses.alias("houses"),
        F.col("deaths_truncated"),
        deaths.alias("deaths"),
        F.when(ai_empty, F.lit(None)).otherwise(F.struct(
            ai.getField("position").alias("position"),
            ai.getField("loyalty_title").alias("loyalty_title"),
            utc_timestamp(ai.getField("created")).alias("created_at"))).alias("account_information"),
    )


def read_history(spark: SparkSession, history_dir: str, like: DataFrame) -> DataFrame:
    """The stored history, or an empty frame with the same schema."""
    if not storage.exists(spark, history_dir):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(history_dir)


def load_history(spark: SparkSession, raw: DataFrame, history_dir: str,
                 corrections: DataFrame | None = None,
                 correction_keys=("snapshot_id", "name", "api_timestamp"),
                 correction_columns=("former_names",)) -> int:
    """Append the rows of files not yet in the history (by file key),
    partitioned by snapshot day; curated point corrections are applied to
    the rows on their way in.  Returns the number of files added.

    Rerunning with the same raw input adds nothing."""
    rows = normalize_entities(raw)
    if corrections is not None:
        rows = apply_corrections(rows, corrections, list(correction_keys), list(correction_columns))
    stored = read_history(spark, history_dir, rows)
    fresh = new_rows(stored, rows, ["snapshot_id"])
    files = fresh.select("snapshot_id").distinct().count()
    if files:
        fresh.write.mode("append").partitionBy("source_file_date").parquet(history_dir)
    return files


def file_row_counts(history: DataFrame) -> DataFrame:
    """Rows stored per snapshot file: the check that a file was loaded once
    and whole."""
    return history.groupBy("snapshot_id", "source_file_date").agg(F.count(F.lit(1)).alias("rows"))


def entity_snapshot_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history rows of every raw entity row."""
    return normalize_entities(character_snapshots(spark, base_dir)).select(*HISTORY_COLUMNS)


# --- reference SQL (DuckDB) used by the tests ---------------------------------

ENTITY_SNAPSHOT_NORMALIZE_SQL = """
SELECT raw_file_id AS snapshot_id, profile.name AS name,
       coalesce(profile.traded, false) AS traded,
       try_strptime(profile.deletion_date, '%Y-%m-%dT%H:%M:%SZ') AS deletion_at,
       profile.former_names AS former_names,
       CASE WHEN lower(trim(profile.title)) = 'none' THEN NULL ELSE profile.title END AS title,
       profile.unlocked_titles AS unlocked_titles, profile.sex AS sex,
       CASE WHEN lower(trim(profile.vocation)) = 'none' THEN NULL ELSE profile.vocation END AS vocation,
       CASE WHEN lower(trim(profile.vocation)) LIKE '%druid%' THEN 'Druid'
            WHEN lower(trim(profile.vocation)) LIKE '%knight%' THEN 'Knight'
            WHEN lower(trim(profile.vocation)) LIKE '%monk%' THEN 'Monk'
            WHEN lower(trim(profile.vocation)) LIKE '%paladin%' THEN 'Paladin'
            WHEN lower(trim(profile.vocation)) LIKE '%sorcerer%' THEN 'Sorcerer'
            WHEN lower(trim(profile.vocation)) = 'none' THEN 'No Vocation'
            ELSE profile.vocation END AS vocation_normalized,
       profile.level AS level, profile.achievement_points AS achievement_points,
       sha1(lower(trim(profile.world))) AS world_id, profile.world AS world,
       profile.former_worlds AS former_worlds, profile.residence AS residence,
       profile.married_to AS married_to,
       CASE WHEN profile.guild.name IS NULL AND profile.guild.rank IS NULL THEN NULL
            ELSE profile.guild END AS guild,
       try_strptime(profile.last_login, '%Y-%m-%dT%H:%M:%SZ') AS last_login_at,
       profile.comment AS comment, profile.position AS position,
       profile.account_status AS account_status,
       CASE WHEN account_information IS NULL
              OR (account_information.position IS NULL AND account_information.loyalty_title IS NULL
                  AND account_information.created IS NULL) THEN 'Not Informed'
            WHEN account_information.loyalty_title IS NULL THEN 'No Loyalty Title'
            ELSE account_information.loyalty_title END AS loyalty_title,
       source_file_date,
       try_strptime(information.timestamp, '%Y-%m-%dT%H:%M:%SZ') AS api_timestamp
  FROM character_snapshots"""
