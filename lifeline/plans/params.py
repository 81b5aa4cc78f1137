"""Value lists for dashboard pickers, in display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.functions.normalize import NO_VOCATION, vocation_normalized
from lifeline.functions.periods import GRANULARITIES
from lifeline.plans.daily import daily_rows
from lifeline.plans.groups import normalize_groups
from lifeline.sources.tables import character_snapshots, world_snapshots


def _domain(df: DataFrame, parameter: str, value: Column, rank: Column | None = None) -> DataFrame:
    """Distinct non-NULL values with a sort rank (lower first, then value)."""
    v = df.select(value.cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return v.select(F.lit(parameter).alias("parameter"), "value",
                    (rank if rank is not None else F.lit(0)).alias("rank"))


def _yes_no(df: DataFrame, parameter: str, col: str) -> DataFrame:
    v = df.select(F.when(F.col(col), F.lit("Yes")).when(~F.col(col), F.lit("No")).alias("value"))
    return _domain(v, parameter, F.col("value"), None).withColumn(
        "rank", F.when(F.col("value") == "Yes", 0).otherwise(1))


def parameter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """(parameter, value, position) for every dashboard picker."""
    snaps = character_snapshots(spark, base_dir)
    groups = normalize_groups(world_snapshots(spark, base_dir))
    daily = daily_rows(snaps)
    parts = [
        _domain(snaps, "account_status", F.col("profile.account_status")),
        _domain(snaps, "sex", F.col("profile.sex")),
        _domain(groups, "location", F.col("location")),
        _domain(groups, "pvp_type", F.col("pvp_type")),
        _domain(groups, "transfer_type", F.col("transfer_type")),
        _domain(groups, "world_type", F.col("world_type")),
        _domain(groups, "world", F.trim(F.col("world"))),
        _domain(snaps.where(F.col("profile").isNotNull()), "vocation",
                vocation_normalized(F.col("profile.vocation")))
        .withColumn("rank", F.when(F.col("value") == NO_VOCATION, 0).otherwise(1)),
        _yes_no(daily, "in_guild", "in_guild"),
        _yes_no(daily, "owns_house", "owns_house"),
        _yes_no(daily, "is_married", "is_married"),
    ]
    gran = spark.createDataFrame([(g, i) for i, g in enumerate(GRANULARITIES)], "value string, rank int") \
        .select(F.lit("granularity").alias("parameter"), "value", "rank")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.unionByName(gran)
    w = Window.partitionBy("parameter").orderBy("rank", "value")
    return out.select("parameter", "value", F.row_number().over(w).cast("int").alias("position"))


# --- reference SQL (DuckDB) used by the tests ---------------------------------

PARAMETER_DOMAINS_SQL = """
WITH groups AS (
  SELECT w.* FROM world_snapshots, unnest(worlds.regular_worlds) AS t(w)
  UNION ALL
  SELECT w.* FROM world_snapshots, unnest(worlds.tournament_worlds) AS t(w)
),
daily AS (
  SELECT (profile.guild.name IS NOT NULL OR profile.guild.rank IS NOT NULL) AS in_guild,
         profile.houses IS NOT NULL AS owns_house, profile.married_to IS NOT NULL AS is_married
    FROM character_snapshots WHERE profile IS NOT NULL AND trim(profile.name) <> ''
),
v AS (
  SELECT DISTINCT 'account_status' AS parameter, profile.account_status AS value, 0 AS rank FROM character_snapshots
  UNION ALL SELECT DISTINCT 'sex', profile.sex, 0 FROM character_snapshots
  UNION ALL SELECT DISTINCT 'location', location, 0 FROM groups
  UNION ALL SELECT DISTINCT 'pvp_type', pvp_type, 0 FROM groups
  UNION ALL SELECT DISTINCT 'transfer_type', transfer_type, 0 FROM groups
  UNION ALL SELECT DISTINCT 'world_type', game_world_type, 0 FROM groups
  UNION ALL SELECT DISTINCT 'world', trim(name), 0 FROM groups
  UNION ALL SELECT DISTINCT 'vocation', x, CASE WHEN x = 'No Vocation' THEN 0 ELSE 1 END FROM (
    SELECT CASE WHEN lower(trim(profile.vocation)) LIKE '%druid%' THEN 'Druid'
                WHEN lower(trim(profile.vocation)) LIKE '%knight%' THEN 'Knight'
                WHEN lower(trim(profile.vocation)) LIKE '%monk%' THEN 'Monk'
                WHEN lower(trim(profile.vocation)) LIKE '%paladin%' THEN 'Paladin'
                WHEN lower(trim(profile.vocation)) LIKE '%sorcerer%' THEN 'Sorcerer'
                WHEN lower(trim(profile.vocation)) = 'none' THEN 'No Vocation'
                ELSE profile.vocation END AS x FROM character_snapshots)
  UNION ALL SELECT DISTINCT 'in_guild', CASE WHEN in_guild THEN 'Yes' ELSE 'No' END,
                   CASE WHEN in_guild THEN 0 ELSE 1 END FROM daily
  UNION ALL SELECT DISTINCT 'owns_house', CASE WHEN owns_house THEN 'Yes' ELSE 'No' END,
                   CASE WHEN owns_house THEN 0 ELSE 1 END FROM daily
  UNION ALL SELECT DISTINCT 'is_married', CASE WHEN is_married THEN 'Yes' ELSE 'No' END,
                   CASE WHEN is_married THEN 0 ELSE 1 END FROM daily
  UNION ALL SELECT * FROM (VALUES ('granularity', 'Day', 0), ('granularity', 'Week', 1),
                                  ('granularity', 'Month', 2), ('granularity', 'Quarter', 3))
)
SELECT parameter, value,
       CAST(row_number() OVER (PARTITION BY parameter ORDER BY rank, value) AS INTEGER) AS position
  FROM v WHERE value IS NOT NULL"""
