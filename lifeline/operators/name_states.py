"""The names of resolved entities as validity intervals, and when their locks end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVED_CURRENT = "observed_current"
OBSERVED_HISTORICAL = "observed_historical"
INFERRED_HISTORICAL = "inferred_historical"

RELEASE_DAYS = 7
EXPIRY_DAYS = 180


def name_intervals(seen: DataFrame) -> DataFrame:
    """Intervals of every name an entity carries or lists as a former one.

    ``seen`` has a row per entity, day and name: character_id, day, name, world
    and locked_names (its own name included).  A listed name is an observed one
    when the entity carried it before, else an inferred one.  An interval goes
    on over successive snapshots of its entity, whatever the days between them.

    A name keeps its entity's lock until ``closed_on``, for one of these reasons
    (``closed_by``; the earliest counts):

    * released: the entity was seen more than 7 days later and had not listed the name again;
    * expired: the name was not listed for 180 days;
    * reappeared: a former name became the current name of some entity.

    All rules come from one ordered pass over an entity's names and one over each
    name's entities, so nothing is written day by day.
    """
    by_entity = Window.partitionBy("character_id").orderBy("at")
    seen = seen.withColumn("at", F.unix_date("day")) \
        .withColumn("turn", F.dense_rank().over(by_entity)) \
        .withColumn("seen_after_gap", F.min("day").over(by_entity.rangeBetween(RELEASE_DAYS + 1, Window.unboundedFollowing)))
    newest = seen.agg(F.max("day").alias("newest"))

    names = seen.select("character_id", "day", "turn", "seen_after_gap", "world", F.col("name").alias("own"),
                        F.explode("locked_names").alias("name"))
    is_own = F.col("name") == F.col("own")
    carried = F.min(F.when(is_own, F.col("day"))).over(Window.partitionBy("character_id", "name"))
    names = names.withColumn("carried_from", carried).select(
        "character_id", "name", "day", "turn", "seen_after_gap", F.when(is_own, F.col("world")).alias("world"),
        F.when(is_own, OBSERVED_CURRENT).when(F.col("carried_from") < F.col("day"), OBSERVED_HISTORICAL)
         .otherwise(INFERRED_HISTORICAL).alias("name_type")).distinct()

    kind = ["character_id", "name", "name_type", "world"]
    islands = names.withColumn("island", F.col("turn") - F.row_number().over(Window.partitionBy(*kind).orderBy("turn"))) \
        .groupBy(*kind, "island").agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to"),
                                      F.max_by("seen_after_gap", "day").alias("seen_after_gap"))

    listed_again = F.lead("valid_from").over(Window.partitionBy("character_id", "name").orderBy("valid_from", "valid_to"))
    later_owners = Window.partitionBy("name").orderBy(F.unix_date("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    taken = F.min(F.when(F.col("name_type") == OBSERVED_CURRENT, F.col("valid_from"))).over(later_owners)
    intervals = islands.withColumn("listed_again", listed_again).withColumn("taken_on", taken) \
        .join(F.broadcast(newest))  # one row
    expiry = F.date_add("valid_to", EXPIRY_DAYS)

    def unless_listed(day):
        return F.when(F.col("listed_again").isNull() | (F.col("listed_again") > day), day)

    ends = {"released": unless_listed(F.col("seen_after_gap")),
            "expired": F.when(expiry <= F.col("newest"), unless_listed(expiry)),
            "reappeared": F.when(F.col("name_type") != OBSERVED_CURRENT, F.col("taken_on"))}
    first = F.array_min(F.filter(F.array(*[F.struct(end.alias("day"), F.lit(reason).alias("reason"))
                                           for reason, end in ends.items()]), lambda e: e["day"].isNotNull()))
    return intervals.withColumn("end", first).select(
        "character_id", "name", "world", "name_type", "valid_from", "valid_to",
        F.col("end.day").alias("closed_on"), F.col("end.reason").alias("closed_by"))
