"""Training dialogues from every participant's point of view.

A conversation with several speakers becomes one dialogue for each of them:
that speaker's turns are the assistant's, which the model learns, and all
others are turns of named users, which are only context.  System turns stay
what they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
NAMELESS = "unknown"
# A longer dialogue continues in further rows, so that a row stays small.
TURNS_PER_ROW = 512


def speaker_dialogues(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """One row per conversation, speaker and part of ``turns`` (conv_id, turn,
    role, text; other columns are ignored).

    ``segments`` are the pieces of the rendered dialogue in order, each with
    ``learned``: whether the loss counts it; joined they are the prompt.  The
    header of an assistant turn is context, its text and end mark are learned.

    Speakers are the roles but ``system``; a NULL role is the speaker
    ``unknown``.  A conversation of system turns only has no speaker and gives no row.  A
    NULL text is an empty turn.  A row that repeats another one is the same
    turn; different texts with one turn number follow in text order.  Turns
    without a number come first.  Rows without conv_id cannot be told apart,
    so each is a conversation of its own.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(NAMELESS)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct() \
        .withColumn("alone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0))
    speakers = rows.where(F.col("role") != SYSTEM).select(
        F.col("conv_id").alias("of"), F.col("alone").alias("of_alone"), F.col("role").alias("speaker")).distinct()
    views = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("alone") == F.col("of_alone")))

    own = F.col("role") == F.col("speaker")
    header = F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM) \
        .otherwise(F.concat(F.lit("user name="), "role"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    views = views.select(
        "conv_id", "alone", "speaker", "turn", "text",
        F.floor(F.coalesce("turn", F.lit(0)) / turns_per_row).alias("part"),
        F.array(segment(F.concat(F.lit("<|im_start|>"), header, F.lit("\n")), F.lit(False)),
                segment(F.concat("text", F.lit("<|im_end|>")), own),
                segment(F.lit("\n"), F.lit(False))).alias("segments"))
    rendered = views.groupBy("conv_id", "alone", "speaker", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "text", "segments"))).alias("turns"))
    return rendered.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                           F.flatten("turns.segments").alias("segments"))


def conversation_dialogues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every speaker's view of the whole ``conversations`` table."""
    return speaker_dialogues(spark.read.parquet(f"{base_dir}/conversations.parquet"))


# Turns and learned characters of each view, for tests over a view ``conversations``.
DIALOGUE_TOTALS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), speakers AS (
    SELECT DISTINCT conv_id, role AS speaker FROM turns WHERE role <> 'system'
)
SELECT conv_id, speaker, count(*) AS n_turns,
       sum(CASE WHEN role = speaker THEN length(text) + length('<|im_end|>') ELSE 0 END) AS learned
FROM turns JOIN speakers USING (conv_id)
GROUP BY conv_id, speaker
"""
