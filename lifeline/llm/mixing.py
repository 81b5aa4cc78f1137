"""Mixing of sources to target weights by Poisson replication.

Each source has a target share of the characters of the mixed corpus.  That
gives the mean number of times its documents repeat.  A document's own number
is drawn from the Poisson distribution with that mean by inverting it at a
uniform number hashed from the document and a seed.  So any task finds the
same number, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm.workspace import Workspace

# Shares follow the source sizes to this power: small sources gain weight.
SMOOTHING = 0.7
# A mean above this is drawn as a sum of equal parts.  20 terms then hold the
# distribution to within a double's precision.
PART_MEAN = 2.0
TERMS = 20


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = SMOOTHING,
                     epochs: float = 1.0) -> DataFrame:
    """(source, rate): the mean repetition of each source's documents.

    ``weights`` (source, weight) need not add up to 1; a source that it lacks
    gets none.  Without it, shares follow the smoothed sizes.  The mix has
    ``epochs`` times the characters of ``docs``.  A source of empty texts only
    keeps the rate ``epochs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), "weight")
        shares = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left") \
            .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total, whole = shares.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    rate = F.col("weight") * F.lit(epochs * (total or 0)) / F.lit(whole or 1.0) / F.col("size")
    return shares.select("source", F.when(F.col("size") > 0, rate).otherwise(F.lit(epochs)).alias("rate"))


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson distribution at 0 .. TERMS."""
    term = lambda j: F.exp(-mean) * F.pow(mean, j) / F.factorial(j)
    return F.transform(F.sequence(F.lit(0), F.lit(TERMS)), lambda k: F.aggregate(
        F.sequence(F.lit(0), k), F.lit(0.0), lambda total, j: total + term(j)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = SMOOTHING,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents, each as often as drawn, in random order over all
    partitions; ``copy`` numbers the copies of a row from 1 and replaces an
    input column of that name.

    All columns are kept.  NULL is a source of its own.  Rows that are equal
    in doc_id and text get equal numbers.  An empty table stays empty.
    """
    work = Workspace(docs.sparkSession, "mixing")
    rates = work.save(repetition_rates(docs, weights, smoothing, epochs), "rates")
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    draws = work.save(rates.select(F.col("source").alias("of"), parts.alias("parts"),
                                   poisson_steps(F.col("rate") / parts).alias("steps")), "draws")
    work.drop("rates")

    rows = docs.drop("copy").select(F.struct("*").alias("row"))
    rows = rows.join(draws, F.col("row.source").eqNullSafe(F.col("of"))) \
        .withColumn("id", F.xxhash64(F.lit(seed), "row.doc_id", "row.text"))
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64("id", i), 11) / F.lit(float(1 << 53))
    number = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, i: n + F.size(
        F.filter("steps", lambda step: step <= uniform(i))))
    copies = rows.withColumn("number", number).where("number > 0") \
        .select("row", "id", F.explode(F.expr("sequence(1, number)")).alias("copy")) \
        .withColumn("place", F.xxhash64("id", "copy", F.lit("place")))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table, mixed to smoothed source weights."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
