"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  The index holds one entry (hash key, digest, doc_id) per
document, in files by bucket.  A bucket is a range of keys with a common bit
prefix; an overfull bucket is split by one more bit, as often as needed.  Keys
that occur once need no comparison.  Texts behind a repeated key are compared
byte by byte, so different texts with one key stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm.workspace import Workspace

BUCKET_ENTRIES = 1 << 20


def normal_text(text: Column) -> Column:
    """The text that is compared; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bit_prefix(key: Column, bits: int | Column) -> Column:
    """The leading bits of a 64-bit key, with a 1 in front, so that prefixes
    of different lengths differ."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.call_function("shiftright", F.shiftrightunsigned(key, 1), F.lit(63) - bits) \
        + F.call_function("shiftleft", F.lit(1).cast("long"), bits)


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """(leaf, bucket) for each key prefix of the returned length in use.

    A prefix is a bucket when its entries fit and those of its parent do not.
    Entries of one key cannot be split by bits; such a bucket stays overfull
    and spans several files.
    """
    depth = (entries.count() // capacity).bit_length() + 3
    leaves = entries.groupBy(bit_prefix(F.col("key"), depth).alias("leaf")).agg(F.count("*").alias("n"))
    bits = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")
    prefixes = leaves.select("leaf", "n", bits).withColumn(
        "prefix", F.expr(f"shiftright(leaf, {depth} - bits)"))
    fits = prefixes.groupBy("prefix").agg(F.sum("n").alias("held")).where(F.col("held") <= capacity)
    placed = prefixes.join(fits, "prefix", "left_semi").groupBy("leaf").agg(F.min("prefix").alias("bucket"))
    return leaves.join(placed, "leaf", "left").select("leaf", F.coalesce("bucket", "leaf").alias("bucket")), depth


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) with
    ``keep_id`` (smallest doc_id of the equal texts), ``group_size``, ``kept``
    and ``text_sha256`` of the compared text.

    NULL and empty texts are equal to each other.  Of rows that repeat the
    smallest doc_id each is kept.  Rows without doc_id are kept only when no
    equal text has one.  An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), normal_text(F.col("text")).alias("text")) \
        .withColumn("key", F.xxhash64("text"))
    entries = work.save(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "entries")
    directory, depth = bucket_directory(entries, capacity)
    directory = work.save(directory, "directory")
    index = entries.withColumn("leaf", bit_prefix(F.col("key"), depth)).join(directory, "leaf").drop("leaf")
    index = work.save(index.hint("rebalance", "bucket"), "index", partition_by="bucket")

    repeated = work.save(index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    chains = texts.join(repeated, "key", "left_semi").groupBy("key", "text") \
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    chains = work.save(chains, "chains")
    result = index.join(chains, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256")
    result = work.save(result, "result")
    work.keep_only("result")
    return result


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


# The same result for tests, over a view ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""
