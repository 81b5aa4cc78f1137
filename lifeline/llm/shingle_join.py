"""Near-duplicate join on word shingles by parity sketches.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold.  Each shingle flips one bit of a document's
sketch, so two sketches differ in at most as many places as the sets have
members apart.  Cut into more blocks than that number, the sketches of a
linked pair agree in a whole block.  Such blocks are the join keys; a pair that shares
one is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.llm.components import connected_components
from lifeline.llm.hashing import distinct, mix, text_chunks, word_hashes
from lifeline.llm.workspace import Workspace

WORDS = 5
THRESHOLD = (80, 100)
# Blocks joined per document and size band.  Sketches with fewer blocks are
# drawn several times; of longer ones this many blocks are joined.  A pair at
# exactly the threshold agrees in each with a chance of a third, so all 48 miss
# it with a chance below 1e-8; a closer pair is safer still.
BLOCKS = 48
FILTER_WORDS = 4
# Members of a join key up to which all of them are compared with each other.
CROWD = 8
# Ratio of the sizes of sets that are looked up together.
SIZE_CLASS = 1.04


def size_bands(limit: int, threshold: tuple[int, int] = THRESHOLD) -> np.ndarray:
    """Lower ends of the size bands, up to one beyond ``limit``.  Sets of a
    linked pair lie in one band or in neighbouring bands."""
    part, whole = threshold
    ends = [1]
    while ends[-1] <= limit:
        ends.append(max(ends[-1] + 1, -(-ends[-1] * whole // part)))
    return np.array([*ends, -(-ends[-1] * whole // part) + 1], np.int64)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A text with fewer words than a shingle has its whole word sequence as one
    shingle; a text without words has none."""
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_chunks(column):
        h, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(h) - words + 1), np.uint64)
        for i in range(words):
            runs += h[i:i + len(runs)] * weights[i]
        runs = mix(runs)
        for start, end in zip(first[:-1], first[1:], strict=True):
            n = end - start
            if n >= words:
                yield distinct(runs[start:end - words + 1])
            elif n:
                yield mix((h[start:end] * weights[:n]).sum(keepdims=True) + np.uint64(n))
            else:
                yield h[:0]


def block_keys(shingles: np.ndarray, bands: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Join keys of one set: its sketch blocks, once for the set as the smaller
    one of a pair (its own band) and once as the larger one.  A block with one
    shingle or none is no key: it would match whoever quotes the same line."""
    part, whole = threshold
    own = int(np.searchsorted(bands, len(shingles), "right")) - 1
    keys = []
    for band in (own, own - 1):
        if band < 0:
            continue
        apart = int(bands[band + 1] - 1) * (whole - part) // part
        if not apart:  # only equal sets link; they are merged before the join
            continue
        blocks = apart + 1
        for draw in range(-(-BLOCKS // blocks)):
            x = mix(shingles + np.uint64(draw * 2 + 1))
            at = ((x >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            near = at < BLOCKS
            at = at[near].astype(np.int64)
            flipped = np.zeros(min(blocks, BLOCKS), np.uint64)
            np.bitwise_xor.at(flipped, at, mix(x[near]))
            place = mix(np.arange(len(flipped), dtype=np.uint64) + np.uint64((band << 40) + (draw << 20) + 7))
            keys.append(mix(flipped ^ place)[np.bincount(at, minlength=len(flipped)) > 1])
    return distinct(np.concatenate(keys)) if keys else shingles[:0]


def _sketches(words: int, threshold: tuple[int, int]):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bits", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])

    def run(batches):
        bands = size_bands(1 << 16, threshold)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), words):
                if len(shingles) >= bands[-2]:
                    bands = size_bands(2 * len(shingles), threshold)
                bits = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=64 * FILTER_WORDS) & 1
                rows.append((len(shingles), shingles.sum().view(np.int64), mix(shingles).sum().view(np.int64),
                             np.packbits(bits.astype(np.uint8)).view(np.int64),
                             block_keys(shingles, bands, threshold).view(np.int64)))
            if rows:
                columns = [pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), list(schema)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema=schema)

    return run, "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, keys array<long>"


def _sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return run, "doc_id long, shingles array<long>"


def _may_link(threshold: tuple[int, int]) -> Column:
    """Whether sizes and filter bits of sides a and b allow the threshold."""
    part, whole = threshold
    flips = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(FILTER_WORDS)),
                F.lit(0))
    return (F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * part) \
        & (flips * (whole + part) <= (F.col("n_a") + F.col("n_b")) * (whole - part))


def _links(pairs: DataFrame, sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold."""
    part, whole = threshold
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b") \
        .where(both * whole >= (F.size("x") + F.size("y") - both) * part).select("a", "b")


def _met(rows: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """The different pairs (a, b) of ``rows`` (key, node, n, bits) that share a key and may link."""
    one, two = (rows.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "bits"))) for s in "ab")
    return one.join(two, "key").where("node_a < node_b").where(_may_link(threshold)) \
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _met_by_rare_shingles(sets: DataFrame, apart: DataFrame, threshold: tuple[int, int], work: Workspace) -> DataFrame:
    """All pairs (a, b) of ``apart`` (node, component, n, bits) that may link and lie in
    different components, found by the rarest shingles of their ``sets``.

    Two linked sets share a number of shingles that follows from their sizes.  So
    for each class of sizes a set counts those of its shingles that sets of that class in
    other components have.  If these are too few, nothing there can link.  Else it
    meets the class by the rarest of them only, enough to have one in common with any linked set."""
    part, whole = threshold
    rows = sets.select(F.explode("shingles").alias("shingle"), F.col("doc_id").alias("node")) \
        .join(apart.drop("bits"), "node").withColumn("class", F.floor(F.log("n") / F.log(F.lit(SIZE_CLASS))))
    spread = [F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high")]
    often = rows.groupBy("shingle").agg(*spread).where("low < high").select("shingle", "sets")
    shared = rows.join(often, "shingle")
    covered = shared.groupBy("node").agg(F.count("*").alias("shared"), F.first("n").alias("n")) \
        .where(F.col("shared") * whole >= F.col("n") * part).select("node")
    shared = work.save(shared.join(covered, "node", "left_semi"), "common")
    classes = shared.groupBy("shingle", "class").agg(*spread[1:]).withColumnRenamed("class", "other")
    least = shared.groupBy(F.col("class").alias("other")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    met = shared.join(classes.join(F.broadcast(least), "other"), "shingle") \
        .where("low <> component or high <> component") \
        .where((F.col("most") * whole >= F.col("n") * part) & (F.col("n") * whole >= F.col("least") * part)) \
        .withColumn("needed", F.ceil((F.col("n") + F.col("least")) * part / (whole + part)))
    each = Window.partitionBy("node", "other")
    rare = met.withColumn("shared", F.count("*").over(each)).where("shared >= needed") \
        .withColumn("place", F.row_number().over(each.orderBy("sets", "shingle"))).where("place <= shared - needed + 1")
    rare = work.save(rare.select("shingle", "class", "other", "node").join(apart, "node"), "rare")
    one, two = (rare.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("class", "other", "node", "component", "n", "bits")))
                for s in "ab")
    return one.join(two, (one["shingle"] == two["shingle"]) & F.expr(
        "class_a = other_b and other_a = class_b and node_a < node_b and component_a <> component_b") & _may_link(threshold)) \
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: tuple[int, int] = THRESHOLD,
                    crowd: int = CROWD) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) with
    ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A text that is NULL, empty or white has no shingles and links with
    nothing.  Rows that share a doc_id are one document, linked if any of its
    texts is.  A row without doc_id gets the component of documents with equal shingles,
    or NULL.  An empty table gives an empty result.

    Documents with equal sets are merged first, so copies cost one row.  All
    members of a join key are checked against its smallest one, and those of a
    key with at most ``crowd`` members against each other.  Where this leaves
    members of a larger key in different components, these meet again by their
    rarest shingles.  A passage that very many documents quote is not among
    those, so they are not compared in pairs, and no link is lost.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    run, schema = _sketches(words, threshold)
    sketches = work.save(texts.mapInArrow(run, schema), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    merged = work.save(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")), "merged")
    nodes = work.save(sketches.join(merged.withColumn("doc_id", F.col("node")), [*same, "doc_id"], "left_semi")
                      .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bits", "keys"), "nodes")
    documents = work.save(sketches.select("doc_id", *same), "documents")
    work.drop("sketches")

    # A join, not a window: Spark can split a key that very many nodes share.
    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"))
    others = work.save(keyed.join(hubs, "key").where("hub < node"), "others")
    nodes = work.save(nodes.drop("keys"), "sizes")
    work.drop("nodes")

    sizes = others.groupBy("key", "hub").agg((F.count("*") + 1).alias("members"))
    few = sizes.where(F.col("members").between(3, crowd)).select("key")
    many = sizes.where(F.col("members") > crowd).select("key", "hub")
    crowded = work.save(others.join(many.select("key"), "key", "left_semi").select("key", "node")
                        .union(many.select("key", F.col("hub").alias("node"))), "crowded")
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
    first = others.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct() \
        .join(side("a"), "a").join(side("b"), "b").where(_may_link(threshold)).select("a", "b")
    small = others.join(few, "key", "left_semi").join(nodes, "node")
    pairs = work.save(first.union(_met(small, threshold)).distinct(), "pairs")
    work.drop("others")

    run, schema = _sets(words)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded.select("node")).distinct()
    sets = work.save(texts.join(wanted, "doc_id", "left_semi").mapInArrow(run, schema), "sets")
    links = work.save(_links(pairs, sets, threshold), "links")
    found = work.save(connected_components(links, work, "stars"), "found")

    placed = crowded.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    apart = work.save(placed.join(split, "key", "left_semi").select("node", "component").distinct().join(nodes, "node"), "apart")
    again = sets.join(apart.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    more = _links(work.save(_met_by_rare_shingles(again, apart, threshold, work), "met"), sets, threshold)
    found = work.save(connected_components(links.union(more), work, "all"), "components")

    named = merged.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    result = documents.join(named, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    result = work.save(result, "result")
    work.keep_only("result")
    return result


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
