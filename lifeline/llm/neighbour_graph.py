"""Approximate nearest neighbours by a neighbour graph (NN-descent).

Neighbours of a neighbour are likely neighbours.  Each pass lets every vector
introduce those around it to each other, and each keeps its nearest.  A query
walks the finished graph: from the best vectors found so far to their
neighbours, until nothing nearer turns up.

Vectors travel with the rows of a join, and a task sees one small group of
them at a time.  Equal vectors are one node of the graph, so a vector that
very many rows share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.llm.hashing import mix
from lifeline.llm.workspace import Workspace

DEGREE = 32
PASSES = 3
# Nodes start with the nearest of a block of neighbours in a random order that
# keeps near vectors near, drawn so many times.
BLOCK = 256
DRAWS = 4
INTRODUCED = 12
# The best candidates a query keeps while it walks.  Without clusters in the
# data a narrower beam misses neighbours.
BEAM = 160
EDGES = "node long, near long, distance double"


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def euclidean(a: str, b: str) -> Column:
    apart = lambda x, y: x.cast("double") - y.cast("double")
    squares = F.zip_with(a, b, lambda x, y: apart(x, y) * apart(x, y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(vectors: np.ndarray) -> np.ndarray:
    """Between all rows; infinite from a row to itself."""
    squares = (vectors * vectors).sum(axis=1)
    found = np.sqrt(np.maximum(squares[:, None] + squares[None, :] - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(found, np.inf)
    return found


def edge_batch(ids: np.ndarray, vectors: np.ndarray, keep: int, within: np.ndarray | None = None) -> pa.RecordBatch:
    """From every row of a group to the ``keep`` nearest others, if nearer than ``within``."""
    found = distances(vectors)
    keep = min(keep, len(ids) - 1)
    near = np.argpartition(found, keep - 1, axis=1)[:, :keep] if keep > 0 else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(found, near, axis=1)
    news = found < (np.inf if within is None else within[:, None])
    return pa.RecordBatch.from_pydict({
        "node": np.repeat(ids, news.sum(axis=1)), "near": ids[near][news], "distance": found[news].astype(float)})


def in_blocks(batches):
    """Edges inside blocks of ``BLOCK`` consecutive rows."""
    ids, vectors = np.zeros(0, np.int64), None
    for batch in batches:
        if not len(batch):
            continue
        more = matrix(batch.column("vector"))
        ids = np.concatenate([ids, batch.column("node").to_numpy()])
        vectors = more if vectors is None else np.concatenate([vectors, more])
        while len(ids) >= 2 * BLOCK:
            yield edge_batch(ids[:BLOCK], vectors[:BLOCK], DEGREE)
            ids, vectors = ids[BLOCK:], vectors[BLOCK:]
    if len(ids):
        yield edge_batch(ids, vectors, DEGREE)


def introduce(batches):
    """Edges among the rows of each centre; rows come ordered by centre."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        centre = table.column("centre").to_numpy()
        cuts = np.flatnonzero(np.diff(centre)) + 1
        whole = cuts[-1] if len(cuts) else 0
        yield from among(table.slice(0, whole), cuts)
        held = table.slice(whole)
    if held is not None and held.num_rows:
        yield from among(held, np.array([held.num_rows]))


def among(table: pa.Table, cuts: np.ndarray):
    if not table.num_rows:
        return
    table = table.combine_chunks()
    ids, farthest = table.column("node").to_numpy(), table.column("farthest").to_numpy()
    vectors = matrix(table.column("vector").combine_chunks())
    found = [edge_batch(ids[a:b], vectors[a:b], INTRODUCED, farthest[a:b])
             for a, b in zip([0, *cuts[:-1]], cuts, strict=True) if b > a + 1]
    if found:
        yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]


def nearest(edges: DataFrame, of: str, near: str, keep: int) -> DataFrame:
    """The ``keep`` nearest different ones of each; ties go to the smaller id."""
    order = Window.partitionBy(of).orderBy("distance", near)
    return edges.groupBy(of, near).agg(F.min("distance").alias("distance")) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def random_order(dimensions: int, draw: int) -> Column:
    """The signs of random projections, then one more projection."""
    def projection(i: int) -> Column:
        seeds = mix(np.arange(dimensions, dtype=np.uint64) + np.uint64(1 + 1000003 * (16 * draw + i)))
        weights = F.array(*[F.lit(float(w)) for w in seeds / 2.0**63 - 1.0])
        return F.aggregate(F.zip_with("vector", weights, lambda x, w: x * w), F.lit(0.0), lambda t, x: t + x)

    signs = sum(((projection(i) > 0).cast("double") * float(1 << i) for i in range(1, 6)), F.lit(0.0))
    return F.struct(signs, projection(0))


def neighbour_graph(nodes: DataFrame, work: Workspace, degree: int = DEGREE, passes: int = PASSES) -> DataFrame:
    """(node, near, distance): about ``degree`` nearest of each of ``nodes`` (node, vector)."""
    first = nodes.select(F.size("vector")).first()
    edges = None
    for draw in range(DRAWS if first else 1):
        order = random_order(first[0] if first else 0, draw)
        found = nodes.withColumn("order", order).repartitionByRange("order").sortWithinPartitions("order") \
            .select("node", "vector").mapInArrow(in_blocks, EDGES)
        edges = found if edges is None else edges.union(found)
    graph = work.save(nearest(edges, "node", "near", degree), "graph-0")
    for turn in range(1, passes + 1):
        # Both ends of an edge are near each other; of those that name a very
        # popular node only the nearest go on as its neighbours.
        named_by = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "distance")
        around = graph.union(nearest(named_by, "node", "near", degree)).select("node", "near").distinct() \
            .select(F.col("node").alias("centre"), F.col("near").alias("node"))
        # Only what is nearer than a node's farthest neighbour is news to it.
        farthest = graph.groupBy("node").agg(F.max("distance").alias("farthest"))
        groups = around.join(nodes.join(farthest, "node"), "node").select("centre", "node", "vector", "farthest") \
            .repartition("centre").sortWithinPartitions("centre")
        found = groups.mapInArrow(introduce, EDGES)
        graph = work.save(nearest(graph.union(found), "node", "near", degree), f"graph-{turn}")
        work.drop(f"graph-{turn - 1}")
    return graph


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``embeddings`` (vec_id,
    embedding; other columns are ignored) that meets ``queries``, itself excluded:
    query_id, rank from 1, vec_id and ``score``, the Euclidean distance.

    Ties go to the smaller vec_id.  A vector that is NULL, zero or has a NULL or non-finite
    component takes no part, nor does a row without vec_id.  All vectors must
    have one length.  Fewer candidates than ``k`` are all returned.
    """
    work = Workspace(embeddings.sparkSession, "neighbours")
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")) \
        .where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("asks", F.coalesce(queries, F.lit(False)))
    nodes = work.save(rows.groupBy("vector").agg(F.min("vec_id").alias("node")).select("node", "vector"), "nodes")
    members = work.save(rows.join(nodes, "vector").select("vec_id", "node", "asks"), "members")
    graph = neighbour_graph(nodes, work)
    links = work.save(graph.union(graph.select("near", "node", "distance")).select("node", "near").distinct(), "links")

    asking = members.where("asks").select(F.col("node").alias("query")).distinct()
    origin = asking.join(nodes.withColumnRenamed("node", "query"), "query").withColumnRenamed("vector", "origin")
    origin = work.save(origin, "origin")
    found = asking.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance"), F.lit(0).alias("step"))
    step, news = 0, True
    while news:
        latest = found.where(F.col("step") == step)
        onward = latest.join(links, "node").select("query", F.col("near").alias("node")).distinct() \
            .join(found.select("query", "node"), ["query", "node"], "left_anti")
        step += 1
        measured = onward.join(nodes, "node").join(origin, "query") \
            .select("query", "node", euclidean("origin", "vector").alias("distance"), F.lit(step).alias("step"))
        best = Window.partitionBy("query").orderBy("distance", "node")
        found = found.union(measured).withColumn("place", F.row_number().over(best)) \
            .where(F.col("place") <= BEAM).drop("place")
        found = work.save(found, f"found-{step}")
        news = not found.where(F.col("step") == step).isEmpty()

    # Of very many equal vectors the k + 1 smallest ids can be in a result.
    by_id = Window.partitionBy("node").orderBy("vec_id")
    few = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1).select("vec_id", "node")
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    asked = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    result = asked.join(found, "query").join(few, "node").where("query_id <> vec_id") \
        .select("query_id", "vec_id", F.col("distance").alias("score")) \
        .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    result = work.save(result.select("query_id", "rank", "vec_id", "score"), "result")
    work.keep_only("result")
    return result


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest of every hundredth row of ``embeddings`` among all its rows."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
