"""Short codes for vectors: one codebook entry for each part of a vector.

Components become integers, so that every sum and distance is exact and the
codes do not depend on how Spark deals the rows.  The nearest entry of a
codebook is found by Orchard's search: each entry has a list of all entries by
distance from it.  The search walks the list of the best entry so far, jumps to
the list of a better one, skips entries seen before, and stops at entries more
than twice as far from the best entry as the vector is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm.workspace import Workspace

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger integers are cut off here, so that no squared distance overflows.
LARGEST = 1 << 24


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, index]`` are the integer components of an entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


class OrchardSearch:
    """Nearest entries of all codebooks, for many vectors at once."""

    def __init__(self, books: Codebooks):
        self.parts, self.size, self.width = books.entries.shape
        self.entries = books.entries.reshape(-1, self.width)
        gaps = ((books.entries[:, :, None] - books.entries[:, None]) ** 2).sum(-1)
        order = np.argsort(gaps, axis=-1, kind="stable")
        self.gaps = np.take_along_axis(gaps, order, -1).reshape(-1, self.size)
        self.lists = (order + np.arange(self.parts)[:, None, None] * self.size).reshape(-1, self.size)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) for each vector and part; of entries
        equally near the first wins."""
        points = vectors.reshape(-1, self.width)
        best = np.tile(np.arange(self.parts) * self.size, len(vectors))
        near = ((points - self.entries[best]) ** 2).sum(1)
        place = np.zeros(len(points), np.int64)
        seen = np.zeros((len(points), self.size), bool)
        going = np.arange(len(points))
        while True:
            going = going[place[going] < self.size]
            # Twice the distance, in squares.
            going = going[self.gaps[best[going], place[going]] <= 4 * near[going]]
            if not len(going):
                return (best % self.size).reshape(-1, self.parts), near.reshape(-1, self.parts)
            other = self.lists[best[going], place[going]]
            place[going] += 1
            new = ~seen[going, other % self.size]
            at, other = going[new], other[new]
            seen[at, other % self.size] = True
            far = ((points[at] - self.entries[other]) ** 2).sum(1)
            better = (far < near[at]) | ((far == near[at]) & (other < best[at]))
            at = at[better]
            best[at], near[at], place[at] = other[better], far[better], 0


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows whose ``embedding`` has only finite components and can be cut
    into ``parts`` equal parts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite
                         & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    scale: int = SCALE) -> Codebooks | None:
    """Codebooks for ``vectors`` (vec_id, embedding: usable and of one length).

    They start as the parts of the first vectors by vec_id.  Each round moves
    every entry to the mean of the parts nearest to it, over all vectors.  Fewer
    vectors than ``entries`` give smaller codebooks; none give None.  Only the
    starting vectors and one sum for each component of an entry come to the
    driver, whatever the number of vectors.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding") \
        .limit(entries).collect()
    if not first:
        return None
    start = _integers(pa.array([row["embedding"] for row in first]), scale)
    width = start.shape[1] // parts
    books = Codebooks(start.reshape(len(first), parts, width).transpose(1, 0, 2).copy())

    for _ in range(rounds):
        search = OrchardSearch(books)

        def totals(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(search.entries), np.zeros(len(search.entries), np.int64)
            for batch in batches:
                found = _integers(batch.column("embedding"), scale)
                chosen = (search.nearest(found)[0] + np.arange(search.parts) * search.size).reshape(-1)
                np.add.at(sums, chosen, found.reshape(-1, search.width))
                counts += np.bincount(chosen, minlength=len(counts))
            yield pa.RecordBatch.from_pydict({
                "component": np.arange(sums.size), "total": sums.reshape(-1),
                "n": np.repeat(counts, search.width)})

        moved = vectors.select("embedding").mapInArrow(totals, "component long, total long, n long") \
            .groupBy("component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
        entries_now = books.entries.reshape(-1).copy()
        for row in moved:
            entries_now[row["component"]] = row["total"] // row["n"]
        books = Codebooks(entries_now.reshape(books.entries.shape))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """``vectors`` (usable, of the codebooks' length) with ``code``, the entry
    for each part, and ``error``, the squared distance to the coded vector."""
    search = OrchardSearch(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                index, far = search.nearest(_integers(batch.column("embedding"), scale))
                codes = pa.array(index.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("row"), codes, pa.array(far.sum(1))],
                                                 ["row", "code", "error"])

    rows = vectors.select(F.struct(*vectors.columns).alias("row"), "embedding")
    schema = rows.select("row", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return rows.mapInArrow(run, schema).select("row.*", "code", "error")


def decode_vectors(codes: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """``codes`` (code; other columns stay) with ``decoded``: the vector that
    the code stands for, in the units of the original."""
    table = F.lit((books.entries / scale).tolist())
    parts = F.transform("code", lambda entry, part: F.get(F.get(table, part), entry))
    return codes.withColumn("decoded", F.flatten(parts))


def coded_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code every vector of the ``embeddings`` table.

    NULL vectors and those with NULL or non-finite components are left out, as
    are those whose length differs from that of the first vector by vec_id.  Repeated rows
    are coded each.  ``code`` has two hex digits for each part; ``label_error``
    is the error of all vectors with the same label, NULL included.
    """
    work = Workspace(spark, "vector-codes")
    usable = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    head = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    vectors = usable.where(F.size("embedding") == (head[0] if head else 0))
    books = learn_codebooks(vectors)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = work.save(encode_vectors(vectors, books).select(
        F.col("vec_id").cast("long"), "label",
        F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error"), "coded")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
