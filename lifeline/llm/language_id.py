"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed two- and three-byte grams, weighted by log
frequency and inverse document frequency and scaled to length 1.  Each
language has several centroids, since prose, lists and shouting differ.  The
centroid with the largest cosine gives the language.  A text that is farther
from all of them than nearly every training text of its length is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lifeline.llm.hashing import text_chunks
from lifeline.llm.workspace import Workspace

FEATURES = 1 << 12
# The model is fitted on at most this many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 6
# The bound lies below the cosine that this share of training texts miss, since
# new texts lie somewhat farther.
REJECTED_SHARE = 0.001
SLACK = 0.8
# Training texts of like length that a bound is taken from, at least.
ALIKE = 200
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")

# Letters stay, in lower case; every other ASCII byte counts as a gap.
_FOLD = np.zeros(256, np.int64)
_FOLD[128:] = np.arange(128, 256)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def gram_counts(column: pa.Array) -> np.ndarray:
    """One row of gram counts for each text.  NULL counts as empty."""
    found = np.zeros((len(column), FEATURES), np.float32)
    for row, data, offsets in text_chunks(column):
        letters = _FOLD[data]
        # Accented capitals of two bytes, 0xC3 0x80 to 0x9E, lie 32 below the small ones.
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        letters[accented] += 32
        texts = len(offsets) - 1
        of_text = np.repeat(np.arange(texts) * FEATURES, np.diff(offsets))
        for size in (2, 3):
            n = max(0, len(data) - size + 1)
            gram, solid = np.zeros(n, np.int64), np.zeros(n, bool)
            for i in range(size):
                gram = gram * 257 + letters[i:i + n]
                solid |= letters[i:i + n] > 0
            solid &= of_text[:n] == of_text[size - 1:size - 1 + n]
            at = ((gram * 0x9E3779B1 + size) & 0xFFFFFFFF) >> 20
            counts = np.bincount((at + of_text[:n])[solid], minlength=texts * FEATURES)
            found[row:row + texts] += counts.reshape(texts, FEATURES)
    return found


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors that are far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    return centres.astype(np.float32)


def own_cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each vector's largest cosine, with its own share taken out of its centre."""
    near = vectors @ centres.T
    nearest = near.argmax(axis=1)
    sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
    others = sums[nearest] - vectors
    near[np.arange(len(vectors)), nearest] = (vectors * others).sum(axis=1) / np.maximum(np.linalg.norm(others, axis=1), 1e-6)
    return near.max(axis=1)


def bounds(cosines: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The smallest cosine to accept for texts of ``wanted`` grams, from training
    texts of like size.  Below the shortest of these it falls with the root of the size."""
    if not len(cosines):
        return np.zeros(len(wanted))
    order = np.argsort(sizes, kind="stable")
    parts = np.array_split(order, max(1, len(order) // ALIKE))
    low = np.array([np.quantile(cosines[part], REJECTED_SHARE) for part in parts])
    part = np.searchsorted([sizes[p[0]] for p in parts[1:]], wanted, "right")
    return SLACK * np.maximum(low[part], 0) * np.sqrt(np.minimum(1, wanted / max(sizes.min(), 1)))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id; none of them is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE,
        k: int = CENTROIDS) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(language of each centroid, centroids, idf, cosines and gram counts of
    the training texts) from labelled documents.

    Of each language the ``sample`` texts with the smallest hashed ids are
    taken.  What returns to the driver are the weights and centroids, whose
    size does not depend on the data."""
    work = Workspace(docs.sparkSession, "language-model")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= sample).select("doc_id").distinct()
    chosen = work.save(chosen, "chosen")
    texts = work.save(labelled.join(chosen, "doc_id", "left_semi").select("lang", "text"), "texts")

    def in_texts(batches):
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            total += (gram_counts(batch.column("text")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES, dtype=np.int64), "n": total})

    spread = texts.mapInArrow(in_texts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    seen = np.zeros(FEATURES)
    for feature, n in spread.collect():
        seen[feature] = n
    idf = (np.log((1 + texts.count()) / (1 + seen)) + 1).astype(np.float32)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = gram_counts(pa.array(rows["text"], pa.string()))
        vectors = unit_vectors(counts, idf)
        centres = cluster(vectors, k)
        found = np.stack([own_cosines(vectors, centres), counts.sum(axis=1)], axis=1)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres),
                             "texts": [found.reshape(-1), *[[]] * (len(centres) - 1)]})

    model = texts.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, texts array<float>") \
        .orderBy("lang").collect()
    work.keep_only()
    centres = np.array([row["centroid"] for row in model], np.float32).reshape(-1, FEATURES)
    cosines, sizes = np.array([x for row in model for x in row["texts"]]).reshape(-1, 2).T
    return [row["lang"] for row in model], centres, idf, cosines, sizes


def identify_languages(docs: DataFrame, **fit_options) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang; other columns are ignored)
    with ``held_out``, ``lang_pred``, ``score`` (cosine, 0 to 1), ``rejected``.

    The given language serves learning only.  A text that is NULL or has no
    letter is ``und`` with score 0, and rejected; so is every text when
    no labelled one exists.  A text too short to have anything in common with a
    language, such as a single letter, is rejected too.  Repeated rows get equal results."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    langs, centres, idf, cosines, sizes = fit(docs, **fit_options)
    names = np.array([*langs, UNKNOWN], object)

    def predict(batches):
        for batch in batches:
            text = batch.column("text")
            near, grams = np.zeros((len(text), len(langs) + 1), np.float32), np.zeros(len(text))
            if langs:
                for at in range(0, len(text), 512):
                    counts = gram_counts(text[at:at + 512])
                    grams[at:at + 512] = counts.sum(axis=1)
                    near[at:at + 512, :-1] = unit_vectors(counts, idf) @ centres.T
            best = near[:, :-1].argmax(axis=1) if langs else np.zeros(len(text), np.int64)
            letters = np.array([bool(t and _LETTER.search(t)) for t in text.to_pylist()], bool)
            best[~letters] = len(langs)
            score = np.clip(near[np.arange(len(text)), best], 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()),
                 pa.array(score), pa.array((best == len(langs)) | (score <= 0) | (score < bounds(cosines, sizes, grams)))],
                names=["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    return identify_languages(spark.read.parquet(f"{base_dir}/documents.parquet"))
