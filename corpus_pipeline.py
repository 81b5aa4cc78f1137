"""From raw documents to subword ids, in five stages.

Each stage works on all that the one before kept.  All but the last return the
columns of ``documents``.  Stages name the documents to drop by doc_id, so a
document without one passes the first three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeline.llm.exact_dedup import exact_duplicates
from lifeline.llm.language_id import identify_languages
from lifeline.llm.mixing import mix_sources
from lifeline.llm.shingle_join import near_duplicates
from lifeline.llm.subwords import encode_subwords
from lifeline.llm.workspace import Workspace


def _without(docs: DataFrame, found: DataFrame, condition: str) -> DataFrame:
    """The rows of ``docs`` but those whose doc_id meets ``condition`` in ``found``."""
    dropped = Workspace(docs.sparkSession, "dropped").save(found.where(condition).select("doc_id"), "ids")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return _without(docs, identify_languages(docs), "rejected")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs), "not kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs), "doc_id <> component_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, repeated to the target weights of their sources."""
    return mix_sources(docs).select(docs.columns)


def to_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of every document."""
    return encode_subwords(docs)


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix),
    ("subwords", to_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written and read back."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
