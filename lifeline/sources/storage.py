"""Small file-system helpers over Hadoop's FileSystem API, so that folders
on a shared cluster file system (HDFS, object stores) are handled the same
way as local ones."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and all its folders, so that it names the
    same place whatever folder a run starts in."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file in one step; fails when ``path`` exists already."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    _, draft = _fs(spark, f"{target.getParent().toString()}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_old = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(fs.makeQualified(draft), fs.makeQualified(target), keep_old)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers only pass folders they created themselves
    during the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
