"""Raw tables as the collector drops them, stored as Parquet.

``base_dir`` is a folder holding one ``<table>.parquet`` per raw table.  The
readers return lazy DataFrames; Catalyst prunes nested columns and pushes
filters on ``source_file_date`` into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("character_snapshots", "ranking_pages", "world_snapshots",
              "identity_overrides")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def snapshots_path(base_dir: str) -> str:
    return table_path(base_dir, "character_snapshots")


def character_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "character_snapshots")


def ranking_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ranking_pages")


def world_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "world_snapshots")


def identity_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "identity_overrides")
