"""Load the JSON files of a landing folder into a raw table, each file once.

Files lie in ``<landing folder>/<day>/<name>.json`` and hold a list of objects.
The checkpoint records the files a run has taken, and the table's own log the
runs that ended.  So a run that stops anywhere can be started again, and loses
or repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_json_files(spark: SparkSession, landing_dir: str, payload: StructType, table_dir: str,
                    checkpoint_dir: str) -> None:
    """Append the objects of all files not loaded yet to the table at ``table_dir``.

    Objects are conformed to ``payload``: unknown fields are dropped, absent ones are
    NULL.  Each row gets its file's key (SHA-1 of path and modification time), path
    and modification time, the day in the path and the time of the load.
    """
    files = spark.readStream.schema(payload).option("multiLine", True) \
        .option("maxFileAge", "36500d").json(f"{landing_dir.rstrip('/')}/*")
    path, modified = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    rows = files.select(
        *payload.names,
        F.sha1(F.concat_ws("|", path, F.unix_millis(modified))).alias("raw_file_id"),
        F.try_to_date(F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1), "yyyy-MM-dd").alias("source_file_date"),
        path.alias("source_file_path"), modified.alias("source_file_modified_at"),
        F.current_timestamp().alias("ingested_at"))
    # One task writes a day, so that a day has few files.
    writer = rows.repartition("source_file_date").writeStream.format("parquet").option("path", table_dir) \
        .option("checkpointLocation", checkpoint_dir).partitionBy("source_file_date").trigger(availableNow=True)
    # Spark looks up each new file in a task of its own, which takes long for very many small files.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        writer.start().awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)


def loaded_files(table: DataFrame) -> DataFrame:
    """The load record: each file with its day, its rows and when it was loaded."""
    return table.groupBy("raw_file_id", "source_file_path", "source_file_date") \
        .agg(F.count("*").alias("rows"), F.max("ingested_at").alias("ingested_at"))
