"""Keep the entity snapshot history current from raw rows arriving as a
stream of Parquet files.

The file sink commits every micro-batch in its metadata log and the
checkpoint records which input files were consumed, so a query stopped at
any point and started again with the same checkpoint neither loses nor
repeats rows; readers of the history folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lifeline.plans.history import normalize_entities


def start_history_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                         history_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 64, available_now: bool = True
                         ) -> StreamingQuery:
    """Normalise every raw file that lands in ``landing_dir`` and append the
    rows to ``history_dir``, partitioned by snapshot day.  With
    ``available_now`` the query drains what has landed and stops;
    otherwise it keeps running."""
    stream = (spark.readStream.schema(schema)
                   .option("maxFilesPerTrigger", files_per_trigger)
                   .parquet(landing_dir))
    writer = (normalize_entities(stream).writeStream
              .format("parquet")
              .option("path", history_dir)
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy("source_file_date")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
