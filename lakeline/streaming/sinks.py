"""Streaming sinks that survive restarts without loss or double counting.

File sinks (Parquet, text) are exactly-once through their commit log. State
that is maintained by a stream (counts, current states) is written as a
changelog: every micro-batch writes its updated rows into its own
``batch_id=<n>`` folder, replacing that folder if the batch is replayed after
a failure. The current state is the newest row of each key across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.sources.tables import path_exists

BATCH_COLUMN = "batch_id"


def start(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured stream writer: process what is available and stop, or
    run continuously with a processing-time trigger."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.start()


def changelog_writer(updates: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                     summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A stream writer that appends each micro-batch's rows, put through ``summarize``, to a changelog at ``path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (summarize(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))

    return (updates.writeStream.outputMode(output_mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint))


def current_state(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row of every key in a changelog (empty with ``schema`` if nothing was written)."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for streams started with an available-now trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
