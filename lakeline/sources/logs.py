"""Log events as shipped by the node agents, and reading landed event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KUBERNETES_TYPE = T.StructType([
    T.StructField("pod_name", T.StringType()),
    T.StructField("container_name", T.StringType()),
    T.StructField("pod_namespace", T.StringType()),
    T.StructField("node_name", T.StringType()),
])

# Declared schema of one log event.
LOG_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("kubernetes", KUBERNETES_TYPE),
])

EVENT_COLUMNS = [f.name for f in LOG_EVENT_SCHEMA.fields]

INDEXED_SCHEMA = T.StructType(LOG_EVENT_SCHEMA.fields + [T.StructField("log_index", T.StringType())])


def read_landed_events(spark: SparkSession, path: str, file_glob: str | None = None,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       schema: T.StructType = LOG_EVENT_SCHEMA) -> DataFrame:
    """Landed event files under ``path`` as a stream with the declared schema.

    ``file_glob`` restricts the files that count as landed (for example one
    table's file in a folder of several tables).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
