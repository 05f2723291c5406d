"""Run-result shards: schema, storage and reading.

A shard is the run-result document that one task of one run left behind. The
store keeps one folder per run (``dag_id=<dag>/run_id=<run>``, with the run id
escaped by the writer) holding JSON documents, one per task. Rewriting a run
replaces only that run's folder (dynamic partition overwrite), so a rerun with
the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_TYPE = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

SHARD_COLUMNS = ["dag_id", "run_id", "task_id", "attempt", "uploaded_at", "metadata", "args", "results"]

SHARD_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("args", T.MapType(T.StringType(), T.StringType())),
    T.StructField("results", T.ArrayType(RESULT_TYPE)),
])

MERGED_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("args", T.MapType(T.StringType(), T.StringType())),
    T.StructField("shard_count", T.LongType()),
    T.StructField("result_count", T.LongType()),
    T.StructField("elapsed_time", T.DoubleType()),
    T.StructField("results", T.ArrayType(RESULT_TYPE)),
])


def write_partitioned_json(df: DataFrame, path: str, partition_cols: list[str],
                           cluster_cols: list[str] | None = None) -> None:
    """Write JSON documents with one folder per partition value, replacing only
    the partitions present in ``df``.

    Rows are first range-partitioned by the partition columns (then
    ``cluster_cols``), so each task writes a contiguous range of folders and a
    folder gets about one file; a folder with very many rows is still split
    over several tasks by the clustering columns.
    """
    order = [F.col(c) for c in partition_cols + (cluster_cols or [])]
    (df.repartitionByRange(*order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .partitionBy(*partition_cols)
     .json(path))


def read_partitioned_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read documents written by :func:`write_partitioned_json` with a declared schema."""
    df = (spark.read.schema(schema)
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
          .json(path))
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_shards(shards: DataFrame, path: str) -> None:
    """Store shards: one JSON document per (run, task) under a folder per run."""
    write_partitioned_json(shards.select(*SHARD_COLUMNS), path, ["dag_id", "run_id"], ["task_id"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All stored shards, typed by :data:`SHARD_SCHEMA`."""
    return read_partitioned_json(spark, path, SHARD_SCHEMA)
