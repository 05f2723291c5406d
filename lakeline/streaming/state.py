"""Streams that keep current states: run-result shards and ingestion pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.status import pipeline_outcome
from lakeline.plans import runs as _run_sql
from lakeline.plans.runs import latest_shards
from lakeline.session import new_job_dir
from lakeline.sources.runs import SHARD_SCHEMA
from lakeline.sources.tables import landed_files, path_exists
from lakeline.streaming.sinks import BATCH_COLUMN, changelog_writer, run_to_end, start

STATUS_SCHEMA = "status_id bigint, pipeline string, ts bigint, state string"


def shards_upsert_stream(attempts: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Upsert shards per micro-batch from a stream of task attempts.

    Each micro-batch leaves its latest shards in a part of its own and touches no earlier
    part, so a crash at any point loses nothing: the batch is replayed into the same part.
    """
    return start(changelog_writer(attempts, store, checkpoint, "append", latest_shards), **trigger)


def upserted_shards(spark: SparkSession, store: str) -> DataFrame:
    """The shards that :func:`shards_upsert_stream` left: per task, the highest attempt with a document."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], SHARD_SCHEMA)
    return latest_shards(spark.read.schema(SHARD_SCHEMA).parquet(store))


def _state_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of the state table, one per micro-batch."""
    schema = f"{STATUS_SCHEMA}, {BATCH_COLUMN} bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _newest(versions: DataFrame) -> DataFrame:
    last = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.filter(F.col(BATCH_COLUMN) == F.lit(last).cast("bigint")).drop(BATCH_COLUMN)


def update_pipelines(batch: DataFrame, batch_id: int, path: str) -> None:
    """Merge one batch of status rows into the state table and write it as a new version.

    The newest row of every pipeline (greatest ts, then status_id) stays, so a late row with
    an older ts never replaces a newer one. A replayed batch starts from the version before it.
    """
    earlier = _state_versions(batch.sparkSession, path).filter(F.col(BATCH_COLUMN) < batch_id)
    rows = _newest(earlier).unionByName(batch)
    latest = rows.groupBy("pipeline").agg(
        F.max_by(F.struct("status_id", "ts", "state"), F.struct("ts", "status_id")).alias("_r"))
    (latest.select("_r.status_id", "pipeline", "_r.ts", "_r.state")
     .write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}"))


def pipeline_state_stream(statuses: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the table of current pipeline states up to date, writing it after each micro-batch."""
    writer = (statuses.writeStream.foreachBatch(lambda batch, batch_id: update_pipelines(batch, batch_id, path))
              .option("checkpointLocation", checkpoint))
    return start(writer, **trigger)


def current_pipelines(spark: SparkSession, path: str) -> DataFrame:
    """Current state of every pipeline, with its outcome."""
    named = F.coalesce(F.col("state"), F.lit("unknown"))
    return _newest(_state_versions(spark, path)).select(
        "pipeline", "status_id", "ts", named.alias("state"), pipeline_outcome(named).alias("outcome"))


def read_landed_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Table ``name`` under ``root`` as a stream of its files."""
    path, glob = landed_files(spark, root, name)
    reader = spark.readStream.schema(schema)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(path)


def run_shards_upsert_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the task attempts table through the shard upsert; return the store."""
    workdir = workdir or new_job_dir(spark, "run_shards_stream")
    attempts = read_landed_table(spark, root, "task_attempts", SHARD_SCHEMA)
    run_to_end([shards_upsert_stream(attempts, f"{workdir}/shards", f"{workdir}/_checkpoints/shards")])
    return upserted_shards(spark, f"{workdir}/shards")


def ingestion_status_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the status table through the pipeline state; return the current states."""
    workdir = workdir or new_job_dir(spark, "ingestion_stream")
    statuses = read_landed_table(spark, root, "ingestion_status", STATUS_SCHEMA)
    run_to_end([pipeline_state_stream(statuses, f"{workdir}/state", f"{workdir}/_checkpoints/state")])
    return current_pipelines(spark, f"{workdir}/state")


# DuckDB definitions of what the streams leave behind -------------------------------

RUN_SHARDS_UPSERT_STREAM_SQL = _run_sql.RUN_SHARDS_WRITE_SQL

INGESTION_STATUS_STREAM_SQL = """
SELECT pipeline, status_id, ts, coalesce(state, 'unknown') AS state,
       CASE WHEN state IN ('success', 'partialSuccess') THEN 'succeeded'
            WHEN state IN ('failed', 'error') THEN 'failed' ELSE 'pending' END AS outcome
FROM ingestion_status
QUALIFY row_number() OVER (PARTITION BY pipeline ORDER BY ts DESC, status_id DESC) = 1
"""
