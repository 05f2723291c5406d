"""Catalog ingestion pipelines: latest state, trigger outcomes and executions.

Status rows (status_id, pipeline, ts in epoch milliseconds, state) arrive out
of order and with exact repeats. The jobs pick rows with ``max_by`` / ``min_by``
(partial aggregation) or with the range-chunked ordered operators, so one busy
pipeline never serialises the work into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.status import SUCCEEDED_STATES, TERMINAL_STATES, pipeline_outcome
from lakeline.operators.ordered import next_match, running_count
from lakeline.sources.tables import read_table

# The time range of the status lookup: 2026-02-01 to 2026-02-08 UTC, inclusive, in epoch milliseconds.
DEFAULT_RANGE_START_MS = 1769904000000
DEFAULT_RANGE_END_MS = 1770508800000
# How long a trigger waits for its pipeline to finish, in milliseconds.
WAIT_LIMIT_MS = 600_000


def latest_status(statuses: DataFrame, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Latest state of every pipeline, optionally within [start_ms, end_ms].

    One row per pipeline in ``statuses``, including pipelines without a row in
    the range (their status_id, ts and state are NULL). The latest row has the
    greatest ts, then the greatest status_id; a NULL state reads 'unknown'.
    One aggregation pass: rows outside the range have no ordering value, so
    ``max_by`` skips them.
    """
    in_range = F.lit(True)
    if start_ms is not None:
        in_range = in_range & (F.col("ts") >= F.lit(start_ms))
    if end_ms is not None:
        in_range = in_range & (F.col("ts") <= F.lit(end_ms))
    row = F.struct("status_id", "ts", F.coalesce(F.col("state"), F.lit("unknown")).alias("state"))
    latest = statuses.groupBy("pipeline").agg(
        F.max_by(row, F.when(in_range, F.struct("ts", "status_id"))).alias("_r"))
    return latest.select(
        "pipeline", F.col("_r.status_id").alias("status_id"), F.col("_r.ts").alias("ts"),
        F.col("_r.state").alias("state"),
        F.when(F.col("_r").isNull(), F.lit("pending")).otherwise(pipeline_outcome(F.col("_r.state")))
        .alias("outcome"))


def wait_outcomes(statuses: DataFrame, wait_ms: int = WAIT_LIMIT_MS) -> DataFrame:
    """Outcome of every queued trigger within the wait limit.

    The first terminal row of the same pipeline after the trigger (by ts, then
    status_id) decides, if it comes within ``wait_ms``; otherwise 'timeout'.
    This is an as-of lookup: rows are ordered so that terminal rows at the
    trigger's own ts come before it, and the next terminal row is carried
    backwards through the ordered rows.
    """
    rows = statuses.dropDuplicates().withColumn(
        "_kind", F.when(F.col("state").isin(*TERMINAL_STATES), F.lit(0)).otherwise(F.lit(1)))
    matched = next_match(rows, ["pipeline"], ["ts", "_kind", "status_id"],
                         F.col("state").isin(*TERMINAL_STATES), F.struct("ts", "state"), "_following")
    triggers = matched.filter(F.col("state") == "queued")
    hit = F.col("_following").isNotNull() & (F.col("_following.ts") <= F.col("ts") + F.lit(wait_ms))
    outcome = (F.when(~hit, F.lit("timeout"))
               .when(F.col("_following.state").isin(*SUCCEEDED_STATES), F.lit("succeeded"))
               .otherwise(F.lit("failed")))
    return triggers.select("status_id", "pipeline", F.col("ts").alias("trigger_ts"), outcome.alias("outcome"),
                           F.when(hit, F.col("_following.ts") - F.col("ts")).alias("wait_ms"))


def run_durations(statuses: DataFrame) -> DataFrame:
    """Executions rebuilt from status rows.

    Per pipeline, rows ordered by (ts, status_id) are cut into segments that
    end at a terminal row. A segment with a 'running' row is one execution,
    started at its first 'running' row and ended by the segment's terminal row
    (NULL when the segment is still open).
    """
    rows = statuses.dropDuplicates()
    terminal = F.col("state").isin(*TERMINAL_STATES)
    segmented = running_count(rows, ["pipeline"], ["ts", "status_id"], terminal, "_segment", inclusive=False)
    per_segment = segmented.groupBy("pipeline", "_segment").agg(
        F.min_by(F.struct("status_id", "ts"), F.when(F.col("state") == "running", F.struct("ts", "status_id")))
        .alias("_start"),
        F.min_by(F.struct("ts", "state"), F.when(F.coalesce(terminal, F.lit(False)), F.struct("ts", "status_id")))
        .alias("_end"))
    return per_segment.filter(F.col("_start").isNotNull()).select(
        "pipeline", F.col("_start.status_id").alias("start_status_id"), F.col("_start.ts").alias("started_ts"),
        F.col("_end.ts").alias("ended_ts"), F.col("_end.state").alias("end_state"),
        (F.col("_end.ts") - F.col("_start.ts")).alias("duration_ms"))


def pipeline_health(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pipeline: executions, how many succeeded, failed or are still open,
    the success rate over finished executions, and approximate median and
    95th percentile duration of finished executions."""
    finished = F.col("end_state").isNotNull()
    succeeded = F.coalesce(F.col("end_state").isin(*SUCCEEDED_STATES), F.lit(False))
    q = F.percentile_approx(F.when(finished, F.col("duration_ms")), [0.5, 0.95], accuracy)
    return durations.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(finished & ~succeeded).alias("failed"),
        F.count_if(~finished).alias("open"),
        (F.count_if(succeeded) / F.nullif(F.count_if(finished), F.lit(0))).alias("success_rate"),
        q.alias("_q")).select("pipeline", "executions", "succeeded", "failed", "open", "success_rate",
                              F.col("_q")[0].alias("p50_duration_ms"), F.col("_q")[1].alias("p95_duration_ms"))


def ingestion_latest_status(spark: SparkSession, root: str, start_ms: int = DEFAULT_RANGE_START_MS,
                            end_ms: int = DEFAULT_RANGE_END_MS) -> DataFrame:
    """Latest state of each ingestion pipeline in the time range."""
    return latest_status(read_table(spark, root, "ingestion_status"), start_ms, end_ms)


def ingestion_wait_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Whether each queued trigger succeeded, failed or timed out within the wait limit."""
    return wait_outcomes(read_table(spark, root, "ingestion_status"))


def ingestion_pipeline_health(spark: SparkSession, root: str) -> DataFrame:
    """Executions, success rate and duration percentiles per ingestion pipeline."""
    return pipeline_health(run_durations(read_table(spark, root, "ingestion_status")))


def ingestion_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, end state and duration of every ingestion execution."""
    return run_durations(read_table(spark, root, "ingestion_status"))


INGESTION_LATEST_STATUS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ingestion_status),
p AS (SELECT DISTINCT pipeline FROM ingestion_status),
l AS (
  SELECT pipeline, status_id, ts, coalesce(state, 'unknown') AS state FROM s
  WHERE ts BETWEEN {DEFAULT_RANGE_START_MS} AND {DEFAULT_RANGE_END_MS}
  QUALIFY row_number() OVER (PARTITION BY pipeline ORDER BY ts DESC, status_id DESC) = 1
)
SELECT p.pipeline, l.status_id, l.ts, l.state,
       CASE WHEN l.state IN ('success', 'partialSuccess') THEN 'succeeded'
            WHEN l.state IN ('failed', 'error') THEN 'failed' ELSE 'pending' END AS outcome
FROM p LEFT JOIN l ON l.pipeline = p.pipeline
"""

INGESTION_WAIT_OUTCOME_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingestion_status),
t AS (SELECT status_id, pipeline, ts FROM s WHERE state = 'queued'),
c AS (
  SELECT t.status_id, c.ts, c.state FROM t JOIN s c
    ON c.pipeline = t.pipeline AND c.ts > t.ts AND c.ts <= t.ts + 600000
   AND c.state IN ('success', 'partialSuccess', 'failed', 'error')
  QUALIFY row_number() OVER (PARTITION BY t.status_id ORDER BY c.ts, c.status_id) = 1
)
SELECT t.status_id, t.pipeline, t.ts AS trigger_ts,
       CASE WHEN c.state IS NULL THEN 'timeout'
            WHEN c.state IN ('success', 'partialSuccess') THEN 'succeeded' ELSE 'failed' END AS outcome,
       c.ts - t.ts AS wait_ms
FROM t LEFT JOIN c ON c.status_id = t.status_id
"""

INGESTION_RUN_DURATIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingestion_status),
g AS (
  SELECT *, coalesce(sum(CASE WHEN state IN ('success', 'partialSuccess', 'failed', 'error') THEN 1 ELSE 0 END)
              OVER (PARTITION BY pipeline ORDER BY ts, status_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM s
),
starts AS (
  SELECT pipeline, seg, status_id, ts FROM g WHERE state = 'running'
  QUALIFY row_number() OVER (PARTITION BY pipeline, seg ORDER BY ts, status_id) = 1
),
ends AS (
  SELECT pipeline, seg, ts, state FROM g WHERE state IN ('success', 'partialSuccess', 'failed', 'error')
)
SELECT st.pipeline, st.status_id AS start_status_id, st.ts AS started_ts, e.ts AS ended_ts,
       e.state AS end_state, e.ts - st.ts AS duration_ms
FROM starts st LEFT JOIN ends e ON e.pipeline = st.pipeline AND e.seg = st.seg
"""
