"""What the platform logged while catalog ingestions ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.logs import log_level
from lakeline.operators.ordered import CHUNK, range_chunked
from lakeline.plans.ingestion import INGESTION_RUN_DURATIONS_SQL, run_durations
from lakeline.plans.logs import LOG_DEDUP_SQL, dedup_events, read_events
from lakeline.sources.tables import read_table

# Where the points of one instant come in the timeline: an execution holds the events at both its ends.
START, EVENT, END = 0, 1, 2


def log_errors_during(executions: DataFrame, events: DataFrame) -> DataFrame:
    """Per finished execution: events and errors logged while it ran, and the time of the first error.

    Executions overlap, so joining them to the events would repeat the events. Here
    starts, ends and events form one timeline instead, cut into consecutive chunks:
    an execution's events are the running count at its end less that at its start,
    and its first error is the next one from its start on.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    error = log_level(F.col("message")) == "error"
    instants = events.groupBy("ts").agg(F.count(F.lit(1)).alias("events"), F.count_if(error).alias("errors")).select(
        F.timestamp_diff("MICROSECOND", epoch, F.col("ts")).alias("at"), F.lit(EVENT).alias("kind"), "ts",
        "events", "errors")
    finished = executions.filter(F.col("ended_ts").isNotNull())
    run = ["pipeline", "start_status_id", "end_state", "duration_ms", "ended_ts"]
    ends = finished.select(*run, F.explode(F.array(
        F.struct((F.col("started_ts") * 1000).alias("at"), F.lit(START).alias("kind")),
        F.struct((F.col("ended_ts") * 1000).alias("at"), F.lit(END).alias("kind")))).alias("p")).select(
            *run, "p.at", "p.kind")
    timeline = range_chunked(instants.unionByName(ends, allowMissingColumns=True), [], ["at", "kind"])

    first_error = F.when(F.col("errors") > 0, F.struct("at", "ts"))
    so_far = Window.partitionBy(CHUNK).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    from_here = (Window.partitionBy(CHUNK).orderBy(F.col("at").desc(), F.col("kind").desc())
                 .rowsBetween(Window.unboundedPreceding, 0))
    local = timeline.select(
        *run, "kind", CHUNK, F.coalesce(F.sum("events").over(so_far), F.lit(0)).alias("events"),
        F.coalesce(F.sum("errors").over(so_far), F.lit(0)).alias("errors"),
        F.last(first_error, ignorenulls=True).over(from_here).alias("next_error")).filter(F.col("kind") != EVENT)

    # One row per chunk: what all earlier chunks hold, and the first error of the later ones.
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (timeline.groupBy(CHUNK).agg(F.sum("events").alias("n"), F.sum("errors").alias("e"),
                                          F.min(first_error).alias("first_error"))
              .select(CHUNK, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("events_before"),
                      F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("errors_before"),
                      F.last("first_error", ignorenulls=True).over(later).alias("later_error")))

    sign = F.when(F.col("kind") == END, 1).otherwise(-1)
    counted = local.join(chunks, CHUNK, "inner").groupBy(*run).agg(
        F.sum(sign * (F.col("events") + F.col("events_before"))).alias("events"),
        F.sum(sign * (F.col("errors") + F.col("errors_before"))).alias("error_events"),
        F.max(F.when(F.col("kind") == START, F.coalesce("next_error", "later_error"))).alias("error"))
    return counted.select("pipeline", "start_status_id", "end_state", "duration_ms", "events", "error_events",
                          F.when(F.col("error.at") <= F.col("ended_ts") * 1000, F.col("error.ts"))
                          .alias("first_error_ts"))


def ingestion_log_errors(spark: SparkSession, root: str) -> DataFrame:
    """Log events and errors during every finished ingestion execution."""
    return log_errors_during(run_durations(read_table(spark, root, "ingestion_status")),
                             dedup_events(read_events(spark, root)))


INGESTION_LOG_ERRORS_SQL = f"""
WITH e AS (SELECT * FROM ({INGESTION_RUN_DURATIONS_SQL}) WHERE ended_ts IS NOT NULL),
d AS (
  SELECT ts, epoch_us(ts) AS at,
         lower(regexp_extract(message, '(?i)(?:^|[^A-Za-z])(debug|info|warning|warn|error)(?:[^A-Za-z]|$)', 1))
             = 'error' AS is_error
  FROM ({LOG_DEDUP_SQL})
)
SELECT e.pipeline, e.start_status_id, e.end_state, e.duration_ms, count(d.at) AS events,
       count(*) FILTER (WHERE d.is_error) AS error_events, min(d.ts) FILTER (WHERE d.is_error) AS first_error_ts
FROM e LEFT JOIN d ON d.at >= e.started_ts * 1000 AND d.at <= e.ended_ts * 1000
GROUP BY e.pipeline, e.start_status_id, e.end_state, e.duration_ms
"""
