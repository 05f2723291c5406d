"""Batch jobs over container log events.

Events carry the event time ``ts``, the arrival time ``received_at`` and the
origin in the ``kubernetes`` struct. The daily index of an event is the day of
its own event time, so a late event lands in the index of the day it happened.
Resent events are removed with one ``min_by`` aggregation per event id (map-side
partial aggregation, so a heavily resent id never reaches one task as raw rows).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.logs import (JSON_TIMESTAMP_FORMAT, delay_seconds, exception_name, json_field,
                                     json_object, log_index, log_level, message_bytes)
from lakeline.operators.ordered import previous_value, running_count
from lakeline.sources.logs import EVENT_COLUMNS
from lakeline.sources.tables import read_table

POD_KEY = ["pod_namespace", "pod_name"]
# The dashboard row limit of a search.
SEARCH_ROW_LIMIT = 10_000
# Silence that ends an activity session.
SESSION_GAP_SECONDS = 30 * 60


def with_log_index(events: DataFrame) -> DataFrame:
    """Every event with ``log_index``, the index of its own day."""
    return events.select(*EVENT_COLUMNS, log_index(F.col("ts")).alias("log_index"))


# What orders events, and copies of one event, that agree on all times and ids. Events equal in all of it are identical.
_TEXT_ORDER = ("message", "source_type", "stream")
_ORIGIN_ORDER = ("pod_name", "container_name", "node_name")


def first_copy_order() -> Column:
    """Order of the copies of one event: earliest received first; copies received at the same time
    are ordered by their texts, time and origin, NULL last, so the choice never depends on row order."""
    origin = [f"kubernetes.{c}" for c in ("pod_namespace", *_ORIGIN_ORDER)]
    ties = [part for k, c in enumerate((*_TEXT_ORDER, "ts", *origin)) for part in (F.col(c).isNull().alias(f"null{k}"), F.col(c).alias(f"value{k}"))]
    return F.struct("received_at", *ties)


def dedup_events(events: DataFrame, copies: Column | None = None) -> DataFrame:
    """One row per event_id: the copy received first, with ``copies``.

    ``copies`` is how many copies a row stands for, one by default.
    """
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c != "event_id"])
    first = events.groupBy("event_id").agg(
        F.min_by(payload, first_copy_order()).alias("_e"),
        (F.count(F.lit(1)) if copies is None else F.sum(copies)).alias("copies"))
    return first.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"],
                        "copies")


def encode_json_lines(events: DataFrame) -> DataFrame:
    """(event_id, line): each event as one JSON object on a single line."""
    line = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]),
                     {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false"})
    return events.select("event_id", line.alias("line"))


def index_counts(indexed: DataFrame) -> DataFrame:
    """Documents per daily index."""
    return indexed.groupBy("log_index").agg(F.count(F.lit(1)).alias("docs"))


def index_time_range(index_pattern: str) -> tuple[str, str] | None:
    """Event-time bounds [start, end) implied by a pattern with a literal date
    prefix, such as ``logs-2026.02.*`` or ``logs-2026.02.03``; None otherwise."""
    m = re.fullmatch(r"logs-(\d{4})(?:\.(\d{2})(?:\.(\d{2}))?)?(\.?\*)?", index_pattern)
    if not m or (m.group(4) is None and m.group(3) is None):
        return None
    year, month, day = int(m.group(1)), m.group(2), m.group(3)
    if day is not None:
        start = dt.date(year, int(month), int(day))
        end = start + dt.timedelta(days=1)
    elif month is not None:
        start = dt.date(year, int(month), 1)
        end = dt.date(year + (int(month) == 12), int(month) % 12 + 1, 1)
    else:
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return start.isoformat(), end.isoformat()


def search(indexed: DataFrame, index_pattern: str, where: Column | None = None,
           size: int = SEARCH_ROW_LIMIT) -> DataFrame:
    """Events of indices matching ``index_pattern`` (``*`` wildcards) and ``where``,
    ordered by ts, event_id and received_at, at most ``size`` rows, numbered by ``hit``.

    The ordered limit is a top-k per partition, merged once; only the ``size``
    surviving rows are numbered.
    """
    like = index_pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%")
    matched = indexed.filter(F.col("log_index").like(like))
    bounds = index_time_range(index_pattern)
    if bounds is not None:
        # The same days as an event-time range, which the Parquet scan can use.
        start, end = (F.lit(b).cast("timestamp_ntz") for b in bounds)
        matched = matched.filter((F.col("ts") >= start) & (F.col("ts") < end))
    if where is not None:
        matched = matched.filter(where)
    # ts, event_id and received_at decide; the other columns only make the
    # order total should two rows agree on all three.
    order = [F.col("ts"), F.col("event_id"), F.col("received_at"),
             *[F.col(c).asc_nulls_last() for c in (*_TEXT_ORDER, *[f"kubernetes.{c}" for c in _ORIGIN_ORDER])]]
    top = matched.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("hit"),
                      *EVENT_COLUMNS, "log_index")


def late_events(deduped: DataFrame) -> DataFrame:
    """Per daily index: events, events received on a later UTC day, longest delay."""
    return (deduped.withColumn("log_index", log_index(F.col("ts")))
            .groupBy("log_index").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.to_date("received_at") > F.to_date("ts")).alias("late_events"),
                F.max(delay_seconds(F.col("ts"), F.col("received_at"))).alias("max_delay_seconds")))


def _pods(df: DataFrame) -> DataFrame:
    return df.withColumn("pod_namespace", F.col("kubernetes.pod_namespace")) \
        .withColumn("pod_name", F.col("kubernetes.pod_name"))


def pod_daily_volume(deduped: DataFrame) -> DataFrame:
    """Events, message bytes and active span per pod and day."""
    return (_pods(deduped).withColumn("log_index", log_index(F.col("ts")))
            .groupBy("log_index", *POD_KEY).agg(
                F.count(F.lit(1)).alias("events"),
                F.sum(message_bytes(F.col("message"))).cast("bigint").alias("message_bytes"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_pods_daily(volume: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pods with the most events of each day (ties by namespace, then name)."""
    w = Window.partitionBy("log_index").orderBy(F.col("events").desc(), F.col("pod_namespace").asc_nulls_last(),
                                                F.col("pod_name").asc_nulls_last())
    return (volume.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("log_index", "rank", "pod_namespace", "pod_name", "events"))


def pod_sessions(deduped: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per pod: runs of events with no silence longer than ``gap_seconds``.

    The previous event time and the session number come from the
    range-chunked ordered operators, so one very busy pod is still split
    over many tasks.
    """
    rows = _pods(deduped).select(*POD_KEY, "ts")
    prev = previous_value(rows, POD_KEY, ["ts"], "ts", "_prev_ts")
    starts = F.col("_prev_ts").isNull() | (
        F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("ts")) > F.lit(gap_seconds * 1_000_000))
    numbered = running_count(prev.withColumn("_start", starts), POD_KEY, ["ts"], F.col("_start"), "_session")
    return numbered.groupBy(*POD_KEY, "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events")).drop("_session")


def distinct_pods_approx(indexed: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct (namespace, pod) pairs per daily index (NULL counts as a value).

    Uses mergeable HLL sketches with ``2**lg_k`` buckets; the pair is encoded
    as a JSON array so NULLs stay distinct values.
    """
    pod = F.to_json(F.array(F.col("kubernetes.pod_namespace"), F.col("kubernetes.pod_name")))
    return indexed.groupBy("log_index").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pod, lg_k)).alias("approx_pods"))


def delay_quantiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per daily index: events, and approximate median and 99th percentile of delivery delay."""
    q = F.percentile_approx(delay_seconds(F.col("ts"), F.col("received_at")), [0.5, 0.99], accuracy)
    return (deduped.withColumn("log_index", log_index(F.col("ts")))
            .groupBy("log_index").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("log_index", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def exception_counts(deduped: DataFrame) -> DataFrame:
    """Stack traces per day and exception name, with the number of distinct pods."""
    pod = F.struct(F.col("kubernetes.pod_namespace"), F.col("kubernetes.pod_name"))
    return (deduped.select(log_index(F.col("ts")).alias("log_index"),
                           exception_name(F.col("message")).alias("exception"), pod.alias("_pod"))
            .filter(F.col("exception").isNotNull())
            .groupBy("log_index", "exception")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("_pod").alias("pods")))


def json_message_fields(deduped: DataFrame) -> DataFrame:
    """Typed level, msg and n of messages that are JSON objects; other messages are left out."""
    parsed = deduped.select("event_id", json_object(F.col("message")).alias("_j")).filter(F.col("_j").isNotNull())
    return parsed.select("event_id", json_field(F.col("_j"), "level", "string").alias("level"),
                         json_field(F.col("_j"), "msg", "string").alias("msg"),
                         json_field(F.col("_j"), "n", "integer").alias("n"))


def level_counts_hourly(deduped: DataFrame) -> DataFrame:
    """Events per hour of event time and log level."""
    return (deduped.select(F.date_trunc("hour", F.col("ts")).alias("window_start"),
                           log_level(F.col("message")).alias("level"))
            .groupBy("window_start", "level").agg(F.count(F.lit(1)).alias("events")))


def error_rate_daily(deduped: DataFrame) -> DataFrame:
    """Per day and pod: events, events whose level is error, and their share."""
    errors = F.count_if(log_level(F.col("message")) == "error")
    return (_pods(deduped).withColumn("log_index", log_index(F.col("ts")))
            .groupBy("log_index", *POD_KEY)
            .agg(F.count(F.lit(1)).alias("events"), errors.alias("errors"),
                 (errors / F.count(F.lit(1))).alias("error_rate")))


# Jobs over the stored tables -------------------------------------------------

def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored pod_logs events with the declared event columns."""
    return read_table(spark, root, "pod_logs").select(*EVENT_COLUMNS)


def log_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every event as one JSON line for the debug console."""
    return encode_json_lines(read_events(spark, root))


def log_index_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per daily index."""
    return index_counts(with_log_index(read_events(spark, root)))


def log_search(spark: SparkSession, root: str, index_pattern: str = "logs-2026.02.*",
               namespace: str = "platform", size: int = SEARCH_ROW_LIMIT) -> DataFrame:
    """The first ``size`` events of matching indices and pod namespace, by time."""
    return search(with_log_index(read_events(spark, root)), index_pattern,
                  F.col("kubernetes.pod_namespace") == F.lit(namespace), size)


def log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, the copy received first."""
    return dedup_events(read_events(spark, root))


def log_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals and longest delay per daily index."""
    return late_events(dedup_events(read_events(spark, root)))


def log_pod_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Events, bytes and active span per pod and day."""
    return pod_daily_volume(dedup_events(read_events(spark, root)))


def log_top_pods_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten chattiest pods of each day."""
    return top_pods_daily(pod_daily_volume(dedup_events(read_events(spark, root))))


def log_pod_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per pod."""
    return pod_sessions(dedup_events(read_events(spark, root)))


def log_distinct_pods_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pods per daily index."""
    return distinct_pods_approx(with_log_index(read_events(spark, root)))


def log_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per daily index."""
    return delay_quantiles(dedup_events(read_events(spark, root)))


def log_exception_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stack traces per day and exception name."""
    return exception_counts(dedup_events(read_events(spark, root)))


def log_error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of error-level events per pod and day."""
    return error_rate_daily(dedup_events(read_events(spark, root)))


def log_json_message_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of JSON log messages."""
    return json_message_fields(dedup_events(read_events(spark, root)))


# DuckDB definitions over pod_logs ------------------------------------------------

_DEDUP_SQL = """
SELECT event_id, arg_min({'ts': ts, 'received_at': received_at, 'source_type': source_type, 'stream': stream,
                          'message': message, 'kubernetes': kubernetes},
               (received_at, message IS NULL, message, source_type IS NULL, source_type, stream IS NULL, stream, ts IS NULL, ts,
                kubernetes.pod_namespace IS NULL, kubernetes.pod_namespace, kubernetes.pod_name IS NULL, kubernetes.pod_name,
                kubernetes.container_name IS NULL, kubernetes.container_name, kubernetes.node_name IS NULL, kubernetes.node_name)) AS e,
       count(*) AS copies
FROM pod_logs GROUP BY event_id
"""

LOG_DEDUP_SQL = f"""
SELECT event_id, e.ts AS ts, e.received_at AS received_at, e.source_type AS source_type, e.stream AS stream,
       e.message AS message, e.kubernetes AS kubernetes, copies
FROM ({_DEDUP_SQL})
"""

_INDEX_SQL = "'logs-' || strftime(ts, '%Y.%m.%d')"

LOG_DAILY_INDEX_SQL = f"""
SELECT event_id, ts, received_at, source_type, stream, message, kubernetes, {_INDEX_SQL} AS log_index
FROM pod_logs
"""

LOG_INDEX_COUNTS_SQL = f"SELECT {_INDEX_SQL} AS log_index, count(*) AS docs FROM pod_logs GROUP BY 1"

_SEARCH_ORDER = """ts, event_id, received_at, message NULLS LAST, source_type NULLS LAST, stream NULLS LAST,
  kubernetes.pod_name NULLS LAST, kubernetes.container_name NULLS LAST, kubernetes.node_name NULLS LAST"""

LOG_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_SEARCH_ORDER}) AS INTEGER) AS hit, *
FROM (
  SELECT event_id, ts, received_at, source_type, stream, message, kubernetes, {_INDEX_SQL} AS log_index
  FROM pod_logs
  WHERE {_INDEX_SQL} LIKE 'logs-2026.02.%' AND kubernetes.pod_namespace = 'platform'
  ORDER BY {_SEARCH_ORDER}
  LIMIT 10000
)
"""

LOG_LATE_EVENTS_SQL = f"""
SELECT {_INDEX_SQL} AS log_index, count(*) AS events,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(ts AS DATE)) AS late_events,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS max_delay_seconds
FROM ({LOG_DEDUP_SQL}) GROUP BY 1
"""

LOG_POD_DAILY_VOLUME_SQL = f"""
SELECT {_INDEX_SQL} AS log_index, kubernetes.pod_namespace AS pod_namespace, kubernetes.pod_name AS pod_name,
       count(*) AS events, CAST(coalesce(sum(strlen(message)), 0) AS BIGINT) AS message_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({LOG_DEDUP_SQL}) GROUP BY 1, 2, 3
"""

LOG_TOP_PODS_DAILY_SQL = f"""
SELECT log_index, CAST(rk AS INTEGER) AS rank, pod_namespace, pod_name, events FROM (
  SELECT *, row_number() OVER (PARTITION BY log_index ORDER BY events DESC, pod_namespace ASC NULLS LAST,
                                                                pod_name ASC NULLS LAST) AS rk
  FROM ({LOG_POD_DAILY_VOLUME_SQL})
) WHERE rk <= 10
"""

LOG_POD_SESSIONS_SQL = f"""
WITH d AS (SELECT kubernetes.pod_namespace AS pod_namespace, kubernetes.pod_name AS pod_name, ts
           FROM ({LOG_DEDUP_SQL})),
p AS (SELECT *, lag(ts) OVER (PARTITION BY pod_namespace, pod_name ORDER BY ts) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY pod_namespace, pod_name ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT pod_namespace, pod_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM s GROUP BY pod_namespace, pod_name, sid
"""

LOG_EXCEPTION_COUNTS_SQL = f"""
WITH d AS (
  SELECT {_INDEX_SQL} AS log_index, kubernetes.pod_namespace AS ns, kubernetes.pod_name AS pod,
         CASE WHEN len(string_split(message, chr(10))) >= 2 THEN string_split(message, chr(10))[2] END AS l2
  FROM ({LOG_DEDUP_SQL})
),
e AS (
  SELECT log_index, ns, pod,
         regexp_replace(split_part(l2, ':', 1), '^\\s+|\\s+$', '', 'g') AS exception
  FROM d WHERE strpos(l2, ':') > 0
)
SELECT log_index, exception, count(*) AS events, count(DISTINCT {{'ns': ns, 'pod': pod}}) AS pods
FROM e WHERE exception <> '' GROUP BY 1, 2
"""

LOG_JSON_MESSAGE_FIELDS_SQL = f"""
WITH d AS (SELECT event_id, trim(message, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS m
           FROM ({LOG_DEDUP_SQL})),
j AS (SELECT event_id, m FROM d WHERE starts_with(m, '{{') AND json_valid(m) AND json_type(m) = 'OBJECT')
SELECT event_id,
       CASE WHEN json_type(m, '$.level') = 'VARCHAR' THEN m ->> '$.level' END AS level,
       CASE WHEN json_type(m, '$.msg') = 'VARCHAR' THEN m ->> '$.msg' END AS msg,
       CASE WHEN json_type(m, '$.n') IN ('BIGINT', 'UBIGINT') THEN CAST(m ->> '$.n' AS BIGINT) END AS n
FROM j
"""

LOG_LEVEL_COUNTS_HOURLY_SQL = f"""
WITH d AS (
  SELECT date_trunc('hour', ts) AS window_start,
         lower(regexp_extract(message, '(?i)(?:^|[^A-Za-z])(debug|info|warning|warn|error)(?:[^A-Za-z]|$)', 1))
             AS w
  FROM ({LOG_DEDUP_SQL})
)
SELECT window_start,
       CASE WHEN w IS NULL OR w = '' THEN 'none' WHEN w = 'warning' THEN 'warn' ELSE w END AS level,
       count(*) AS events
FROM d GROUP BY 1, 2
"""

LOG_ERROR_RATE_DAILY_SQL = f"""
WITH d AS (
  SELECT {_INDEX_SQL} AS log_index, kubernetes.pod_namespace AS pod_namespace, kubernetes.pod_name AS pod_name,
         lower(regexp_extract(message, '(?i)(?:^|[^A-Za-z])(debug|info|warning|warn|error)(?:[^A-Za-z]|$)', 1)) AS w
  FROM ({LOG_DEDUP_SQL})
)
SELECT log_index, pod_namespace, pod_name, count(*) AS events, count(*) FILTER (WHERE w = 'error') AS errors,
       CAST(count(*) FILTER (WHERE w = 'error') AS DOUBLE) / count(*) AS error_rate
FROM d GROUP BY 1, 2, 3
"""
