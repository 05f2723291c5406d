"""The log aggregation pipeline as Structured Streaming jobs.

Node agents land event files; the job reads them as a stream with the
declared event schema and delivers every event to two sinks, each with its
own checkpoint, so a failure of one sink neither drops nor repeats rows in
the other:

* the console sink: one JSON line per event (written to a text folder, or to
  standard output for interactive debugging);
* the daily index store: Parquet partitioned by ``log_index``, the day of the
  event's own time, so late events go to the index of their day.

Documents per index are counted in streaming state and written as a changelog.
Resent events are merged without state: each micro-batch leaves its first copies, and
pod sessions are read from the merged events. Hourly levels are kept as signed corrections: a copy that
replaces an earlier one takes the old event out of its hour and adds the new one to its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.logs import JSON_TIMESTAMP_FORMAT, log_index
from lakeline.plans import logs as _log_sql
from lakeline.plans.logs import dedup_events, encode_json_lines, level_counts_hourly, pod_sessions, with_log_index
from lakeline.session import new_job_dir
from lakeline.sources.logs import EVENT_COLUMNS, INDEXED_SCHEMA, LOG_EVENT_SCHEMA, read_landed_events
from lakeline.sources.tables import landed_files, path_exists
from lakeline.streaming.sinks import BATCH_COLUMN, changelog_writer, current_state, run_to_end, start

# Events whose ids agree above their lowest bits share a folder; folders repeat after this many.
ID_BLOCK_BITS = 24
ID_BLOCKS = 1024

_COPIES_SCHEMA = T.StructType([*LOG_EVENT_SCHEMA.fields, T.StructField("copies", T.LongType()),
                               T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("id_block", T.IntegerType())])


def fan_in(spark: SparkSession, landing: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the event files of all agents into one stream, keeping every row and origin field.

    ``landing`` holds a folder ``agent=<name>`` per agent; the name becomes the last column. It is read as a
    single source, however many agents there are and whenever a new one appears. Files that lack an optional column
    contribute NULL in it.
    """
    return read_landed_events(spark, landing, file_glob, max_files_per_trigger=max_files_per_trigger,
                              schema=T.StructType([*LOG_EVENT_SCHEMA.fields, T.StructField("agent", T.StringType())]))


def index_sink(events: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append every event, with its ``log_index``, to the day-partitioned store."""
    writer = (with_log_index(events).writeStream.format("parquet").outputMode("append")
              .partitionBy("log_index").option("path", store).option("checkpointLocation", checkpoint))
    return start(writer, **trigger)


def console_sink(events: DataFrame, checkpoint: str, path: str | None = None, **trigger) -> StreamingQuery:
    """One JSON line per event: to a text folder when ``path`` is given, else a glimpse of each
    micro-batch (Spark's default number of rows) to standard output."""
    lines = encode_json_lines(events).select(F.col("line").alias("value"))
    if path is None:
        writer = lines.writeStream.format("console").option("truncate", "false")
    else:
        writer = lines.writeStream.format("text").option("path", path)
    return start(writer.outputMode("append").option("checkpointLocation", checkpoint), **trigger)


def read_index_store(spark: SparkSession, store: str) -> DataFrame:
    """The daily index store as a table (only committed files are read)."""
    return spark.read.schema(INDEXED_SCHEMA).parquet(store).select(*EVENT_COLUMNS, "log_index")


def search_index_store(spark: SparkSession, store: str, index_pattern: str, where=None,
                       size: int = _log_sql.SEARCH_ROW_LIMIT) -> DataFrame:
    """Search the daily index store: only the folders of matching indices are
    read (the pattern is a filter on the partition column), then the search
    of :func:`lakeline.plans.logs.search` applies."""
    return _log_sql.search(read_index_store(spark, store), index_pattern, where, size)


def read_console_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines of the console sink parsed back into events."""
    parsed = F.from_json(F.col("value"), LOG_EVENT_SCHEMA, {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT})
    return spark.read.text(path).select(parsed.alias("e")).select("e.*")


def aggregate_logs(spark: SparkSession, landing: str, workdir: str, file_glob: str | None = None,
                   console_path: str | None = "", max_files_per_trigger: int | None = None,
                   **trigger) -> list[StreamingQuery]:
    """Start the log aggregation job: landed files to the console sink and the daily index.

    ``workdir`` holds the index store (``index``), the console folder
    (``console``) and one checkpoint per sink. ``console_path=None`` prints
    the JSON lines to standard output instead.
    """
    events = read_landed_events(spark, landing, file_glob, max_files_per_trigger=max_files_per_trigger)
    console = f"{workdir}/console" if console_path == "" else console_path
    return [
        index_sink(events, f"{workdir}/index", f"{workdir}/_checkpoints/index", **trigger),
        console_sink(events, f"{workdir}/_checkpoints/console", console, **trigger),
    ]


def index_counts_stream(spark: SparkSession, landing: str, workdir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Keep documents per daily index in streaming state; each micro-batch writes the
    updated counts to the changelog ``<workdir>/counts``."""
    events = read_landed_events(spark, landing, file_glob, max_files_per_trigger=max_files_per_trigger)
    counts = (events.select(log_index(F.col("ts")).alias("log_index"))
              .groupBy("log_index").agg(F.count(F.lit(1)).alias("docs")))
    return start(changelog_writer(counts, f"{workdir}/counts", f"{workdir}/_checkpoints/counts"), **trigger)


def dedup_stream(spark: SparkSession, landing: str, workdir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Resend removal as a stream: each micro-batch writes, per event id in it, the first
    received copy and the number of copies to ``<workdir>/dedup``.

    No streaming state is kept, so copies may arrive however far apart; those of
    different batches meet in :func:`unique_events`.
    """
    events = read_landed_events(spark, landing, file_glob, max_files_per_trigger=max_files_per_trigger)
    return start(changelog_writer(events, f"{workdir}/dedup", f"{workdir}/_checkpoints/dedup", "append", dedup_events),
                 **trigger)


def unique_events(spark: SparkSession, workdir: str) -> DataFrame:
    """One row per event id over all batches of :func:`dedup_stream`: the first received copy, and all copies."""
    path = f"{workdir}/dedup"
    if not path_exists(spark, path):
        return dedup_events(spark.createDataFrame([], LOG_EVENT_SCHEMA))
    return dedup_events(spark.read.parquet(path), F.col("copies"))


def correct_level_counts(batch: DataFrame, batch_id: int, path: str, block_bits: int = ID_BLOCK_BITS) -> None:
    """Write what one batch changes in the hourly level counts to ``<path>/corrections``.

    The batch's first copies go to ``<path>/copies``, in folders by range of event ids. Only the folders of the
    batch's own ids are searched for earlier copies. Every event whose first copy is new or has changed adds one to its
    hour and level, and takes one from where it was counted before. A replayed batch replaces its own rows.
    """
    spark = batch.sparkSession
    copies, part = f"{path}/copies", F.col(BATCH_COLUMN)
    block = F.pmod(F.shiftright("event_id", block_bits), F.lit(ID_BLOCKS)).cast("int")
    (dedup_events(batch).withColumns({BATCH_COLUMN: F.lit(batch_id).cast("bigint"), "id_block": block})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN, "id_block").parquet(copies))
    if not path_exists(spark, copies):  # nothing but empty batches so far
        return
    stored = spark.read.schema(_COPIES_SCHEMA).parquet(copies)
    new = stored.filter(part == batch_id)
    blocks = [row.id_block for row in new.select("id_block").distinct().collect()]
    earlier = stored.filter((part < batch_id) & F.col("id_block").isin(blocks)).join(new.select("event_id"), "event_id", "left_semi")
    before = dedup_events(earlier, F.col("copies"))
    after = dedup_events(earlier.unionByName(new), F.col("copies"))
    counts = level_counts_hourly(after).unionByName(level_counts_hourly(before).withColumn("events", -F.col("events")))
    (counts.groupBy("window_start", "level").agg(F.sum("events").alias("events")).filter("events != 0")
     .write.mode("overwrite").parquet(f"{path}/corrections/{BATCH_COLUMN}={batch_id}"))


def level_counts_stream(spark: SparkSession, landing: str, workdir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, block_bits: int = ID_BLOCK_BITS, **trigger) -> StreamingQuery:
    """Keep events per hour and level, without resends, in ``<workdir>/levels``; copies may arrive however far apart."""
    events = read_landed_events(spark, landing, file_glob, max_files_per_trigger=max_files_per_trigger)
    writer = (events.writeStream.option("checkpointLocation", f"{workdir}/_checkpoints/levels")
              .foreachBatch(lambda batch, batch_id: correct_level_counts(batch, batch_id, f"{workdir}/levels", block_bits)))
    return start(writer, **trigger)


def current_level_counts(spark: SparkSession, workdir: str) -> DataFrame:
    """Events per hour and level: the sum of all corrections of :func:`level_counts_stream`."""
    path, schema = f"{workdir}/levels/corrections", "window_start timestamp_ntz, level string, events bigint"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.groupBy("window_start", "level").agg(F.sum("events").alias("events")).filter("events != 0")


# Jobs over the stored tables: the table's files are the landed files --------------------

def _workdir(spark: SparkSession, job: str) -> str:
    return new_job_dir(spark, job)


def log_aggregation_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Run the aggregation job over the landed event file; return the index store."""
    workdir = workdir or _workdir(spark, "log_aggregation")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end(aggregate_logs(spark, landing, workdir, glob))
    return read_index_store(spark, f"{workdir}/index")


def log_daily_index(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Route every landed event to its daily index; return the store."""
    workdir = workdir or _workdir(spark, "log_daily_index")
    landing, glob = landed_files(spark, root, "pod_logs")
    events = read_landed_events(spark, landing, glob)
    run_to_end([index_sink(events, f"{workdir}/index", f"{workdir}/_checkpoints/index")])
    return read_index_store(spark, f"{workdir}/index")


def log_fan_out(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Deliver every event to both sinks; one row per (sink, delivered event)."""
    workdir = workdir or _workdir(spark, "log_fan_out")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end(aggregate_logs(spark, landing, workdir, glob))
    console = read_console_lines(spark, f"{workdir}/console").select(
        F.lit("console").alias("sink"), "event_id", log_index(F.col("ts")).alias("log_index"))
    index = read_index_store(spark, f"{workdir}/index").select(F.lit("index").alias("sink"), "event_id",
                                                                "log_index")
    return console.unionByName(index)


def log_index_counts_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Documents per daily index maintained by a stream; returns the current counts."""
    workdir = workdir or _workdir(spark, "log_index_counts")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end([index_counts_stream(spark, landing, workdir, glob)])
    return current_state(spark, f"{workdir}/counts", ["log_index"], "log_index string, docs bigint")


def log_dedup_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Resend removal maintained by a stream; returns one row per event id with its copies."""
    workdir = workdir or _workdir(spark, "log_dedup_stream")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end([dedup_stream(spark, landing, workdir, glob)])
    return unique_events(spark, workdir)


def log_level_counts_hourly(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Events per hour of event time and level, without resends, as a stream maintains them."""
    workdir = workdir or _workdir(spark, "log_levels")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end([level_counts_stream(spark, landing, workdir, glob)])
    return current_level_counts(spark, workdir)


def log_pod_sessions_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Activity sessions per pod, over the resend-free events that a stream maintains."""
    workdir = workdir or _workdir(spark, "log_sessions")
    landing, glob = landed_files(spark, root, "pod_logs")
    run_to_end([dedup_stream(spark, landing, workdir, glob)])
    return pod_sessions(unique_events(spark, workdir))


# DuckDB definitions of what the streams leave behind -------------------------------

LOG_DAILY_INDEX_SQL = _log_sql.LOG_DAILY_INDEX_SQL
LOG_AGGREGATION_STREAM_SQL = _log_sql.LOG_DAILY_INDEX_SQL
LOG_INDEX_COUNTS_STREAM_SQL = _log_sql.LOG_INDEX_COUNTS_SQL
LOG_LEVEL_COUNTS_HOURLY_SQL = _log_sql.LOG_LEVEL_COUNTS_HOURLY_SQL
LOG_DEDUP_STREAM_SQL = _log_sql.LOG_DEDUP_SQL
LOG_POD_SESSIONS_STREAM_SQL = _log_sql.LOG_POD_SESSIONS_SQL
LOG_FAN_OUT_SQL = f"""
SELECT 'console' AS sink, event_id, {_log_sql._INDEX_SQL} AS log_index FROM pod_logs
UNION ALL
SELECT 'index' AS sink, event_id, {_log_sql._INDEX_SQL} AS log_index FROM pod_logs
"""
