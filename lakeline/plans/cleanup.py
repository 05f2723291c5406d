"""Housekeeping of the stores that scheduled jobs fill: run-result shards and daily log indices.

A store is cleaned into a new folder that holds what is kept, in few large files. Readers move there, and whoever made
the old folder removes it. Cleaning a clean store again leaves nothing out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.logs import LOG_INDEX_COUNTS_SQL, index_counts
from lakeline.plans.publish import remove_own_folder
from lakeline.plans.runs import RUN_ARTIFACTS_FINALIZE_SQL, RUN_KEY, finalize_runs
from lakeline.session import new_job_dir
from lakeline.sources.runs import MERGED_SCHEMA, read_partitioned_json, read_shards, write_shards
from lakeline.sources.tables import path_exists, read_table
from lakeline.streaming.logs import log_daily_index, read_index_store

KEEP_LOG_DAYS = 30


def shard_items(spark: SparkSession, shards: str, merged: str) -> DataFrame:
    """Per stored run: its shards, and whether they can go because the merged document at ``merged`` holds their results."""
    runs = read_shards(spark, shards).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("entries"))
    published = read_partitioned_json(spark, merged, MERGED_SCHEMA).select(*RUN_KEY, F.lit(True).alias("published"))
    return runs.join(published, RUN_KEY, "left").select(*RUN_KEY, "entries", F.coalesce("published", F.lit(False)).alias("deleted"))


def index_items(indexed: DataFrame, keep_days: int = KEEP_LOG_DAYS) -> DataFrame:
    """Per daily index: its events, and whether its day is more than ``keep_days`` before the latest arrival's day."""
    latest = indexed.agg(F.max(F.to_date("received_at")).alias("latest"))
    day = F.to_date(F.substring("log_index", 6, 10), "yyyy.MM.dd")
    return index_counts(indexed).crossJoin(F.broadcast(latest)).select(  # one row
        "log_index", F.col("docs").alias("entries"), F.coalesce(F.date_diff("latest", day) > keep_days, F.lit(False)).alias("deleted"))


def compact_index(indexed: DataFrame, target: str) -> None:
    """Write a daily index store anew, with the events of a pod next to each other.

    A search for a pod then skips most of a day, by the ranges of names that Parquet keeps, and one for an event id most files
    by their Bloom filters.
    """
    order = ["log_index", "kubernetes.pod_namespace", "kubernetes.pod_name", "ts"]
    (indexed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("log_index")
     .option("parquet.bloom.filter.enabled#event_id", "true").parquet(target))


def clean_shards(spark: SparkSession, shards: str, items: DataFrame, target: str) -> None:
    """Store the shards of all runs but those that ``items`` marks as deleted at ``target``."""
    write_shards(read_shards(spark, shards).join(items.filter("deleted"), RUN_KEY, "left_anti"), target)


def clean_index(spark: SparkSession, index: str, items: DataFrame, target: str) -> None:
    """Store the events of all daily indices but those that ``items`` marks as deleted at ``target``, compacted."""
    kept = [r.log_index for r in items.filter("NOT deleted").select("log_index").collect()]  # one a day
    compact_index(read_index_store(spark, index).filter(F.col("log_index").isin(kept)), target)


def storage_cleanup(spark: SparkSession, root: str, store: str | None = None, keep_days: int = KEEP_LOG_DAYS) -> DataFrame:
    """Fill a new ``store`` with run results and daily indices, clean both, and report every item.

    Afterwards ``store`` holds the ``shards`` of unpublished runs, the ``merged`` documents of published ones and the ``index`` of the days
    kept. Shards go only after their document is published. What the cleaning replaced is removed.
    """
    store = store or new_job_dir(spark, "storage_cleanup")
    if path_exists(spark, store):
        raise FileExistsError(f"{store} is filled anew and must not exist")
    filled = f"{store}/filled"
    finalize_runs(read_table(spark, root, "task_attempts"), filled)
    log_daily_index(spark, root, filled)
    runs, days = shard_items(spark, f"{filled}/shards", f"{filled}/merged"), index_items(read_index_store(spark, f"{filled}/index"), keep_days)
    report = (runs.select(F.lit("run_shards").alias("store"), F.col("dag_id").alias("folder"), F.col("run_id").alias("name"), "entries", "deleted")
              .unionByName(days.select(F.lit("log_index").alias("store"), F.lit("logs").alias("folder"), F.col("log_index").alias("name"), "entries", "deleted")))
    report.write.parquet(f"{store}/report")
    report = spark.read.schema(report.schema).parquet(f"{store}/report")
    items = report.withColumnsRenamed({"folder": "dag_id", "name": "run_id"}).filter("store = 'run_shards'")
    clean_shards(spark, f"{filled}/shards", items, f"{store}/shards")
    clean_index(spark, f"{filled}/index", report.filter("store = 'log_index'").withColumnRenamed("name", "log_index"), f"{store}/index")
    published = read_partitioned_json(spark, f"{filled}/merged", MERGED_SCHEMA)
    published.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{store}/merged")
    remove_own_folder(spark, filled)
    return report


STORAGE_CLEANUP_SQL = f"""
SELECT 'run_shards' AS store, dag_id AS folder, run_id AS name, shard_count AS entries, published AS deleted
FROM ({RUN_ARTIFACTS_FINALIZE_SQL}) WHERE shard_count > 0
UNION ALL
SELECT 'log_index', 'logs', log_index, docs, date_diff('day', CAST(strptime(log_index, 'logs-%Y.%m.%d') AS DATE), latest) > {KEEP_LOG_DAYS}
FROM ({LOG_INDEX_COUNTS_SQL}), (SELECT CAST(max(received_at) AS DATE) AS latest FROM pod_logs)
"""
