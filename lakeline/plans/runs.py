"""Run results of the scheduled builds: shards, flat results, merged documents.

Every task attempt of a build leaves (or fails to leave) a run-result document.
The jobs here treat the whole history of attempts as one table:

* :func:`latest_shards` picks, per (dag, run, task), the document of the
  highest attempt that has one, with ``max_by`` (partial aggregation, no sort);
* the shard store keeps one folder per run, so rewriting a run replaces only
  that run;
* :func:`flatten_results` is the scalable flat form, one row per result;
* :func:`merge_runs` builds one document per run from its shards.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.status import PASSED_RESULT_STATUSES, is_failed_result
from lakeline.operators.ordered import kth_smallest, longest_runs
from lakeline.session import new_job_dir
from lakeline.sources.runs import (MERGED_SCHEMA, SHARD_COLUMNS, read_partitioned_json, read_shards,
                                   write_partitioned_json, write_shards)
from lakeline.sources.tables import read_table

logger = logging.getLogger(__name__)

TASK_KEY = ["dag_id", "run_id", "task_id"]
RUN_KEY = ["dag_id", "run_id"]

# How many runs an error message names.
NAMED_RUNS = 20


def latest_shards(attempts: DataFrame) -> DataFrame:
    """One shard per (dag, run, task) that has a document: the highest attempt with one.

    An attempt with NULL results left no document and is ignored; identical
    repeated attempts collapse because they carry the same values.
    """
    payload = F.struct(*[F.col(c) for c in SHARD_COLUMNS if c not in TASK_KEY])
    picked = (attempts.filter(F.col("results").isNotNull())
              .groupBy(*TASK_KEY)
              .agg(F.max_by(payload, "attempt").alias("_s")))
    return picked.select(*TASK_KEY, *[F.col(f"_s.{c}").alias(c) for c in SHARD_COLUMNS if c not in TASK_KEY])


def run_shards_store(attempts: DataFrame, path: str) -> DataFrame:
    """Store the latest shard of every task under ``path`` and read the store back."""
    write_shards(latest_shards(attempts), path)
    return read_shards(attempts.sparkSession, path)


def flatten_results(shards: DataFrame) -> DataFrame:
    """One row per element of each shard's results array (duplicates kept)."""
    exploded = shards.select(*TASK_KEY, F.posexplode("results").alias("position", "r"))
    return exploded.select(*TASK_KEY, F.col("position").cast("int").alias("position"),
                           "r.unique_id", "r.status", "r.execution_time", "r.message")


def read_run_results(spark: SparkSession, path: str, dag_id: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Flat results of the stored shards, optionally of one (dag_id, run_id).

    A requested run without any stored shard is an error, not an empty result.
    The run filter is a partition filter, so only that run's folder is read.
    """
    shards = read_shards(spark, path)
    if run_id is not None:
        shards = shards.filter(F.col("run_id") == F.lit(run_id))
        if dag_id is not None:
            shards = shards.filter(F.col("dag_id") == F.lit(dag_id))
        if shards.limit(1).count() == 0:
            raise LookupError(f"no stored shard for run {dag_id}/{run_id}")
    return flatten_results(shards)


def _elapsed(results: Column) -> Column:
    return F.aggregate(results, F.lit(0.0),
                       lambda acc, r: acc + F.coalesce(r["execution_time"], F.lit(0.0)))


def merge_runs(shards: DataFrame) -> DataFrame:
    """One merged document per run.

    metadata and args come from the shard with the smallest task_id; results
    concatenate all shards' arrays ordered by task_id and position; elapsed_time
    is summed work (a NULL execution time counts 0). The per-run document is
    assembled from at most one entry per task of the run.
    """
    per_shard = shards.select(*RUN_KEY, "task_id", "metadata", "args", "results",
                              F.size("results").alias("_n"), _elapsed(F.col("results")).alias("_t"))
    merged = per_shard.groupBy(*RUN_KEY).agg(
        F.min_by(F.struct("metadata", "args"), "task_id").alias("_first"),
        F.count(F.lit(1)).alias("shard_count"),
        F.sum("_n").alias("result_count"),
        F.sum("_t").alias("elapsed_time"),
        F.array_sort(F.collect_list(F.struct("task_id", "results"))).alias("_parts"))
    return merged.select(
        *RUN_KEY, F.col("_first.metadata").alias("metadata"), F.col("_first.args").alias("args"),
        F.col("shard_count").cast("bigint"), F.col("result_count").cast("bigint"),
        F.col("elapsed_time").cast("double"),
        F.flatten(F.transform("_parts", lambda p: p["results"])).alias("results"))


def publish_merged(merged: DataFrame, path: str) -> DataFrame:
    """Publish one merged JSON document per run (folder per run) and read them back."""
    write_partitioned_json(merged, path, RUN_KEY)
    return read_partitioned_json(merged.sparkSession, path, MERGED_SCHEMA)


def task_outcomes(attempts: DataFrame) -> DataFrame:
    """Per task: whether its highest attempt left a document without failed results."""
    failed = F.exists("results", lambda r: is_failed_result(r["status"]))
    ok = F.col("results").isNotNull() & ~F.coalesce(failed, F.lit(False))
    return attempts.groupBy(*TASK_KEY).agg(F.max_by(ok, "attempt").alias("succeeded"))


def finalize_runs(attempts: DataFrame, store: str) -> DataFrame:
    """End-of-run job: store shards, publish merged documents of fully successful runs.

    One row per run in ``attempts``: published, shard_count, failed_tasks and,
    for published runs, result_count and elapsed_time. Shards of skipped runs
    stay in place; runs without any shard publish nothing.
    """
    shards = run_shards_store(attempts, f"{store}/shards")
    outcome = task_outcomes(attempts).groupBy(*RUN_KEY).agg(
        F.count_if(~F.col("succeeded")).alias("failed_tasks"))
    merged = merge_runs(shards)
    published_runs = (outcome.filter(F.col("failed_tasks") == 0).select(*RUN_KEY)
                      .join(merged, RUN_KEY, "inner"))
    published = publish_merged(published_runs, f"{store}/merged")
    stored = shards.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("shard_count"))
    report = (outcome.join(stored, RUN_KEY, "left")
              .join(published.select(*RUN_KEY, "result_count", "elapsed_time"), RUN_KEY, "left"))
    lost = report.filter(F.col("shard_count").isNull()).select(*RUN_KEY).orderBy(*RUN_KEY).limit(NAMED_RUNS + 1).collect()
    if lost:
        logger.error("Without any run-result shard, nothing was published for: %s%s", ", ".join(f"{r.dag_id}/{r.run_id}" for r in lost[:NAMED_RUNS]),
                     " and more" if len(lost) > NAMED_RUNS else "")
    return report.select(
        *RUN_KEY,
        (F.col("failed_tasks") == 0).alias("published"),
        F.coalesce("shard_count", F.lit(0)).cast("bigint").alias("shard_count"),
        F.col("failed_tasks").cast("bigint"),
        F.when(F.col("failed_tasks") == 0, F.col("result_count")).alias("result_count"),
        F.when(F.col("failed_tasks") == 0, F.col("elapsed_time")).alias("elapsed_time"))


def declared_models(nodes: DataFrame) -> DataFrame:
    """Model nodes with the package they belong to: (package, unique_id)."""
    return nodes.filter(F.col("resource_type") == "model").select("package", "unique_id")


def package_of(dag_id: Column) -> Column:
    """The build package of a DAG: its id without a leading ``dbt_``."""
    return F.when(dag_id.startswith("dbt_"), F.substring(dag_id, 5, 1 << 30)).otherwise(dag_id)


def coverage(shards: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every declared model of every run with its result, or 'not_run'.

    Runs are joined to the models of their package (an equi-join on the
    package); the first result by (task_id, position) counts.
    """
    runs = shards.select(*RUN_KEY).distinct().withColumn("package", package_of(F.col("dag_id")))
    models = runs.join(declared_models(nodes), "package", "inner").select(*RUN_KEY, "unique_id")
    first = (flatten_results(shards).groupBy(*RUN_KEY, "unique_id")
             .agg(F.min_by(F.struct("status", "execution_time"), F.struct("task_id", "position")).alias("_r")))
    joined = models.join(first, RUN_KEY + ["unique_id"], "left")
    return joined.select(*RUN_KEY, "unique_id",
                         F.when(F.col("_r").isNull(), F.lit("not_run")).otherwise(F.col("_r.status")).alias("status"),
                         F.col("_r.execution_time").alias("execution_time"))


def status_summary(results: DataFrame) -> DataFrame:
    """Result count and summed execution time per run and status (NULL is a group)."""
    return results.groupBy(*RUN_KEY, "status").agg(
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("execution_time"), F.lit(0.0)).alias("execution_seconds"))


def run_stats(results: DataFrame) -> DataFrame:
    """Per unique_id: runs, failures, failure rate and execution time mean and maximum."""
    failures = F.count_if(is_failed_result(F.col("status")))
    return results.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("results"),
        failures.alias("failures"),
        (failures / F.count(F.lit(1))).alias("failure_rate"),
        F.count("execution_time").alias("timed_results"),
        F.avg("execution_time").alias("mean_execution_time"),
        F.max("execution_time").alias("max_execution_time"))


def retry_report(attempts: DataFrame) -> DataFrame:
    """Tasks with two or more distinct attempt numbers, their last attempt and recovery."""
    clean = F.forall("results", lambda r: F.coalesce(r["status"].isin(*PASSED_RESULT_STATUSES), F.lit(False)))
    recovered = F.coalesce(F.col("results").isNotNull() & (F.size("results") > 0) & clean, F.lit(False))
    last = F.struct(F.col("results").isNotNull().alias("has_doc"), recovered.alias("recovered"))
    tasks = attempts.groupBy(*TASK_KEY).agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max_by(last, "attempt").alias("_last"))
    return tasks.filter(F.col("attempts") >= 2).select(
        *TASK_KEY, "attempts", "last_attempt", F.col("_last.has_doc").alias("last_has_document"),
        F.col("_last.recovered").alias("recovered"))


def failure_streaks(shards: DataFrame) -> DataFrame:
    """Per model: results, the longest and the current run of consecutive failures.

    Results are ordered by the shard's uploaded_at, then run_id, task_id,
    position and dag_id. Runs are found per range chunk and combined in order, so a model
    with very many results is still processed by many tasks.
    """
    rows = (shards.select(*TASK_KEY, "uploaded_at", F.posexplode("results").alias("position", "r"))
            .filter(F.col("r.unique_id").startswith("model."))
            .select(F.col("r.unique_id").alias("unique_id"), "uploaded_at", *TASK_KEY,
                    F.col("position").cast("int").alias("position"), F.col("r.status").alias("status")))
    streaks = longest_runs(rows, ["unique_id"], ["uploaded_at", "run_id", "task_id", "position", "dag_id"],
                           is_failed_result(F.col("status")))
    return streaks.select("unique_id", F.col("rows").cast("bigint").alias("results"),
                          F.col("longest_run").cast("bigint").alias("longest_failure_streak"),
                          F.col("current_run").cast("bigint").alias("current_failure_streak"))


def exec_time_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of execution time per unique_id.

    Each reported value is an observed execution time whose rank is within
    ``n / accuracy`` of the exact rank; the sketches merge map-side.
    """
    timed = results.filter(F.col("execution_time").isNotNull())
    q = F.percentile_approx("execution_time", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("unique_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        "unique_id", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def runtime_outliers(results: DataFrame, min_results: int = 5, spread: float = 5.0) -> DataFrame:
    """Results far above their model's typical time.

    For each unique_id with at least ``min_results`` timed results, m is the
    lower median and d the lower median of absolute deviations from m (exact
    order statistics). A result is flagged when its time exceeds both
    ``m + spread * d`` and ``m``.
    """
    timed = results.filter(F.col("execution_time").isNotNull())
    sizes = (timed.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") >= min_results)
             .withColumn("k", F.ceil(F.col("n") / 2).cast("bigint")))
    median = kth_smallest(timed, ["unique_id"], "execution_time", sizes).withColumnRenamed(
        "execution_time", "median_time")
    deviations = (timed.join(median, "unique_id", "inner")
                  .select("unique_id", F.abs(F.col("execution_time") - F.col("median_time")).alias("dev")))
    deviation = kth_smallest(deviations, ["unique_id"], "dev", sizes).withColumnRenamed("dev", "deviation")
    flagged = (timed.join(median, "unique_id", "inner").join(deviation, "unique_id", "inner")
               .filter((F.col("execution_time") > F.col("median_time") + F.lit(spread) * F.col("deviation"))
                       & (F.col("execution_time") > F.col("median_time"))))
    return flagged.select(*TASK_KEY, "position", "unique_id", "execution_time", "median_time", "deviation")


def freshness(shards: DataFrame) -> DataFrame:
    """Per model: when it last succeeded and how many of its results since then failed.

    Results are placed in time by their shard's uploaded_at. last_success is
    NULL for a model that never succeeded; failures_since counts failed
    results after the last success (all of them when there is none).
    """
    rows = (shards.select("uploaded_at", F.explode("results").alias("r"))
            .filter(F.col("r.unique_id").startswith("model."))
            .select(F.col("r.unique_id").alias("unique_id"), "uploaded_at", F.col("r.status").alias("status")))
    ok = F.coalesce(F.col("status").isin(*PASSED_RESULT_STATUSES), F.lit(False))
    per_model = rows.groupBy("unique_id").agg(
        F.max(F.when(ok, F.col("uploaded_at"))).alias("last_success"),
        F.max("uploaded_at").alias("last_result"))
    failed_after = (rows.join(per_model.select("unique_id", "last_success"), "unique_id", "inner")
                    .filter(is_failed_result(F.col("status"))
                            & (F.col("last_success").isNull() | (F.col("uploaded_at") > F.col("last_success"))))
                    .groupBy("unique_id").agg(F.count(F.lit(1)).alias("failures_since")))
    return (per_model.join(failed_after, "unique_id", "left")
            .select("unique_id", "last_success", "last_result",
                    F.coalesce("failures_since", F.lit(0)).cast("bigint").alias("failures_since")))


# Jobs over the stored tables -------------------------------------------------

def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_attempts")


def run_shards_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store one shard per run and task from all task attempts and return the store."""
    return run_shards_store(_attempts(spark, root), store or new_job_dir(spark, "run_shards") + "/shards")


def run_results_flatten(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store shards, then read every stored shard back as flat results."""
    path = store or new_job_dir(spark, "run_results") + "/shards"
    write_shards(latest_shards(_attempts(spark, root)), path)
    return read_run_results(spark, path)


def run_results_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store shards, merge each run's shards and publish one document per run."""
    base = store or new_job_dir(spark, "run_merge")
    shards = run_shards_store(_attempts(spark, root), f"{base}/shards")
    return publish_merged(merge_runs(shards), f"{base}/merged")


def run_artifacts_finalize(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """End-of-run job over all attempts: store, merge fully successful runs, report runs."""
    return finalize_runs(_attempts(spark, root), store or new_job_dir(spark, "run_finalize"))


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Declared models of each run paired with their result, or 'not_run'."""
    return coverage(latest_shards(_attempts(spark, root)), read_table(spark, root, "manifest_nodes"))


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Results and summed execution time per run and status."""
    return status_summary(flatten_results(latest_shards(_attempts(spark, root))))


def model_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures and execution time per model or test across all runs."""
    return run_stats(flatten_results(latest_shards(_attempts(spark, root))))


def task_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Tasks retried within a run, with their last attempt and whether it recovered."""
    return retry_report(_attempts(spark, root))


def model_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current failure streak of every model."""
    return failure_streaks(latest_shards(_attempts(spark, root)))


def model_exec_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate execution time quantiles per model or test."""
    return exec_time_quantiles(flatten_results(latest_shards(_attempts(spark, root))))


def model_freshness(spark: SparkSession, root: str) -> DataFrame:
    """When each model last built successfully, and failures since."""
    return freshness(latest_shards(_attempts(spark, root)))


def model_runtime_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Results whose execution time is far above their model's median."""
    return runtime_outliers(flatten_results(latest_shards(_attempts(spark, root))))


# DuckDB definitions over task_attempts ------------------------------------------

_SHARDS_SQL = """
SELECT dag_id, run_id, task_id, attempt, uploaded_at, metadata, args, results
FROM (
  SELECT DISTINCT * FROM task_attempts WHERE results IS NOT NULL
) a
QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY attempt DESC) = 1
"""

RUN_SHARDS_WRITE_SQL = _SHARDS_SQL

_FLAT_SQL = f"""
SELECT s.dag_id, s.run_id, s.task_id, CAST(u.pos - 1 AS INTEGER) AS position,
       s.results[u.pos].unique_id AS unique_id, s.results[u.pos].status AS status,
       s.results[u.pos].execution_time AS execution_time, s.results[u.pos].message AS message
FROM ({_SHARDS_SQL}) s, LATERAL (SELECT unnest(range(1, len(s.results) + 1)) AS pos) u
"""

RUN_RESULTS_FLATTEN_SQL = _FLAT_SQL

RUN_RESULTS_MERGE_SQL = f"""
WITH s AS ({_SHARDS_SQL})
SELECT dag_id, run_id,
       arg_min(metadata, task_id) AS metadata, arg_min(args, task_id) AS args,
       count(*) AS shard_count, CAST(sum(len(results)) AS BIGINT) AS result_count,
       CAST(sum(list_sum(list_transform(results, lambda r: coalesce(r.execution_time, 0.0)))) AS DOUBLE)
           AS elapsed_time,
       flatten(list(results ORDER BY task_id)) AS results
FROM s
GROUP BY dag_id, run_id
"""

RUN_STATUS_SUMMARY_SQL = f"""
SELECT dag_id, run_id, status, count(*) AS results, coalesce(sum(execution_time), 0.0) AS execution_seconds
FROM ({_FLAT_SQL}) f
GROUP BY dag_id, run_id, status
"""

MODEL_RUN_STATS_SQL = f"""
SELECT unique_id, count(*) AS results,
       count(*) FILTER (WHERE status IN ('error', 'fail')) AS failures,
       CAST(count(*) FILTER (WHERE status IN ('error', 'fail')) AS DOUBLE) / count(*) AS failure_rate,
       count(execution_time) AS timed_results, avg(execution_time) AS mean_execution_time,
       max(execution_time) AS max_execution_time
FROM ({_FLAT_SQL}) f
GROUP BY unique_id
"""

TASK_RETRY_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM task_attempts),
t AS (
  SELECT dag_id, run_id, task_id, count(DISTINCT attempt) AS attempts, max(attempt) AS last_attempt,
         arg_max(results IS NOT NULL, attempt) AS last_has_document,
         arg_max(coalesce(results IS NOT NULL AND len(results) > 0
                          AND list_bool_and(list_transform(results,
                                lambda r: coalesce(r.status IN ('success', 'pass'), false))), false), attempt)
             AS recovered
  FROM a GROUP BY dag_id, run_id, task_id
)
SELECT * FROM t WHERE attempts >= 2
"""

RUN_COVERAGE_SQL = f"""
WITH s AS ({_SHARDS_SQL}),
runs AS (SELECT DISTINCT dag_id, run_id,
                CASE WHEN starts_with(dag_id, 'dbt_') THEN substr(dag_id, 5) ELSE dag_id END AS package FROM s),
models AS (SELECT package, unique_id FROM manifest_nodes WHERE resource_type = 'model'),
f AS ({_FLAT_SQL}),
firsts AS (
  SELECT dag_id, run_id, unique_id, status, execution_time FROM f
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, unique_id ORDER BY task_id, position) = 1
)
SELECT r.dag_id, r.run_id, m.unique_id, coalesce(x.status, 'not_run') AS status,
       CASE WHEN x.unique_id IS NULL THEN NULL ELSE x.execution_time END AS execution_time
FROM runs r
JOIN models m ON m.package = r.package
LEFT JOIN firsts x ON x.dag_id = r.dag_id AND x.run_id = r.run_id AND x.unique_id = m.unique_id
"""

RUN_ARTIFACTS_FINALIZE_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM task_attempts),
tasks AS (
  SELECT dag_id, run_id, task_id,
         arg_max(results IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(results,
                 lambda r: coalesce(r.status IN ('error', 'fail'), false))), false), attempt) AS succeeded
  FROM a GROUP BY dag_id, run_id, task_id
),
runs AS (
  SELECT dag_id, run_id, count(*) FILTER (WHERE NOT succeeded) AS failed_tasks FROM tasks GROUP BY dag_id, run_id
),
m AS ({RUN_RESULTS_MERGE_SQL})
SELECT r.dag_id, r.run_id, r.failed_tasks = 0 AS published, coalesce(m.shard_count, 0) AS shard_count,
       r.failed_tasks,
       CASE WHEN r.failed_tasks = 0 THEN m.result_count END AS result_count,
       CASE WHEN r.failed_tasks = 0 THEN m.elapsed_time END AS elapsed_time
FROM runs r LEFT JOIN m ON m.dag_id = r.dag_id AND m.run_id = r.run_id
"""

MODEL_FAILURE_STREAKS_SQL = f"""
WITH s AS ({_SHARDS_SQL}),
f AS (
  SELECT s.uploaded_at, s.run_id, s.task_id, s.dag_id, u.pos - 1 AS position, s.results[u.pos].unique_id AS unique_id,
         coalesce(s.results[u.pos].status IN ('error', 'fail'), false) AS failed
  FROM s, LATERAL (SELECT unnest(range(1, len(s.results) + 1)) AS pos) u
),
g AS (
  SELECT unique_id, failed,
         sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (
             PARTITION BY unique_id ORDER BY uploaded_at, run_id, task_id, position, dag_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f WHERE starts_with(unique_id, 'model.')
),
runs AS (SELECT unique_id, grp, count(*) FILTER (WHERE failed) AS len FROM g GROUP BY unique_id, grp),
tot AS (SELECT unique_id, count(*) AS results, max(grp) AS last_grp FROM g GROUP BY unique_id)
SELECT t.unique_id, t.results, max(r.len) AS longest_failure_streak,
       max(r.len) FILTER (WHERE r.grp = t.last_grp) AS current_failure_streak
FROM tot t JOIN runs r ON r.unique_id = t.unique_id
GROUP BY t.unique_id, t.results
"""

MODEL_RUNTIME_OUTLIERS_SQL = f"""
WITH f AS (SELECT * FROM ({_FLAT_SQL}) x WHERE execution_time IS NOT NULL),
n AS (SELECT unique_id, count(*) AS n FROM f GROUP BY unique_id HAVING count(*) >= 5),
r AS (SELECT f.unique_id, f.execution_time, n.n,
             row_number() OVER (PARTITION BY f.unique_id ORDER BY f.execution_time) AS rk
      FROM f JOIN n ON n.unique_id = f.unique_id),
m AS (SELECT unique_id, execution_time AS median_time FROM r WHERE rk = ceil(n / 2)),
d AS (SELECT f.unique_id, abs(f.execution_time - m.median_time) AS dev FROM f JOIN m ON m.unique_id = f.unique_id),
dr AS (SELECT d.unique_id, d.dev, n.n, row_number() OVER (PARTITION BY d.unique_id ORDER BY d.dev) AS rk
       FROM d JOIN n ON n.unique_id = d.unique_id),
dd AS (SELECT unique_id, dev AS deviation FROM dr WHERE rk = ceil(n / 2))
SELECT f.dag_id, f.run_id, f.task_id, f.position, f.unique_id, f.execution_time, m.median_time, dd.deviation
FROM f JOIN m ON m.unique_id = f.unique_id JOIN dd ON dd.unique_id = f.unique_id
WHERE f.execution_time > m.median_time + 5 * dd.deviation AND f.execution_time > m.median_time
"""

MODEL_FRESHNESS_SQL = f"""
WITH s AS ({_SHARDS_SQL}),
r AS (SELECT s.uploaded_at, u.r.unique_id AS unique_id, u.r.status AS status
      FROM s, LATERAL (SELECT unnest(s.results) AS r) u),
m AS (SELECT * FROM r WHERE starts_with(unique_id, 'model.')),
p AS (SELECT unique_id, max(uploaded_at) FILTER (WHERE status IN ('success', 'pass')) AS last_success,
             max(uploaded_at) AS last_result FROM m GROUP BY unique_id)
SELECT p.unique_id, p.last_success, p.last_result,
       (SELECT count(*) FROM m WHERE m.unique_id = p.unique_id AND m.status IN ('error', 'fail')
          AND (p.last_success IS NULL OR m.uploaded_at > p.last_success)) AS failures_since
FROM p
"""
