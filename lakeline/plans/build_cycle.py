"""A whole scheduled run of the warehouse: build, run results, catalog and lineage.

The build's models leave run-result shards in the same form as any other run, so the
run reports work on them. What was published is then read back from the session
catalog and added to the relation catalog as its next harvest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.build import MART_PARENTS, ModelResult, run_build
from lakeline.plans.catalog_store import apply_harvests, last_applied
from lakeline.plans.descriptions import MODEL_DESCRIPTIONS
from lakeline.plans.publish import DEFAULT_MART_NAMESPACE, publish_table
from lakeline.plans.runs import merge_runs, publish_merged, read_run_results
from lakeline.plans.staging import STAGING_COLUMNS
from lakeline.session import new_job_dir
from lakeline.sources.runs import SHARD_SCHEMA, read_shards, write_shards
from lakeline.sources.tpch import DEFAULT_SOURCE_TABLES

DAG_ID = "dbt_warehouse"

REPORT_SCHEMA = ("relation string, kind string, status string, columns array<struct<name:string,position:int,type:string>>, "
                 "row_count bigint, upstream array<string>, description string")


def relation_name(model: str) -> str:
    """The name by which catalog and lineage know a model."""
    return f"lake.demo.{model}"


def upstream_of(model: str) -> list[str]:
    """What a model reads: the source table of a staging view, the staging relations of a mart."""
    if model in STAGING_COLUMNS:
        return [DEFAULT_SOURCE_TABLES[STAGING_COLUMNS[model][0]]]
    return sorted(relation_name(parent) for parent in MART_PARENTS[model])


def store_results(spark: SparkSession, results: list[ModelResult], run_id: str, store: str) -> None:
    """Store one shard per executed model; publish the merged document only if every model succeeded."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    shards = [(DAG_ID, run_id, r.model, 1, now, {"generated_at": now.isoformat()}, {"which": "run", "select": r.model},
               [(f"model.warehouse.{r.model}", r.status, float(r.execution_time), r.message)])
              for r in results if r.status != "skipped"]
    write_shards(spark.createDataFrame(shards, SHARD_SCHEMA), f"{store}/shards")
    if all(r.status == "success" for r in results):
        run = read_shards(spark, f"{store}/shards").filter(F.col("run_id") == run_id)
        publish_merged(merge_runs(run), f"{store}/merged")


def warehouse_build_cycle(spark: SparkSession, root: str, namespace: str = DEFAULT_MART_NAMESPACE,
                          store: str | None = None) -> DataFrame:
    """Build the warehouse, store its run results, and catalog what it published; one row per model.

    ``store`` keeps the shards, merged documents and relation catalog of all runs (a new folder by
    default). Lineage edges are written to ``<namespace>.lineage_edges``. A failed model has the status
    'error', those that depend on it 'not_run'; neither has columns or a row count.
    """
    store = store or new_job_dir(spark, "build_cycle")
    results = run_build(spark, root, namespace)
    run_id = f"manual__{dt.datetime.now(dt.timezone.utc).isoformat()}"
    store_results(spark, results, run_id, store)
    # One row per model of the build.
    status = {r.unique_id.rsplit(".", 1)[1]: r.status
              for r in read_run_results(spark, f"{store}/shards", DAG_ID, run_id).collect()}

    rows = []
    for r in results:
        built = r.status == "success"
        fields = spark.table(f"{namespace}.{r.model}").schema if built else []
        rows.append((relation_name(r.model), r.materialization, status.get(r.model, "not_run"),
                     [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields, 1)],
                     r.row_count if r.materialization == "table" else None, upstream_of(r.model), MODEL_DESCRIPTIONS[r.model]))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    harvest = (last_applied(spark, f"{store}/catalog") or 0) + 1
    apply_harvests(report.filter("status = 'success'").select(
        F.lit(harvest).cast("bigint").alias("harvest_id"), "relation", "kind", "columns", "row_count"), f"{store}/catalog")
    publish_table(report.select(F.explode("upstream").alias("upstream_relation"), F.col("relation").alias("downstream_relation")),
                  f"{namespace}.lineage_edges")
    return report
