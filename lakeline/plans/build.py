"""Scheduled warehouse build: sources, staging views, mart tables, run results.

The build checks that every source table and the target namespace exist,
publishes the eight staging views (for this session and, in the target
namespace, for later ones), writes the six marts (replaced in full),
counts the rows each published model returns and records one run result per
model with its status and execution time. A model that fails is reported and
every model downstream of it is skipped; independent models still run.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeline.plans import marts as _mart_sql
from lakeline.plans import staging as _staging_sql
from lakeline.plans.marts import MART_MODELS, publish_mart
from lakeline.plans.publish import (DEFAULT_MART_NAMESPACE, ensure_namespace, publish_table,
                                    publish_view)
from lakeline.plans.staging import STAGING_COLUMNS, STAGING_MODELS, publish_stored_view, stage
from lakeline.sources.tables import CATALOG_ROOT_PREFIX, path_exists, table_path
from lakeline.sources.tpch import DEFAULT_SOURCE_TABLES, source_scan

# Staging parents of each mart: a mart is skipped when any of them failed.
MART_PARENTS: dict[str, tuple[str, ...]] = {
    "order_summary": ("stg_orders", "stg_customers", "stg_nations", "stg_regions", "stg_line_items"),
    "revenue_by_region": ("stg_regions", "stg_nations", "stg_customers", "stg_orders", "stg_line_items"),
    "customer_lifetime_value": ("stg_customers", "stg_nations", "stg_regions", "stg_orders", "stg_line_items"),
    "supplier_performance": ("stg_suppliers", "stg_nations", "stg_regions", "stg_line_items",
                             "stg_part_suppliers"),
    "shipping_analysis": ("stg_line_items", "stg_orders", "stg_customers", "stg_nations", "stg_regions"),
    "part_pricing_analysis": ("stg_parts", "stg_part_suppliers", "stg_line_items"),
}

RUN_RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("materialization", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("message", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("materialization", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class ModelResult:
    model: str
    materialization: str
    status: str
    execution_time: float
    row_count: int | None
    message: str | None = None


def check_ready(spark: SparkSession, root: str, namespace: str,
                tables: dict[str, str] | None = None) -> None:
    """Fail unless every source table is present; create the namespace if absent."""
    def present(name: str) -> bool:
        if root.startswith(CATALOG_ROOT_PREFIX):
            return spark.catalog.tableExists(f"{root[len(CATALOG_ROOT_PREFIX):]}.{name}")
        return path_exists(spark, table_path(root, name))

    missing = [name for name in (tables or DEFAULT_SOURCE_TABLES).values() if not present(name)]
    if missing:
        raise FileNotFoundError(f"missing source tables under {root}: {', '.join(sorted(missing))}")
    ensure_namespace(spark, namespace)
    if not spark.catalog.databaseExists(namespace):
        raise RuntimeError(f"target namespace {namespace} does not exist")


def run_build(spark: SparkSession, root: str, namespace: str = DEFAULT_MART_NAMESPACE,
              tables: dict[str, str] | None = None, parallelism: int = 3) -> list[ModelResult]:
    """Build all fourteen models once and return their run results, in build order.

    Up to ``parallelism`` marts are built at the same time.
    """
    check_ready(spark, root, namespace, tables)
    results: dict[str, ModelResult] = {}
    views: dict[str, DataFrame] = {}

    def stage_one(model: str) -> tuple[ModelResult, DataFrame | None]:
        start = time.perf_counter()
        try:
            source, _ = STAGING_COLUMNS[model]
            view = publish_view(stage(model, source_scan(spark, root, source, tables)), model)
            publish_stored_view(spark, root, model, namespace, tables)
            return ModelResult(model, "view", "success", time.perf_counter() - start, view.count()), view
        except Exception as exc:
            return ModelResult(model, "view", "error", time.perf_counter() - start, None,
                               f"{type(exc).__name__}: {exc}"), None

    # Staging views are independent of each other: count them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for result, view in pool.map(stage_one, STAGING_MODELS):
            results[result.model] = result
            if view is not None:
                views[result.model] = view

    def build_one(model: str) -> ModelResult:
        start = time.perf_counter()
        failed = [p for p in MART_PARENTS[model] if results[p].status != "success"]
        if failed:
            return ModelResult(model, "table", "skipped", 0.0, None, f"upstream failed: {', '.join(failed)}")
        try:
            table = publish_mart(model, views, namespace)
            return ModelResult(model, "table", "success", time.perf_counter() - start, table.count())
        except Exception as exc:
            return ModelResult(model, "table", "error", time.perf_counter() - start, None,
                               f"{type(exc).__name__}: {exc}")

    # The marts do not depend on each other: submit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for result in pool.map(build_one, MART_MODELS):
            results[result.model] = result
    return [results[m] for m in STAGING_MODELS + MART_MODELS]


def tpch_marts_build(spark: SparkSession, root: str, namespace: str = DEFAULT_MART_NAMESPACE) -> DataFrame:
    """Run the warehouse build and report (model, materialization, row_count).

    The run results, with status and execution time, are written to
    ``<namespace>.build_run_results`` (replaced on each run).
    """
    results = run_build(spark, root, namespace)
    records = spark.createDataFrame(
        [(r.model, r.materialization, r.status, float(r.execution_time), r.row_count, r.message) for r in results],
        RUN_RESULT_SCHEMA)
    publish_table(records, f"{namespace}.build_run_results")
    return spark.createDataFrame([(r.model, r.materialization, r.row_count) for r in results], REPORT_SCHEMA)


def _count_sql(model: str, kind: str, sql: str) -> str:
    return f"SELECT '{model}' AS model, '{kind}' AS materialization, count(*) AS row_count FROM ({sql})"


# Row count of every model from its SQL definition (DuckDB over the sources).
TPCH_MARTS_BUILD_SQL = "\nUNION ALL\n".join(
    [_count_sql(m, "view", getattr(_staging_sql, f"{m.upper()}_SQL")) for m in STAGING_MODELS]
    + [_count_sql(m, "table", getattr(_mart_sql, f"{m.upper()}_SQL")) for m in MART_MODELS])
