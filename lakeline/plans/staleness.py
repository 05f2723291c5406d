"""Tables that a build run leaves out of date, and the failed models behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.status import is_failed_result
from lakeline.plans.lineage import LINEAGE_CLOSURE_SQL, closure, edges_of
from lakeline.plans.runs import RUN_COVERAGE_SQL, RUN_KEY, coverage, latest_shards
from lakeline.sources.tables import read_table


def stale_tables(shards: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per run and table that holds, or was built from, data of a model the run did not build.

    A model's chain is itself and its ancestors among the run's declared models.
    Only models without success are joined to their descendants, so a clean run
    adds no rows; a row's list holds at most the models of one build project.
    """
    covered = coverage(shards, nodes).select(*RUN_KEY, "unique_id", "status")
    unbuilt = covered.filter(~F.col("status").eqNullSafe("success")).select(
        *RUN_KEY, F.col("unique_id").alias("ancestor_id"), F.col("status").alias("ancestor_status"))
    tables = nodes.filter(F.col("materialized") == "table").select("unique_id")
    above = (closure(edges_of(nodes)).filter(F.col("ancestor_id") != F.col("descendant_id"))
             .select("ancestor_id", F.col("descendant_id").alias("unique_id")))
    itself = nodes.select(F.col("unique_id").alias("ancestor_id"), "unique_id")
    chains = above.unionByName(itself).join(tables, "unique_id", "left_semi")
    failed = F.when(is_failed_result(F.col("ancestor_status")), F.col("ancestor_id"))
    stale = (unbuilt.join(chains, "ancestor_id", "inner").groupBy(*RUN_KEY, "unique_id")
             .agg(F.count(F.lit(1)).alias("unbuilt_models"),
                  F.array_sort(F.collect_set(failed)).alias("failed_models")))
    return (stale.join(covered, [*RUN_KEY, "unique_id"], "inner")
            .select(*RUN_KEY, "unique_id", "status", "unbuilt_models", "failed_models"))


def run_stale_tables(spark: SparkSession, root: str) -> DataFrame:
    """After each run, the tables that can't be trusted as current."""
    return stale_tables(latest_shards(read_table(spark, root, "task_attempts")),
                        read_table(spark, root, "manifest_nodes"))


RUN_STALE_TABLES_SQL = f"""
WITH cov AS ({RUN_COVERAGE_SQL}),
chain AS (
  SELECT ancestor_id, descendant_id FROM ({LINEAGE_CLOSURE_SQL})
  UNION
  SELECT unique_id, unique_id FROM manifest_nodes
)
SELECT m.dag_id, m.run_id, m.unique_id, m.status, count(*) AS unbuilt_models,
       coalesce(list_sort(list(a.unique_id) FILTER (WHERE a.status IN ('error', 'fail'))), []) AS failed_models
FROM cov m
JOIN manifest_nodes n ON n.unique_id = m.unique_id AND n.materialized = 'table'
JOIN chain ON chain.descendant_id = m.unique_id
JOIN cov a ON a.dag_id = m.dag_id AND a.run_id = m.run_id AND a.unique_id = chain.ancestor_id
WHERE a.status IS DISTINCT FROM 'success'
GROUP BY m.dag_id, m.run_id, m.unique_id, m.status
"""
