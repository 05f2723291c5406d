"""Physical plans: pruned and filtered scans, small broadcasts, no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lakeline.plans import logs, marts, runs
from lakeline.plans.staging import load_staging
from lakeline.sources.runs import read_shards


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_marts_use_no_python_and_prune_line_columns(spark, sf001):
    stg = load_staging(spark, sf001)
    for name in marts.MART_MODELS:
        plan = _plan(marts.build_mart(name, stg))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
        schemas = re.findall(r"tpch_lineitem\.parquet\]\n(?:.*\n)*?ReadSchema: struct<([^>]*)>", plan)
        assert len(schemas) == 1, name
        for schema in schemas:
            assert "comment" not in schema and "shipinstruct" not in schema, (name, schema)


def test_geography_is_broadcast_when_small(spark, sf001):
    plan = _plan(marts.build_order_summary(load_staging(spark, sf001)))
    assert "BroadcastHashJoin" in plan
    assert "Limit" not in plan


def test_search_pushes_namespace_and_time_into_the_scan(spark, sf001):
    plan = _plan(logs.log_search(spark, sf001))
    assert "EqualTo(kubernetes.pod_namespace,platform)" in plan
    assert "GreaterThanOrEqual(ts," in plan


def test_run_filter_prunes_shard_folders(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/shards"
    runs.run_shards_write(spark, sf0001, store)
    run_id = read_shards(spark, store).select("run_id").first()[0]
    plan = _plan(read_shards(spark, store).filter(F.col("run_id") == run_id))
    assert re.search(r"PartitionFilters: \[[^\]]*run_id", plan)


def test_store_search_reads_only_matching_day_folders(spark, sf001, scratch_dir):
    from lakeline.streaming import logs as stream_logs
    from tests.compare import assert_same_rows, spark_result
    work = f"{scratch_dir}/work"
    stream_logs.log_daily_index(spark, sf001, workdir=work)
    where = F.col("kubernetes.pod_namespace") == "platform"
    found = stream_logs.search_index_store(spark, f"{work}/index", "logs-2026.02.*", where)
    assert re.search(r"PartitionFilters: \[[^\]]*log_index", _plan(found))
    assert_same_rows(spark_result(found), spark_result(logs.log_search(spark, sf001)))
