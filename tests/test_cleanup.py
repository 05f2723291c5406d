"""Housekeeping: what goes, what stays, and that nothing goes twice."""

from __future__ import annotations

import os

import pytest

from lakeline.plans import cleanup
from lakeline.plans.logs import read_events, with_log_index
from lakeline.plans.runs import latest_shards
from lakeline.sources.runs import MERGED_SCHEMA, read_partitioned_json, read_shards
from lakeline.sources.tables import read_table
from lakeline.streaming.logs import read_index_store
from tests.compare import assert_matches_sql


def test_stores_keep_what_is_needed(spark, data_dir, scratch_dir):
    root, store = f"{data_dir}/odd", f"{scratch_dir}/store"
    report = cleanup.storage_cleanup(spark, root, store)
    assert_matches_sql(report, root, cleanup.STORAGE_CLEANUP_SQL)
    items = report.collect()
    deleted = {(r.folder, r.name) for r in items if r.deleted}
    assert deleted and len(deleted) < len(items)

    shards = read_shards(spark, f"{store}/shards").select("dag_id", "run_id", "task_id").collect()
    expected = latest_shards(read_table(spark, root, "task_attempts")).select("dag_id", "run_id", "task_id").collect()
    assert sorted(shards) == sorted(r for r in expected if (r.dag_id, r.run_id) not in deleted)
    merged = read_partitioned_json(spark, f"{store}/merged", MERGED_SCHEMA)
    assert {(r.dag_id, r.run_id) for r in merged.collect()} == {(r.folder, r.name) for r in items if r.deleted and r.store == "run_shards"}

    index = read_index_store(spark, f"{store}/index")
    events = with_log_index(read_events(spark, root)).collect()
    assert sorted(map(str, index.collect())) == sorted(str(r) for r in events if ("logs", r.log_index) not in deleted)
    assert not os.path.exists(f"{store}/filled")

    # Cleaned stores have nothing left to delete.
    assert cleanup.shard_items(spark, f"{store}/shards", f"{store}/merged").filter("deleted").count() == 0
    assert cleanup.index_items(index).filter("deleted").count() == 0
    with pytest.raises(FileExistsError):
        cleanup.storage_cleanup(spark, root, store)
