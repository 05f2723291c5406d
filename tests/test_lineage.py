"""Lineage jobs against recursive SQL definitions and hand-built graphs."""

from __future__ import annotations

import pytest

from lakeline.plans import lineage
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("lineage_edges", lineage.LINEAGE_EDGES_SQL),
    ("manifest_orphan_parents", lineage.MANIFEST_ORPHAN_PARENTS_SQL),
    ("lineage_closure", lineage.LINEAGE_CLOSURE_SQL),
    ("model_build_levels", lineage.MODEL_BUILD_LEVELS_SQL),
    ("lineage_downstream_counts", lineage.LINEAGE_DOWNSTREAM_COUNTS_SQL),
    ("lineage_critical_path", lineage.LINEAGE_CRITICAL_PATH_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lineage_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(lineage, name)(spark, root), root, sql)


def _graph(spark, edges):
    return spark.createDataFrame(edges, "upstream_id string, downstream_id string")


def test_closure_with_cycle_is_finite(spark):
    edges = _graph(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")])
    got = {(r[0], r[1]): r[2] for r in lineage.closure(edges).collect()}
    assert got[("a", "a")] == 3 and got[("a", "d")] == 3 and got[("c", "d")] == 1
    assert len(got) == 12


def test_levels_leave_cycles_null(spark):
    nodes = spark.createDataFrame([("a", "model"), ("b", "model"), ("c", "model"), ("x", "model"), ("y", "model")],
                                  "unique_id string, resource_type string")
    edges = _graph(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("x", "y"), ("y", "x")])
    got = {r[0]: r[2] for r in lineage.build_levels(nodes, edges).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
