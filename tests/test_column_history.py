"""The stored column history: equal to its SQL definition, however its harvests arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeline.plans import column_history
from lakeline.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_result

HARVEST = ("harvest_id long, relation string, kind string, columns array<struct<name:string,position:int,type:string>>, "
           "row_count long")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(column_history.catalog_column_history(spark, root), root, column_history.CATALOG_COLUMN_HISTORY_SQL)


def test_merging_one_by_one_equals_merging_at_once(spark, sf0001, scratch_dir):
    harvests = read_table(spark, sf0001, "catalog_harvest")
    ids = sorted(r[0] for r in harvests.select("harvest_id").distinct().collect())[:12]
    for last in ids:
        column_history.merge_harvests(harvests.filter(F.col("harvest_id") <= last), f"{scratch_dir}/steps")
    column_history.merge_harvests(harvests.filter(F.col("harvest_id") <= ids[-1]), f"{scratch_dir}/once")
    steps, once = (spark_result(column_history.column_history(spark, f"{scratch_dir}/{s}")) for s in ("steps", "once"))
    assert_same_rows(steps, once)


def test_versions_close_and_reopen(spark, scratch_dir):
    # Made-up harvests: b changes its type, a is missing once, s has no columns for a while, t is gone from harvest 3 on.
    harvests = [
        [(1, "r", "table", [("a", 1, "int"), ("b", 2, "int")], 0), (1, "s", "table", [("x", 1, "int")], 0), (1, "t", "view", [("y", 1, "int")], 0)],
        [(2, "r", "table", [("a", 1, "int"), ("b", 2, "text")], 0), (2, "s", "table", [], 0), (2, "t", "view", [("y", 1, "int")], 0)],
        [(3, "r", "table", [("b", 2, "text")], 0)],
        [(5, "r", "table", [("a", 1, "int"), ("b", 2, "text")], 0), (5, "s", "table", [("x", 1, "int")], 0)],
    ]
    for rows in harvests:
        column_history.merge_harvests(spark.createDataFrame(rows, HARVEST), scratch_dir)
    folders = os.listdir(scratch_dir)
    column_history.merge_harvests(spark.createDataFrame(harvests[1] + harvests[3], HARVEST), scratch_dir)
    assert os.listdir(scratch_dir) == folders
    got = {(r.relation, r.column_name, r.data_type, r.valid_from, r.valid_to, r.is_current)
           for r in column_history.column_history(spark, scratch_dir).collect()}
    assert got == {
        ("r", "a", "int", 1, 2, False), ("r", "a", "int", 5, 5, True), ("r", "b", "int", 1, 1, False), ("r", "b", "text", 2, 5, True),
        ("s", "x", "int", 1, 1, False), ("s", "x", "int", 5, 5, True), ("t", "y", "int", 1, 2, False)}


def test_no_harvests(spark, scratch_dir):
    column_history.merge_harvests(spark.createDataFrame([], HARVEST), f"{scratch_dir}/none")
    assert column_history.column_history(spark, f"{scratch_dir}/none").count() == 0
