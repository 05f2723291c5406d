"""Marts kept up to date by loads: equal to full builds after each one, also after an interruption."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeline.operators.id_sets import id_words, new_words, set_sizes
from lakeline.plans import mart_loads, marts
from lakeline.plans.mart_loads import KEYS
from tests.compare import assert_matches_sql, duck_connect

# What shows that a line or order of the load joined into a row.
TOUCHED = {"customer_lifetime_value": "total_orders > 0", "part_pricing_analysis": "total_quantity_sold > 0 OR total_net_revenue > 0"}


def keys_of(con: duckdb.DuckDBPyConnection, mart: str, where: str = "true") -> set[tuple]:
    return set(con.execute(f"SELECT {', '.join(KEYS[mart])} FROM ({getattr(marts, mart.upper() + '_SQL')}) WHERE {where}").fetchall())


def expected_log(root: str, daily: int) -> list[tuple]:
    """Every mart built in full over what each load left, and over the load alone."""
    con = duck_connect(root)
    con.execute("CREATE TABLE all_orders AS FROM tpch_orders; CREATE TABLE all_lines AS FROM tpch_lineitem")
    days = [d for d, in con.execute("SELECT DISTINCT orderdate FROM all_orders ORDER BY 1").fetchall()]
    before: dict[str, set] = collections.defaultdict(set)
    out = []
    for k, day in enumerate(days[-daily - 1:]):
        arrived = f"orderdate = '{day}'" if k else f"orderdate <= '{day}'"
        late = f"orderkey IN (SELECT orderkey FROM all_orders WHERE {arrived})" + ("" if k else " OR orderkey NOT IN (SELECT orderkey FROM all_orders)")
        con.execute(f"CREATE OR REPLACE VIEW tpch_orders AS FROM all_orders WHERE {arrived}; CREATE OR REPLACE VIEW tpch_lineitem AS FROM all_lines WHERE {late}")
        touched = {m: keys_of(con, m, TOUCHED.get(m, "true")) for m in marts.MART_MODELS}
        con.execute(f"CREATE OR REPLACE VIEW tpch_orders AS FROM all_orders WHERE orderdate <= '{day}'; CREATE OR REPLACE VIEW tpch_lineitem AS FROM all_lines "
                    f"WHERE orderkey NOT IN (SELECT orderkey FROM all_orders WHERE orderdate > '{day}')")
        for mart in marts.MART_MODELS:
            now = keys_of(con, mart)
            out.append((day, mart, len(now - before[mart]), len(touched[mart] & before[mart]), len(now)))
            before[mart] = now
    return sorted(out)


def log_rows(log) -> list[tuple]:
    return sorted(tuple(r) for r in log.select("load_date", "mart", "inserted_rows", "updated_rows", "row_count").collect())


def test_an_interrupted_load_is_resumed(spark, data_dir, scratch_dir, monkeypatch):
    root, store, namespace = f"{data_dir}/odd", f"{scratch_dir}/store", "loaded_resumed"
    real, calls = mart_loads.PARTIALS["supplier_performance"], []

    def fails_once(load):
        calls.append(load.folder)
        if len(calls) == 3:
            raise RuntimeError("made-up failure for the test")
        return real(load)

    monkeypatch.setitem(mart_loads.PARTIALS, "supplier_performance", fails_once)
    with pytest.raises(RuntimeError, match="made-up"):
        mart_loads.apply_loads(spark, root, store, namespace, daily=4)
    assert mart_loads.applied_loads(spark, store).count() == 2 * 6 and not os.path.exists(calls[2])
    log = mart_loads.apply_loads(spark, root, store, namespace, daily=4)
    assert log_rows(log) == expected_log(root, 4)
    for mart in marts.MART_MODELS:
        assert_matches_sql(spark.table(f"{namespace}.{mart}"), root, getattr(marts, f"{mart.upper()}_SQL"))
    made = len(calls)
    assert log_rows(mart_loads.apply_loads(spark, root, store, namespace, daily=4)) == expected_log(root, 4) and len(calls) == made


def test_new_days_are_added(spark, sf0001, scratch_dir):
    root, store, namespace = f"{scratch_dir}/tables", f"{scratch_dir}/store", "loaded_days"
    os.makedirs(root)
    for table in ("region", "nation", "tpch_customer", "tpch_supplier", "tpch_part", "tpch_partsupp", "tpch_lineitem"):
        os.symlink(f"{sf0001}/{table}.parquet", f"{root}/{table}.parquet")
    orders = spark.read.parquet(f"{sf0001}/tpch_orders.parquet")
    last = orders.agg(F.max("orderdate")).first()[0]
    lines = spark.read.parquet(f"{sf0001}/tpch_lineitem.parquet")
    arrived = orders.filter(F.col("orderdate") < F.lit(last))
    os.remove(f"{root}/tpch_lineitem.parquet")
    lines.join(orders.filter(F.col("orderdate") == F.lit(last)).select("orderkey").distinct(), "orderkey", "left_anti").select(lines.columns).write.parquet(f"{root}/tpch_lineitem.parquet")
    arrived.write.parquet(f"{root}/tpch_orders.parquet")
    assert mart_loads.apply_loads(spark, root, store, namespace, daily=1).count() == 12
    log = mart_loads.apply_loads(spark, sf0001, store, namespace, daily=1)
    assert log.count() == 18 and {r.load_date for r in log.collect()} >= {last}
    for mart in marts.MART_MODELS:
        assert_matches_sql(spark.table(f"{namespace}.{mart}"), sf0001, getattr(marts, f"{mart.upper()}_SQL"))


def test_sets_count_each_id_once(spark):
    # Ids around the borders of words, repeated, negative and null, in groups with and without a name.
    first = [("a", i) for i in (0, 1, 63, 64, 64, -1, None)] + [(None, 5), (None, 5)]
    second = [("a", i) for i in (1, 2, 127, 64)] + [(None, 5), (None, 1 << 40), ("b", 3)]
    schema = "k string, id long"
    stored = id_words(spark.createDataFrame(first, schema), ["k"], "id")
    added = new_words(id_words(spark.createDataFrame(second, schema), ["k"], "id"), stored, ["k"])
    assert dict(set_sizes(stored, ["k"], "n").collect()) == {"a": 5, None: 1}
    assert dict(set_sizes(added, ["k"], "n").collect()) == {"a": 2, None: 1, "b": 1}
