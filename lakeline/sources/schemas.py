"""Declared schemas of the stored tables.

Reading with a declared schema pins the input types and skips schema
inference, which otherwise costs one Spark job per table read.
"""

from __future__ import annotations

# Stored column names and types of each table, as Spark DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "region": (
        "r_regionkey int, r_name string"
    ),
    "nation": (
        "n_nationkey int, n_name string, n_regionkey int"
    ),
    "tpch_supplier": (
        "suppkey bigint, name string, address string, nationkey bigint, phone string, acctbal double, "
        "comment string"
    ),
    "tpch_part": (
        "partkey bigint, name string, mfgr string, brand string, type string, size int, container string, "
        "retailprice double, comment string"
    ),
    "tpch_partsupp": (
        "partkey bigint, suppkey bigint, availqty int, supplycost double, comment string"
    ),
    "tpch_customer": (
        "custkey bigint, name string, address string, nationkey bigint, phone string, acctbal double, "
        "mktsegment string, comment string"
    ),
    "tpch_orders": (
        "orderkey bigint, custkey bigint, orderstatus string, totalprice double, orderdate date, "
        "orderpriority string, clerk string, shippriority int, comment string"
    ),
    "tpch_lineitem": (
        "orderkey bigint, partkey bigint, suppkey bigint, linenumber int, quantity double, "
        "extendedprice double, discount double, tax double, returnflag string, linestatus string, "
        "shipdate date, commitdate date, receiptdate date, shipinstruct string, shipmode string, "
        "comment string"
    ),
    "task_attempts": (
        "dag_id string, run_id string, task_id string, attempt bigint, uploaded_at timestamp_ntz, "
        "metadata map<string,string>, args map<string,string>, "
        "results array<struct<unique_id:string,status:string,execution_time:double,message:string>>"
    ),
    "ingestion_status": (
        "status_id bigint, pipeline string, ts bigint, state string"
    ),
    "manifest_nodes": (
        "unique_id string, resource_type string, package string, relation string, materialized string, "
        "parents array<string>, description string, tags array<string>, "
        "columns array<struct<name:string,description:string>>"
    ),
    "catalog_harvest": (
        "harvest_id bigint, harvested_at timestamp_ntz, relation string, kind string, "
        "columns array<struct<name:string,position:int,type:string>>, row_count bigint"
    ),
    "pod_logs": (
        "event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, source_type string, stream string, "
        "message string, "
        "kubernetes struct<pod_name:string,container_name:string,pod_namespace:string,node_name:string>"
    ),
}
