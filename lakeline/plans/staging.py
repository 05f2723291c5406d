"""Staging layer: rename-only projections of the eight sources.

Each view keeps every row and value of its source: no filter, cast beyond the
declared types, trimming or deduplication. Staging is published as views that
store no rows, so Catalyst inlines them into every mart and prunes the columns
a mart does not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.descriptions import MODEL_DESCRIPTIONS, column_description
from lakeline.plans.publish import publish_catalog_view, publish_view
from lakeline.sources.tables import read_table, table_relation
from lakeline.sources.tpch import DEFAULT_SOURCE_TABLES, declared_columns, source_scan

# Output columns of each staging model, in order, as (new name, source column).
STAGING_COLUMNS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_regions": ("region", [("region_id", "regionkey"), ("region_name", "name"), ("region_comment", "comment")]),
    "stg_nations": ("nation", [("nation_id", "nationkey"), ("nation_name", "name"), ("region_id", "regionkey"),
                               ("nation_comment", "comment")]),
    "stg_customers": ("customer", [
        ("customer_id", "custkey"), ("customer_name", "name"), ("customer_address", "address"),
        ("nation_id", "nationkey"), ("customer_phone", "phone"), ("account_balance", "acctbal"),
        ("market_segment", "mktsegment"), ("customer_comment", "comment")]),
    "stg_orders": ("orders", [
        ("order_id", "orderkey"), ("customer_id", "custkey"), ("order_status", "orderstatus"),
        ("total_price", "totalprice"), ("order_date", "orderdate"), ("order_priority", "orderpriority"),
        ("clerk", "clerk"), ("ship_priority", "shippriority"), ("order_comment", "comment")]),
    "stg_line_items": ("lineitem", [
        ("order_id", "orderkey"), ("line_number", "linenumber"), ("part_id", "partkey"),
        ("supplier_id", "suppkey"), ("quantity", "quantity"), ("extended_price", "extendedprice"),
        ("discount", "discount"), ("tax", "tax"), ("return_flag", "returnflag"), ("line_status", "linestatus"),
        ("ship_date", "shipdate"), ("commit_date", "commitdate"), ("receipt_date", "receiptdate"),
        ("ship_instructions", "shipinstruct"), ("ship_mode", "shipmode"), ("line_item_comment", "comment")]),
    "stg_suppliers": ("supplier", [
        ("supplier_id", "suppkey"), ("supplier_name", "name"), ("supplier_address", "address"),
        ("nation_id", "nationkey"), ("supplier_phone", "phone"), ("account_balance", "acctbal"),
        ("supplier_comment", "comment")]),
    "stg_parts": ("part", [
        ("part_id", "partkey"), ("part_name", "name"), ("manufacturer", "mfgr"), ("brand", "brand"),
        ("part_type", "type"), ("part_size", "size"), ("container", "container"),
        ("retail_price", "retailprice"), ("part_comment", "comment")]),
    "stg_part_suppliers": ("partsupp", [
        ("part_id", "partkey"), ("supplier_id", "suppkey"), ("available_quantity", "availqty"),
        ("supply_cost", "supplycost"), ("partsupplier_comment", "comment")]),
}

STAGING_MODELS = tuple(STAGING_COLUMNS)


def stage(model: str, source: DataFrame) -> DataFrame:
    """Apply the rename of staging ``model`` to its conformed source."""
    _, mapping = STAGING_COLUMNS[model]
    return source.select(*[F.col(old).alias(new) for new, old in mapping])


def staging_frames(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight staging frames from the conformed sources."""
    return {model: stage(model, sources[src]) for model, (src, _) in STAGING_COLUMNS.items()}


def publish_staging(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish every staging model as a view; returns the views by name."""
    return {name: publish_view(df, name) for name, df in staging_frames(sources).items()}


class StagingFrames(Mapping):
    """Staging frames of the sources under a root, each resolved on first use.

    A job that needs three sources lists and reads the footers of those three
    tables only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._frames = spark, root, {}

    def __getitem__(self, model: str) -> DataFrame:
        if model not in self._frames:
            source, _ = STAGING_COLUMNS[model]
            self._frames[model] = stage(model, source_scan(self._spark, self._root, source))
        return self._frames[model]

    def __iter__(self) -> Iterator[str]:
        return iter(STAGING_COLUMNS)

    def __len__(self) -> int:
        return len(STAGING_COLUMNS)


def load_staging(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """Staging frames for the sources stored under ``root`` (not published), read lazily."""
    return StagingFrames(spark, root)


def publish_stored_view(spark: SparkSession, root: str, model: str, namespace: str,
                        tables: dict[str, str] | None = None) -> DataFrame:
    """Publish staging ``model`` as view ``<namespace>.<model>`` that later sessions can query."""
    source, mapping = STAGING_COLUMNS[model]
    stored = (tables or DEFAULT_SOURCE_TABLES)[source]
    values = declared_columns(read_table(spark, root, stored).columns, source)
    return publish_catalog_view(spark, f"{namespace}.{model}", {new: values[old] for new, old in mapping},
                                table_relation(root, stored), MODEL_DESCRIPTIONS[model], column_description)


def _staging_job(model: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        src, _ = STAGING_COLUMNS[model]
        return publish_view(stage(model, source_scan(spark, root, src)), model)
    job.__name__ = model
    job.__doc__ = f"Publish the {model} view over the sources under ``root`` and return it."
    return job


stg_regions = _staging_job("stg_regions")
stg_nations = _staging_job("stg_nations")
stg_customers = _staging_job("stg_customers")
stg_orders = _staging_job("stg_orders")
stg_line_items = _staging_job("stg_line_items")
stg_suppliers = _staging_job("stg_suppliers")
stg_parts = _staging_job("stg_parts")
stg_part_suppliers = _staging_job("stg_part_suppliers")


# Plain SQL definitions of the staging views over the stored tables (DuckDB).
STG_REGIONS_SQL = """
SELECT CAST(r_regionkey AS BIGINT) AS region_id, r_name AS region_name,
       CAST(NULL AS VARCHAR) AS region_comment
FROM region
"""

STG_NATIONS_SQL = """
SELECT CAST(n_nationkey AS BIGINT) AS nation_id, n_name AS nation_name, CAST(n_regionkey AS BIGINT) AS region_id,
       CAST(NULL AS VARCHAR) AS nation_comment
FROM nation
"""

STG_CUSTOMERS_SQL = """
SELECT custkey AS customer_id, name AS customer_name, address AS customer_address, nationkey AS nation_id,
       phone AS customer_phone, acctbal AS account_balance, mktsegment AS market_segment,
       comment AS customer_comment
FROM tpch_customer
"""

STG_ORDERS_SQL = """
SELECT orderkey AS order_id, custkey AS customer_id, orderstatus AS order_status, totalprice AS total_price,
       orderdate AS order_date, orderpriority AS order_priority, clerk, shippriority AS ship_priority,
       comment AS order_comment
FROM tpch_orders
"""

STG_LINE_ITEMS_SQL = """
SELECT orderkey AS order_id, linenumber AS line_number, partkey AS part_id, suppkey AS supplier_id, quantity,
       extendedprice AS extended_price, discount, tax, returnflag AS return_flag, linestatus AS line_status,
       shipdate AS ship_date, commitdate AS commit_date, receiptdate AS receipt_date,
       shipinstruct AS ship_instructions, shipmode AS ship_mode, comment AS line_item_comment
FROM tpch_lineitem
"""

STG_SUPPLIERS_SQL = """
SELECT suppkey AS supplier_id, name AS supplier_name, address AS supplier_address, nationkey AS nation_id,
       phone AS supplier_phone, acctbal AS account_balance, comment AS supplier_comment
FROM tpch_supplier
"""

STG_PARTS_SQL = """
SELECT partkey AS part_id, name AS part_name, mfgr AS manufacturer, brand, type AS part_type,
       size AS part_size, container, retailprice AS retail_price, comment AS part_comment
FROM tpch_part
"""

STG_PART_SUPPLIERS_SQL = """
SELECT partkey AS part_id, suppkey AS supplier_id, availqty AS available_quantity, supplycost AS supply_cost,
       comment AS partsupplier_comment
FROM tpch_partsupp
"""
