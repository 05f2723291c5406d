"""The eight declared warehouse sources.

Each source is resolved to a relation with exactly its declared columns and
types, whatever prefix the stored table uses (``n_name`` or ``name``). A
declared column that the stored table lacks is read as a typed NULL, so the
staging views keep a fixed shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.sources.tables import read_table

# Declared columns of each source, in order, with their Spark types.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "region": [("regionkey", "bigint"), ("name", "string"), ("comment", "string")],
    "nation": [("nationkey", "bigint"), ("name", "string"), ("regionkey", "bigint"), ("comment", "string")],
    "supplier": [
        ("suppkey", "bigint"), ("name", "string"), ("address", "string"), ("nationkey", "bigint"),
        ("phone", "string"), ("acctbal", "double"), ("comment", "string"),
    ],
    "part": [
        ("partkey", "bigint"), ("name", "string"), ("mfgr", "string"), ("brand", "string"), ("type", "string"),
        ("size", "int"), ("container", "string"), ("retailprice", "double"), ("comment", "string"),
    ],
    "partsupp": [
        ("partkey", "bigint"), ("suppkey", "bigint"), ("availqty", "int"), ("supplycost", "double"),
        ("comment", "string"),
    ],
    "customer": [
        ("custkey", "bigint"), ("name", "string"), ("address", "string"), ("nationkey", "bigint"),
        ("phone", "string"), ("acctbal", "double"), ("mktsegment", "string"), ("comment", "string"),
    ],
    "orders": [
        ("orderkey", "bigint"), ("custkey", "bigint"), ("orderstatus", "string"), ("totalprice", "double"),
        ("orderdate", "date"), ("orderpriority", "string"), ("clerk", "string"), ("shippriority", "int"),
        ("comment", "string"),
    ],
    "lineitem": [
        ("orderkey", "bigint"), ("partkey", "bigint"), ("suppkey", "bigint"), ("linenumber", "int"),
        ("quantity", "double"), ("extendedprice", "double"), ("discount", "double"), ("tax", "double"),
        ("returnflag", "string"), ("linestatus", "string"), ("shipdate", "date"), ("commitdate", "date"),
        ("receiptdate", "date"), ("shipinstruct", "string"), ("shipmode", "string"), ("comment", "string"),
    ],
}

# Stored table name of each source.
DEFAULT_SOURCE_TABLES: dict[str, str] = {
    "region": "region",
    "nation": "nation",
    "supplier": "tpch_supplier",
    "part": "tpch_part",
    "partsupp": "tpch_partsupp",
    "customer": "tpch_customer",
    "orders": "tpch_orders",
    "lineitem": "tpch_lineitem",
}

# Column prefixes that some stored tables carry.
_PREFIXES = {"region": "r_", "nation": "n_", "supplier": "s_", "part": "p_", "partsupp": "ps_",
             "customer": "c_", "orders": "o_", "lineitem": "l_"}


def declared_columns(stored: list[str], source: str) -> dict[str, str]:
    """SQL expression of every declared column of ``source`` over a table with columns ``stored``."""
    present = {c.lower(): f"`{c}`" for c in stored}
    prefix = _PREFIXES[source]
    return {name: f"CAST({present.get(name) or present.get(prefix + name) or 'NULL'} AS {dtype})"
            for name, dtype in SOURCE_COLUMNS[source]}


def conform(df: DataFrame, source: str) -> DataFrame:
    """Project a stored table onto the declared columns of ``source``."""
    return df.select(*[F.expr(value).alias(name) for name, value in declared_columns(df.columns, source).items()])


def source_scan(spark: SparkSession, root: str, source: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Resolve one declared source to a relation with its declared columns."""
    if source not in SOURCE_COLUMNS:
        raise ValueError(f"unknown source {source!r}; expected one of {sorted(SOURCE_COLUMNS)}")
    stored = (tables or DEFAULT_SOURCE_TABLES)[source]
    return conform(read_table(spark, root, stored), source)


def source_scans(spark: SparkSession, root: str, tables: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All eight declared sources, keyed by source name."""
    return {name: source_scan(spark, root, name, tables) for name in SOURCE_COLUMNS}
