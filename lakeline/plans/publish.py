"""Publishing models: views that store no rows, tables replaced in full, and
typed tables that grow by appends.

Each publish of a table writes a new folder under the namespace's, then points the
table at it in one step of the catalog: readers find the previous rows or the new ones, and
never no table. Replaced versions stay for a while, so whoever still reads them can finish;
after that, the process that wrote them removes them.
"""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_MART_NAMESPACE = "marts"

# How long a replaced version of a table can still be read.
KEEP_SECONDS = 3600.0

# What this process wrote: each table's present folder, and replaced folders with the time of their end, oldest first.
_PRESENT: dict[str, str] = {}
_REPLACED: deque[tuple[float, str]] = deque()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` (optionally at ``location``) only if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{where}")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view that stores no rows; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_catalog_view(spark: SparkSession, name: str, columns: dict[str, str], relation: str, description: str,
                         comments: Callable[[str], str]) -> DataFrame:
    """Publish ``namespace.view`` in the session catalog, where later sessions find it; returns the view.

    ``columns`` maps each column to its SQL expression over ``relation``; ``comments`` describes a column.
    """
    namespace, _, _ = name.rpartition(".")
    ensure_namespace(spark, namespace)
    head = ", ".join(f"{_quote(c)} COMMENT {_text(comments(c))}" for c in columns)
    values = ", ".join(f"{value} AS {_quote(c)}" for c, value in columns.items())
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} ({head}) COMMENT {_text(description)} "
              f"AS SELECT {values} FROM {relation}")
    return spark.table(_quote(name))


# Table formats written through a catalog that replaces tables atomically.
CATALOG_FORMATS = ("iceberg", "delta")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written and nobody needs any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def remove_replaced(spark: SparkSession, keep_seconds: float = KEEP_SECONDS) -> int:
    """Remove the table versions that this process wrote and replaced longer ago than that; returns their number."""
    removed = 0
    while _REPLACED and _REPLACED[0][0] <= time.monotonic() - keep_seconds:
        try:
            _, path = _REPLACED.popleft()
        except IndexError:  # another thread was faster
            break
        remove_own_folder(spark, path)
        removed += 1
    return removed


def _described(schema: T.StructType) -> list[tuple[str, str, str | None]]:
    return [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in schema]


def publish_table(df: DataFrame, name: str, fmt: str = "parquet", description: str | None = None,
                  comments: Callable[[str], str] | None = None, keep_seconds: float = KEEP_SECONDS) -> DataFrame:
    """Write ``df`` as table ``namespace.table``, replacing it in full; returns the table.

    A rerun replaces the rows instead of appending copies. File formats are written to a
    new folder, which the table then points to at once; only if its columns or description changed is
    the table dropped and created anew. Formats whose catalog supports it (Iceberg, Delta) are replaced
    with ``createOrReplace``. File tables carry ``description`` and, for each column, what ``comments`` says of it.

    Versions replaced more than ``keep_seconds`` ago are removed, as far as this process wrote them: frames over
    them can be read for that long. A publish that fails leaves the table as it was, and no files.
    """
    spark = df.sparkSession
    if fmt in CATALOG_FORMATS:
        df.writeTo(name).using(fmt).createOrReplace()
        return spark.table(name)
    namespace, _, table = name.rpartition(".")
    namespace = namespace or "default"
    ensure_namespace(spark, namespace)
    path = f"{namespace_location(spark, namespace)}/{table}/{uuid.uuid4().hex}"
    quoted = f"{_quote(namespace)}.`{table}`"
    schema = df.schema if comments is None else T.StructType(
        [T.StructField(f.name, f.dataType, f.nullable, {"comment": comments(f.name)}) for f in df.schema])
    try:
        df.write.format(fmt).save(path)
        present = spark.catalog.getTable(quoted) if spark.catalog.tableExists(quoted) else None
        if present and present.tableType == "EXTERNAL" and present.description == description and _described(spark.table(quoted).schema) == _described(schema):
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION {_text(path)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {quoted}")
            spark.catalog.createTable(quoted, path, fmt, schema, description)
    except Exception:
        remove_own_folder(spark, path)
        raise
    location = path.rpartition("/")[0]
    if location in _PRESENT:
        _REPLACED.append((time.monotonic(), _PRESENT[location]))
    _PRESENT[location] = path
    remove_replaced(spark, keep_seconds)
    return spark.table(quoted)


# Typed example table of the warehouse: DDL run once, idempotently.
EXAMPLE_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
    id BIGINT,
    name STRING,
    created_at TIMESTAMP_NTZ
) USING parquet{location}
"""


def create_example_table(spark: SparkSession, table: str = "demo.example", location: str | None = None) -> None:
    """Create the namespace and the typed example table, both only if absent."""
    namespace, _, _ = table.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(EXAMPLE_TABLE_DDL.format(table=_quote(table), location=where))


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to an existing table by column name; returns the table read back."""
    spark = df.sparkSession
    target = spark.table(_quote(table))
    df.select(*[df[c].cast(f.dataType) for c, f in zip(target.columns, target.schema.fields)]) \
        .write.insertInto(_quote(table), overwrite=False)
    return spark.table(_quote(table))


def example_table_append(rows: DataFrame, table: str = "demo.example", location: str | None = None) -> DataFrame:
    """Append (id, name, created_at) rows to the typed example table and read it back.

    The namespace and table are created only if absent; existing rows are never
    replaced. The read-back carries the declared types.
    """
    create_example_table(rows.sparkSession, table, location)
    return append_rows(rows.select("id", "name", "created_at"), table)
