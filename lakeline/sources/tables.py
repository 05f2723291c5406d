"""Parquet tables stored one per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeline.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def landed_files(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that a stream reads to consume table ``name`` under ``root``.

    A table stored as a folder is read as it is; one stored as a single file is
    picked out of its parent folder by name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hpath) and files.getFileStatus(hpath).isDirectory():
        return path, None
    return root, f"{name}.parquet"


def table_relation(root: str, name: str) -> str:
    """Table ``name`` under ``root`` as a relation in a SQL text."""
    if root.startswith(CATALOG_ROOT_PREFIX):
        return ".".join(f"`{part}`" for part in [*root[len(CATALOG_ROOT_PREFIX):].split("."), name])
    return f"parquet.`{table_path(root, name)}`"


# A root of this form names a namespace of the session catalog instead of a folder.
CATALOG_ROOT_PREFIX = "catalog:"


def catalog_root(namespace: str) -> str:
    """The root that reads tables from ``namespace`` of the session catalog."""
    return f"{CATALOG_ROOT_PREFIX}{namespace}"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    Known tables are read with their declared schema (``schema`` overrides it);
    others have their schema inferred. The scan is lazy: Catalyst prunes it to
    the columns a query uses and pushes filters into the Parquet reader.
    A root ``catalog:<namespace>`` reads ``<namespace>.<name>`` from the
    session catalog instead (any format the catalog serves).
    """
    if root.startswith(CATALOG_ROOT_PREFIX):
        return spark.table(f"{root[len(CATALOG_ROOT_PREFIX):]}.{name}")
    declared = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared else spark.read
    return reader.parquet(table_path(root, name))
