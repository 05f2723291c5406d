"""A stored history of column definitions that harvests are merged into.

Every run writes one new folder with the versions that it closed and all versions that are
still open. Closed versions are thus written once; later runs start from the
open ones of the newest folder. A folder that a crash left unfinished is ignored, and the next run merges its
harvests again. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.plans.catalog import _DOCS_SQL, harvest_documents, latest_harvest_id
from lakeline.plans.catalog_store import finished_versions, last_applied
from lakeline.session import new_job_dir
from lakeline.sources.tables import read_table

_VERSION = ["relation", "column_name", "data_type", "position", "valid_from", "valid_to"]
_STORE_SCHEMA = ("relation string, column_name string, data_type string, position int, "
                 "valid_from bigint, valid_to bigint, open boolean")


def column_versions(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Continue the open versions ``stored`` with newer relation documents.

    A version is a maximal stretch of consecutive documents of a relation in which a column keeps
    its type and position; harvests that miss the relation do not break it. It is ``open`` while it reaches
    the relation's last document. Consecutive documents with equal columns are joined before the columns
    become rows, so the work grows with the changes. Windows hold at most one row per harvest of a relation.
    """
    by_relation = Window.partitionBy("relation").orderBy("harvest_id")
    changed = (F.row_number().over(by_relation) == 1) | ~F.col("columns").eqNullSafe(F.lag("columns").over(by_relation))
    stretches = (docs.select("relation", "harvest_id", F.array_sort("columns").alias("columns"))
                 .withColumn("changed", changed)
                 .withColumn("stretch", F.count_if("changed").over(by_relation))
                 .groupBy("relation", "stretch")
                 .agg(F.any_value("columns").alias("columns"), F.min("harvest_id").alias("valid_from"), F.max("harvest_id").alias("valid_to")))
    last = F.max("stretch").over(Window.partitionBy("relation"))
    # A stretch without columns stays as a row without a column, which ends the versions before it.
    found = (stretches.select("relation", "stretch", "valid_from", "valid_to", F.explode_outer("columns").alias("c"))
             .select("relation", F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type"),
                     F.col("c.position").alias("position"), "valid_from", "valid_to", "stretch", F.col("c").isNotNull().alias("real")))
    known = stored.select(*_VERSION, F.lit(0).cast("bigint").alias("stretch"), F.lit(True).alias("real"))
    by_column = Window.partitionBy("relation", "real", "column_name").orderBy("stretch")
    before = F.lag(F.struct("stretch", "data_type", "position")).over(by_column)
    continues = before.eqNullSafe(F.struct((F.col("stretch") - 1).alias("stretch"), "data_type", "position"))
    return (found.unionByName(known).withColumn("last", last)
            .withColumn("starts", ~continues).withColumn("version", F.count_if("starts").over(by_column))
            .filter("real").groupBy("relation", "column_name", "version")
            .agg(F.any_value("data_type").alias("data_type"), F.any_value("position").alias("position"),
                 F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
                 (F.max("stretch") == F.any_value("last")).alias("open"))
            .select(*_VERSION, "open"))


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_STORE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _STORE_SCHEMA)


def merge_harvests(harvests: DataFrame, store: str) -> None:
    """Merge the harvests that are newer than the last merged one: close changed versions, add new ones.

    The history is the same whether harvests are merged one at a time or several at once. Harvests that
    are already merged change nothing and are not read.
    """
    spark = harvests.sparkSession
    done = last_applied(spark, store)
    waiting = harvest_documents(harvests if done is None else harvests.filter(F.col("harvest_id") > done))
    last = latest_harvest_id(waiting)
    if last is None:
        return
    known = _stored(spark, finished_versions(spark, store)[-1:]).filter("open")
    column_versions(waiting, known).sortWithinPartitions("open").write.parquet(f"{store}/{last:019d}-{uuid.uuid4().hex}")


def column_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions after the last merged harvest; a column is current if that harvest still has it."""
    folders = finished_versions(spark, store)
    rows = _stored(spark, folders).filter("not open").unionByName(_stored(spark, folders[-1:]).filter("open"))
    return rows.select(*_VERSION, (F.col("open") & (F.col("valid_to") == F.lit(last_applied(spark, store)))).alias("is_current"))


def catalog_column_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all waiting harvests into the history in ``store`` (a new one by default) and return it."""
    store = store or new_job_dir(spark, "column_history")
    merge_harvests(read_table(spark, root, "catalog_harvest"), store)
    return column_history(spark, store)


CATALOG_COLUMN_HISTORY_SQL = f"""
WITH d AS ({_DOCS_SQL}),
n AS (SELECT relation, harvest_id, row_number() OVER (PARTITION BY relation ORDER BY harvest_id) AS doc_no,
             max(harvest_id) OVER (PARTITION BY relation) AS rel_last FROM d),
c AS (
  SELECT x.relation, x.harvest_id, n.doc_no, n.rel_last, x.c.name AS column_name, x.c.type AS data_type,
         x.c.position AS position
  FROM (SELECT relation, harvest_id, unnest(columns) AS c FROM d) x
  JOIN n ON n.relation = x.relation AND n.harvest_id = x.harvest_id
),
p AS (
  SELECT *, lag(doc_no) OVER w AS pdoc, lag(data_type) OVER w AS ptype, lag(position) OVER w AS ppos
  FROM c WINDOW w AS (PARTITION BY relation, column_name ORDER BY doc_no)
),
s AS (
  SELECT *, sum(CASE WHEN pdoc IS NULL OR pdoc <> doc_no - 1 OR ptype IS DISTINCT FROM data_type
                          OR ppos IS DISTINCT FROM position THEN 1 ELSE 0 END)
            OVER (PARTITION BY relation, column_name ORDER BY doc_no ROWS UNBOUNDED PRECEDING) AS v
  FROM p
)
SELECT relation, column_name, any_value(data_type) AS data_type, any_value(position) AS position,
       min(harvest_id) AS valid_from, max(harvest_id) AS valid_to,
       max(harvest_id) = any_value(rel_last) AND any_value(rel_last) = (SELECT max(harvest_id) FROM d)
           AS is_current
FROM s GROUP BY relation, column_name, v
"""
