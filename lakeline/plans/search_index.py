"""Search index of the relation catalog: terms and the relations that mention them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.catalog import CATALOG_APPLY_DOCS_SQL, catalog_apply_docs
from lakeline.plans.publish import publish_table

# A term is a run of letters and decimal digits; everything else separates terms.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def _hits(text: Column, in_name: int) -> Column:
    """The terms of ``text`` in lower case, each with its hit in a name or in a text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), F.lit(0))
    return F.transform(found, lambda term: F.struct(
        F.lower(term).alias("term"), F.lit(in_name).alias("in_name"), F.lit(1 - in_name).alias("in_text")))


def term_index(documented: DataFrame) -> DataFrame:
    """Per term and live relation: hits in names, and hits in descriptions and tags.

    ``documented`` holds one row per relation (no column name, position 0) and one per column.
    """
    is_relation = F.col("column_name").isNull() & (F.col("position") == 0)
    name = F.when(is_relation, F.col("relation")).otherwise(F.col("column_name"))
    texts = F.concat_ws(" ", "description", "tags")
    hits = (documented.filter(~F.col("deleted"))
            .select("relation", F.explode(F.concat(_hits(name, 1), _hits(texts, 0))).alias("hit")))
    return hits.groupBy("hit.term", "relation").agg(
        F.sum("hit.in_name").alias("name_hits"), F.sum("hit.in_text").alias("text_hits"))


def catalog_search_index(spark: SparkSession, root: str, namespace: str = "catalog") -> DataFrame:
    """Search index of the documented catalog, written as ``<namespace>.search_index``, replaced on rerun."""
    return publish_table(term_index(catalog_apply_docs(spark, root)), f"{namespace}.search_index")


CATALOG_SEARCH_INDEX_SQL = f"""
WITH d AS (SELECT * FROM ({CATALOG_APPLY_DOCS_SQL}) WHERE NOT deleted),
t AS (
  SELECT relation, CASE WHEN column_name IS NULL AND position = 0 THEN relation ELSE column_name END AS words,
         1 AS in_name FROM d
  UNION ALL SELECT relation, description, 0 FROM d
  UNION ALL SELECT relation, unnest(tags), 0 FROM d
),
w AS (SELECT relation, lower(unnest(regexp_extract_all(words, '{TERM_PATTERN}'))) AS term, in_name FROM t)
SELECT term, relation, CAST(sum(in_name) AS BIGINT) AS name_hits, CAST(sum(1 - in_name) AS BIGINT) AS text_hits
FROM w GROUP BY term, relation
"""
