"""From raw documents to token ids for training a language model.

Drops documents of low quality, keeps one of each group of near duplicates, cuts passages that
repeat across documents, mixes the sources to target weights and encodes the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.jaccard_join import near_duplicates
from lakeline.llm.quality_rules import keep_good_documents
from lakeline.llm.sentence_pieces import default_model, encode_pieces
from lakeline.llm.source_mix import mix_sources
from lakeline.llm.substring_dedup import remove_repeated_passages
from lakeline.llm.tables import free_name, stored
from lakeline.llm.words import WORD_PATTERN
from lakeline.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; texts without words all stay.

    Ids may repeat or be missing, so rows are told apart by a hash of id and text. Of rows that share both, one stays.
    """
    worded = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    key = free_name(docs, "row_key")
    rows = docs.filter(worded).withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, id_col=key).select(key, F.col("component_id").alias("component")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = rows.select("doc_id", key).distinct().join(groups, key).groupBy("component").agg(first.alias(key)).select(key)
    return rows.join(kept, key).dropDuplicates([key]).select(docs.columns).unionByName(docs.filter(~worded))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that occur earlier; ``n_chars`` counts what is left."""
    cut = remove_repeated_passages(docs, with_counts=False)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored before the next one."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
