"""Exact sets of integer ids that grow by loads.

A set is stored as 64-bit words: one row for every 64 neighbouring ids of which at least one is a member. Words are
made and merged with plain aggregates, so distinct counts need no row per counted column, and a load is compared
with the words that it touches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.operators.ordered import join_null_safe


def id_words(members: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """The sets of ids per ``keys``: ``keys``, ``word``, ``bits``. Null ids are no members."""
    number = F.col(id_col).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))
    return (members.filter(number.isNotNull()).groupBy(*keys, F.shiftright(number, 6).alias("word"))
            .agg(F.bit_or(bit).alias("bits")))


def new_words(words: DataFrame, earlier: DataFrame | None, keys: list[str]) -> DataFrame:
    """What ``words`` adds to the words stored ``earlier``, in the same form."""
    if earlier is None:
        return words
    known = join_null_safe(earlier, words.select(*keys, "word"), [*keys, "word"], "left_semi").groupBy(*keys, "word").agg(F.bit_or("bits").alias("known"))
    fresh = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
    return join_null_safe(words, known, [*keys, "word"], "left").select(*keys, "word", fresh.alias("bits")).filter("bits != 0")


def set_sizes(words: DataFrame, keys: list[str], out: str) -> DataFrame:
    """The number of members per ``keys``, for words that do not overlap."""
    return words.groupBy(*keys).agg(F.sum(F.bit_count("bits")).cast("long").alias(out))
