"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language's texts, by rank. A document is
ranked the same way and gets the language whose profile is the least out of place: the sum,
over the document's n-grams, of how far their ranks lie apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.llm.words import slices
from lakeline.sources.tables import read_table

LONGEST_GRAM = 3
PROFILE_GRAMS = 400
UNKNOWN = "und"

# An n-gram is a number of 21 bits for each code point; 0 stands for the border of a word.
_POINT_BITS = 21


def _letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


_LETTERS: list[np.ndarray] = []


def text_grams(text: str | None) -> np.ndarray:
    """All n-grams of one to ``LONGEST_GRAM`` characters of a text's words, with repeats."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate([[0], _LETTERS[0][points], [0]]).astype(np.uint64)
    # One border between words is enough.
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
    out = [letters[letters > 0]]
    grams = letters
    for n in range(2, LONGEST_GRAM + 1):
        grams = grams[:-1] << np.uint64(_POINT_BITS) | letters[n - 1:]
        # A border may only be the first or the last character.
        out.append(grams if n == 2 else grams[letters[1:len(grams) + 1] > 0])
    return np.concatenate(out)


def ranked(grams: np.ndarray, most: int) -> np.ndarray:
    """The distinct n-grams by falling count, at most ``most``; ties by number."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:most]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text_grams(text))
            for lang, grams in by_lang.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                                                 names=["lang", "gram", "n"])


def learn_profiles(texts: DataFrame, grams: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """Per language, its ``grams`` most frequent n-grams, counted over all of ``texts`` (text, lang)."""
    counts = (texts.filter("lang is not null and text is not null").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= grams)
    rows = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams")).orderBy("lang").collect()
    return {r.lang: np.array([g.gram for g in r.grams], np.int64).view(np.uint64) for r in rows}


def _predict(profiles: dict[str, np.ndarray], most: int) -> Callable:
    langs = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
    ranks = np.full((len(known) + 1, len(langs)), -1)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked(text_grams(text), most)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[at == len(known)] = 0
        theirs = np.where((known[at] == grams)[:, None], ranks[at], -1)
        apart = np.where(theirs >= 0, np.abs(theirs - np.arange(len(grams))[:, None]), most).sum(0)
        best = int(np.argmin(apart))
        return langs[best], 1 - float(apart[best]) / (most * len(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=[*rest, "lang_pred", "score"])

    return run


def identify_language(texts: DataFrame, profiles: dict[str, np.ndarray], grams: int = PROFILE_GRAMS) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (1 for a text ranked exactly like the profile, 0 for one without common n-grams).

    The language is ``und``, with score 0, if the text is null or has no letter, or if there are no profiles.
    Whole texts are ranked; equal texts get equal results. Input columns named like the results are replaced.
    """
    texts = texts.drop("lang_pred", "score")
    schema = texts.drop("text").withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return texts.mapInArrow(_predict(profiles, grams), schema)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, left out of learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from profiles of the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.filter(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), profiles)
