"""Small made-up documents with odd rows, and what the operators should find in them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names the operators also use.
CLASHING = ["id", "key", "part", "bucket", "quality", "n_words", "copies", "copy", "groups", "size", "text_key", "token_ids"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents() -> list[tuple]:
    """Prose with exact and near copies, shared passages, ties, and null, empty and very long texts."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdefghiéß") for _ in range(draw.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = prose(40)
    texts = [prose(draw.randrange(12, 90)) for _ in range(25)]
    texts += [texts[0], texts[0], texts[3] + " tail", prose(15) + "\n" + shared, shared + "\t" + prose(15), f"{prose(5)} {shared} {shared}"]
    near = texts[5].split()
    texts += [" ".join([*near[:-1], word]) for word in ("one", "two", "three")]
    texts += [None, None, "", " \n\t ", "one", "one", "three short words", "three  short\nwords", "x" * 3000, prose(6000)]
    texts += ["no break and   wide", "same line\nsame line\nother line here\n\n", "🙂 " * 30]
    langs = ["en", "de", None]
    sources = ["a", "b", None, "a", "a"]
    return [(k, t, langs[k % 3], sources[k % 5], None if t is None else len(t)) for k, t in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({c: F.lit(7) for c in CLASHING})


def odd_rows() -> list[tuple]:
    """The documents, one of them repeated, and rows without an id."""
    rows = documents()
    return [*rows, rows[2], (None, rows[4][1], "en", "a", 1), (None, None, None, None, None)]
