"""Benchmark passages in documents against a brute-force search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lakeline.llm import decontamination
from tests.llm.rows import frame, odd_rows

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


def shared_with(items: list[tuple], text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, passages (start, length) and sorted item ids, by comparing every window with every place."""
    words, hit, held = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1) if own else ():
            if tuple(words[i:i + size]) in windows:
                hit.update((k, k + 1) for k in range(i, i + size))
                held.add("" if item_id is None else str(item_id))
    starts = sorted(k for k, _ in hit)
    passages: list[tuple[int, int]] = []
    for k in starts:
        if passages and sum(passages[-1]) == k:
            passages[-1] = (passages[-1][0], passages[-1][1] + 1)
        else:
            passages.append((k, 1))
    return len(words), passages, sorted(held)


def test_passages_and_items_equal_brute_force(spark):
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(["alpha", "beta", "gamma", "délta", "x1", "7"]) + str(draw.randrange(6)) for _ in range(n))
    items = [(k, prose(draw.randrange(8, 40))) for k in range(30)]
    opening = prose(12)  # many items begin alike
    items += [(100 + k, f"{opening} {prose(5)}") for k in range(50)]
    items += [(7, items[3][1]), (None, prose(11)), (200, None), (201, "?!"), (202, "rare"), (203, "three short words"), (204, "a b c d e f g"), (205, "")]
    texts = [f"{prose(20)}. {draw.choice(items)[1]}, {prose(9)}" for _ in range(60)]
    texts += [" ".join(items[k][1].split()[2:13]).upper() for k in range(8)]  # cut from the middle, in capitals
    texts += [f"{opening} -- {opening}", "Rare", "so rare! a-b-c-d-e-f-g", "three short\n\nWORDS", items[5][1].replace(" ", " "), "a b c d e f", " ".join(t for _, t in items if t)]
    docs = frame(spark, [*odd_rows(), *((1000 + k, t, "en", "a", 1) for k, t in enumerate(texts))]).cache()
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("item", F.lit(1))
    found = [(r.id, r.n_words, [tuple(p) for p in r.passages], list(r["items"])) for r in decontamination.find_contamination(docs, benchmark).collect()]
    expected = [(r.doc_id, *shared_with(items, r.text)) for r in docs.select("doc_id", "text").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(bool(held) for *_, held in expected) > 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words of a text"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "words of a text")], "item_id string, text string")
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0
    assert {(r.id, len(r.passages), len(r["items"])) for r in decontamination.find_contamination(docs, items.limit(0)).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert [tuple(p) for p in decontamination.find_contamination(docs, items).filter("id = 1").first().passages] == [(1, 4)]
