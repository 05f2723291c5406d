"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from lakeline.llm import periodic_runs
from lakeline.llm import words as W
from tests.llm.rows import documents, frame, odd_rows, words_of


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), found by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - begin + period >= max(24, 3 * period):
                found.setdefault((begin - period, i - begin + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(draw: random.Random) -> list[str]:
    """Blocks that repeat some times, of few different words, so that runs meet, nest and nearly continue."""
    words: list[str] = []
    for _ in range(draw.randrange(6)):
        block = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 10, 13, 20, 33]))]
        if draw.random() < 0.3:
            block = block * draw.randrange(1, 4) + [draw.choice("ab")] * draw.randrange(3)
        words += (block * draw.randrange(1, 8))[:draw.randrange(1, 200)]
    return words


def found_runs(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    data, offsets = W.text_buffer(pa.array([" ".join(t) for t in texts], pa.string()))
    opens, closes, first = W.word_spans(data, offsets)
    rows = periodic_runs.smallest_periods(periodic_runs.follow_diagonals(*periodic_runs.earlier_occurrences(W.word_hashes(data, opens, closes), first)))
    return [[(s - a, n, p) for s, n, p in rows.tolist() if a <= s < b] for a, b in zip(first[:-1], first[1:], strict=True)]


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(300):
        texts = [made_up_text(draw) for _ in range(3)]
        assert found_runs(texts) == [runs_of(t) for t in texts]


@pytest.mark.parametrize("words,runs", [
    (["a"] * 20_000, [(0, 20_000, 1)]),
    (["ab"[i.bit_count() % 2] for i in range(20_000)], []),  # no part of this sequence repeats three times
    (["a", "b"] * 12, [(0, 24, 2)]),
    (["a", "b"] * 11 + ["a"], []),
    ([], []),
])
def test_long_and_short_runs(words, runs):
    assert found_runs([words]) == [runs]


def test_runs_are_collapsed(spark):
    refrain = "over and over again the same line "
    # Made up for the test: a text that repeats itself, with odd separators.
    rows = [*odd_rows(), (900, "start\n" + refrain * 9 + " end", "en", "a", 1), (901, "la\t" * 50, "en", "a", 1)]
    docs = frame(spark, rows)
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == [*docs.columns, "runs"]
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(rows)
    assert got[900].text == "start\n" + refrain + "end" and [tuple(r) for r in got[900].runs] == [(1, 63, 7)]
    assert got[901].text == "la\t" and [tuple(r) for r in got[901].runs] == [(0, 50, 1)]
    for doc_id, text, *_ in documents():
        runs = runs_of(words_of(text))
        assert [tuple(r) for r in got[doc_id].runs] == runs
        if not runs:
            assert got[doc_id].text == text


def test_report_names_the_run_with_most_periods(spark):
    text = " ".join(["x"] * 24 + ["a", "b", "c"] * 30 + ["y"] * 30)
    docs = spark.createDataFrame([(1, text), (2, None), (None, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(rows[1])[:6] == (1, 3, 24, 90, 3, 30_000)  # the last run repeats 30 times too; the first counts
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].runs_sha256 == rows[None].runs_sha256
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
