"""Stretches of words that repeat over and over, as generators and broken crawlers leave them.

Two equal words of a text lie on the diagonal of their distance (lag). The words are read in order;
each one lengthens the diagonals of its earlier occurrences, and a diagonal that it does not continue has
ended. If that diagonal was long enough, the stretch repeats with the lag as its period and is reported at once.

Only occurrences that may belong to a run count: a run of at least three periods also repeats the words
before, about two periods of them. Within a range of lags (see ``lag_ranges``) the nearest such occurrence
is the only one that can be a smallest period. So every word has one occurrence a range at most, and even a
text that repeats one word a million times takes time in proportion to its length and the number of ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm import words as W

SHORTEST_RUN = 24
LEAST_PERIODS = 3

# Bytes of text whose words are compared at a time; a longer text is handled on its own.
SLICE_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

Run = tuple[int, int, int]


def lag_ranges(longest: int, shortest: int = SHORTEST_RUN) -> Iterator[tuple[int, int, int]]:
    """Ranges [low, high) of lags up to ``longest``, each with the number of words that any run of these lags repeats.

    A range ends before two of its lags could both be periods of so many words: these would then have a smaller
    period that divides both (Fine and Wilf), and so would the run.
    """
    low = 1
    while low <= longest:
        high, width = low, max(shortest - low, 2 * low)
        while 2 * high + 1 - low <= (wider := min(width, max(shortest - high - 1, 2 * high + 2))):
            high, width = high + 1, wider
        yield low, high + 1, width
        low = high + 1


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of stretches, from those of two parts that cover them."""
    return W.mix(a * _FACTOR + b)


def earlier_occurrences(words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The occurrences that matter: word, lag, and how many words up to it are known to repeat at that lag.

    ``words`` holds the hashes of the words of all texts in a row, ``first`` where each text begins. The result is
    in the order of the words.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - first[text]
    block, size = words, 1  # the hash of every stretch of ``size`` words
    found = []
    # Words that end a repeated stretch of ``known`` words: only these can end a longer one.
    repeated, known = np.arange(len(words)), 1
    for low, high, width in lag_ranges(int(sizes.max(initial=0)) // LEAST_PERIODS, shortest):
        new = np.ones(len(repeated), bool)
        new[1:] = np.diff(repeated) != 1
        index = np.arange(len(repeated))
        streak = index - np.maximum.accumulate(np.where(new, index, 0)) + 1
        ends = repeated[(streak > width - known) & (place[repeated] >= width - 1)]
        if not len(ends):
            break
        while 2 * size <= width:
            block, size = _joined(block[:-size], block[size:]), 2 * size
        stretch = _joined(_joined(block[ends + 1 - width], block[ends + 1 - size]), text[ends].astype(np.uint64))
        order = np.argsort(stretch)
        same = stretch[order[1:]] == stretch[order[:-1]]
        shared = np.zeros(len(order), bool)
        shared[1:] |= same
        shared[:-1] |= same
        rows = order[shared]
        rows = rows[np.lexsort((ends[rows], stretch[rows]))]
        group = np.cumsum(np.diff(stretch[rows], prepend=np.uint64(0)) != 0)
        at = ends[rows]
        keys = group * (len(words) + 1) + at
        nearest = np.maximum(np.searchsorted(keys, keys - low, side="right") - 1, 0)
        lag = at - at[nearest]
        fits = (group[nearest] == group) & (lag >= low) & (lag < high)
        found.append((at[fits], lag[fits], np.full(fits.sum(), width)))
        repeated, known = np.sort(at), width
    if not found:
        return (np.zeros(0, np.int64),) * 3
    word, lag, width = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], lag[order], width[order]


def follow_diagonals(word: np.ndarray, lag: np.ndarray, width: np.ndarray, shortest: int = SHORTEST_RUN) -> Iterator[Run]:
    """Runs (start, length, period) from the occurrences of ``earlier_occurrences``, each as soon as it ends.

    A run whose period is a multiple of its smallest one comes again with that period.
    """
    matched: dict[int, int] = {}  # lag: words matched up to the last word
    grown: dict[int, int] = {}  # the same up to this word
    last = -2

    def ended(diagonals: dict[int, int], end: int) -> Iterator[Run]:
        for period, length in diagonals.items():
            if length + period >= max(shortest, LEAST_PERIODS * period):
                yield end + 1 - length - period, length + period, period

    for at, distance, least in zip(word.tolist(), lag.tolist(), width.tolist(), strict=True):
        if at != last:
            yield from ended({k: v for k, v in matched.items() if k not in grown}, last - 1)
            matched, grown = grown, {}
            if at != last + 1:
                yield from ended(matched, last)
                matched = {}
            last = at
        grown[distance] = matched.get(distance, least - 1) + 1
    yield from ended({k: v for k, v in matched.items() if k not in grown}, last - 1)
    yield from ended(grown, last)


def smallest_periods(runs: Iterator[Run]) -> np.ndarray:
    """One row (start, length, period) a stretch, with its smallest period, ordered by start, then period."""
    least: dict[tuple[int, int], int] = {}
    for start, length, period in runs:
        least[start, length] = min(period, least.get((start, length), period))
    rows = sorted((start, period, length) for (start, length), period in least.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(text_col: str, kept: list[str], runs_col: str, shortest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, text_col, SLICE_BYTES):
                data, offsets = W.text_buffer(rows.column(text_col))
                opens, closes, first = W.word_spans(data, offsets)
                runs = smallest_periods(follow_diagonals(*earlier_occurrences(W.word_hashes(data, opens, closes), first, shortest), shortest))
                start, length, period = runs.T
                gone = np.zeros(len(opens) + 1, np.int64)
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                texts = W.without_words(data, offsets, opens, first, np.cumsum(gone)[:-1] > 0, rows.column(text_col))
                text = np.searchsorted(first, start, side="right") - 1
                ends = np.searchsorted(text, np.arange(len(offsets)))
                found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(start - first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([*(texts if c == text_col else rows.column(c) for c in kept), found], names=[*kept, runs_col])

    return run


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", shortest: int = SHORTEST_RUN) -> DataFrame:
    """Keep one period of every stretch of words that repeats at least three times, and report the stretches.

    A run is a longest stretch of ``shortest`` words or more, and of three times its smallest period or more,
    in which all words one period apart are equal. Words of a run behind its first period go; separators between
    the words that stay are kept as they are.

    Returns the columns of ``docs`` with the shortened text, then ``runs_col``: the runs (start, length, period), in
    words counted from 0 in the text as it was, ordered by start, then period. An input column of that
    name is replaced. Null texts stay null, and have no runs like empty ones. Rows are independent of each other.
    """
    docs = docs.drop(runs_col)
    schema = docs.withColumn(runs_col, F.array().cast(RUNS_TYPE)).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(_collapse(text_col, docs.columns, runs_col, shortest), schema)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the one with the most periods, and digests of all runs and of what is left.

    Of runs with equally many periods, the first counts, then the one with the smallest period. ``runs_sha256`` hashes a line
    ``start,length,period`` a run; ``collapsed_sha256`` the words that stay, joined by single spaces.
    """
    found = collapse_runs(docs.select(id_col, text_col), text_col)
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    left = F.regexp_replace(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(W.SPACE_CHARS)), W.SPACE_PATTERN, " ")
    return (found.withColumn("most", most)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(left.cast("binary"), 256).alias("collapsed_sha256")))
