"""Document quality rules as a short-circuit cascade of column expressions.

Each rule rejects a document by one measure of its text. Their costs and the shares of
documents that they reject are estimated on a sample, and the rules are tried in
order of rejections per cost: once one rejects a document, the later ones are not
evaluated for it, nor are the measures that only they need. The order changes the work, never the verdict.

Costs are counted in steps over characters and words, not in seconds, so equal data give an equal order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.tables import free_name
from lakeline.llm.words import SPACE_CHARS, SPACE_PATTERN, WORD_PATTERN
from lakeline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
SAMPLE_ROWS = 2000

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """How many words lie in a window of ``size`` words that occurs more than once in ``words``."""
    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))

    def covered(places: Column) -> Column:
        # Places ascend; each adds the words up to the next window, at most a whole window.
        return F.aggregate(F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(size)), F.lit(size))),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(ordered, places), covered)).otherwise(0)

    return F.coalesce(_let(windows, count), F.lit(0)).cast("long")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")


def _quick_measures(text: Column, n_words: Column) -> list[Column]:
    """Measures that take one pass over the characters of a text."""
    chars = lambda without: F.char_length(F.translate(text, without, ""))
    return [n_words.cast("long").alias("n_words"), chars(SPACE_CHARS).cast("long").alias("word_chars"),
            (F.char_length(text) - chars(SYMBOLS)).cast("long").alias("n_symbols")]


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(text: Column) -> Column:
    """A struct of all measures; zeros for a null text."""
    text = F.coalesce(text, F.lit(""))
    return _let(_words(text), lambda w: F.struct(*_quick_measures(text, F.size(w)), repeated_lines(text).alias("n_dup_lines"),
                                                 repeated_words(w).alias("n_repeat_words")))


def base_rules(m: Column | Mapping[str, Column]) -> dict[str, Column]:
    """Fewer than ten words, or more than a fifth of the words in repeated passages."""
    return {"few words": m["n_words"] < 10, "repeated passages": 100 * m["n_repeat_words"] > 20 * m["n_words"]}


def rules(text: Column, m: Column | Mapping[str, Column]) -> dict[str, Column]:
    """The rejecting condition of every further rule, by name."""
    found = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = found(r"(?m)^.*[^\x20\x09-\x0D]")
    return {
        "many symbols": 10 * m["n_symbols"] > m["n_words"],
        "odd word length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
        "repeated lines": 2 * m["n_dup_lines"] > lines,
        "shouting": 2 * found(r"!") > m["n_words"],
        "capitals": 2 * found(r"\p{Lu}") > m["word_chars"],
        "few real words": 2 * found(r"\p{L}[^\x20\x09-\x0D]*") < m["n_words"],
        "bullet lists": 10 * found(r"(?m)^[\x20\x09]*[-•*]") > 9 * lines,
        "cut-off lines": 10 * found(r"(?m)(\.\.\.|…)[\x20\x09]*$") > 3 * lines,
    }


def rule_steps(text: Column, n_words: Column) -> dict[str, Column]:
    """The steps that a rule takes for a text: one for each character that a pattern looks at, and for each value compared."""
    chars = F.char_length(text)
    one_pattern = {name: chars for name in ("shouting", "capitals", "few real words")}
    with_lines = {name: 2 * chars for name in ("repeated lines", "bullet lists", "cut-off lines")}
    sorting = n_words * (REPEAT_WORDS + F.log2(n_words + 1))
    return {"few words": F.lit(1), "many symbols": F.lit(1), "odd word length": F.lit(2), **one_pattern, **with_lines,
            "repeated passages": chars + sorting}


def rule_order(docs: DataFrame, text_col: str, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """All rule names by rejections per step on about ``sample_rows`` random rows, the best first; ties go by name."""
    rows = docs.count()
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    sample = (texts if rows <= sample_rows else texts.sample(sample_rows / rows, seed=5)).withColumn("m", measure(F.col("text")))
    text, m = F.col("text"), F.col("m")
    verdicts, steps = {**base_rules(m), **rules(text, m)}, rule_steps(text, m["n_words"])
    found = sample.agg(*[F.struct(F.count_if(verdicts[name]), F.sum(steps[name])).alias(name) for name in verdicts]).first()
    worth = {name: hits / taken if taken else math.inf for name, (hits, taken) in found.asDict().items()}
    return sorted(worth, key=lambda name: (-worth[name], name))


def passes(verdicts: Mapping[str, Column], order: list[str]) -> Column:
    """Whether no rule rejects; once one does, the later ones of ``order`` are not evaluated."""
    first, *others = [verdicts[name] for name in order if name in verdicts]
    kept = F.when(first, False)
    for rejects in others:
        kept = kept.when(rejects, False)
    return kept.otherwise(True)


def judge_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add a struct column with a text's measures, ``base_failed`` and ``kept``.

    The column is the last one and is called ``quality``, or a longer name if ``docs`` has that one.
    About ``sample_rows`` random rows decide the order of the rules. Null and empty texts have zero
    measures and are not kept. Every row is judged on its own, so repeated rows get equal verdicts.
    """
    name = free_name(docs, "quality")
    text, m = F.col(text_col), F.col(name)
    base = base_rules(m)
    failed = base["few words"] | base["repeated passages"]
    kept = F.when(failed, False).otherwise(passes(rules(text, m), rule_order(docs, text_col, sample_rows)))
    return docs.withColumn(name, measure(text)).withColumn(
        name, F.struct(*[m[c].alias(c) for c in _MEASURES], failed.alias("base_failed"), kept.alias("kept")))


def keep_good_documents(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects: those that ``judge_quality`` keeps.

    Only the measures that take a single pass are computed for every text. The others belong to
    their rules, and texts that an earlier rule rejects skip them.
    """
    text = F.coalesce(text_col, F.lit(""))
    order = rule_order(docs, text_col, sample_rows)

    def good(quick: Column) -> Column:
        m = {**{name: quick[name] for name in ("n_words", "word_chars", "n_symbols")},
             "n_dup_lines": repeated_lines(text), "n_repeat_words": _let(_words(text), lambda w: repeated_words(w))}
        return passes({**base_rules(m), **rules(text, m)}, order)

    return docs.filter(_let(F.struct(*_quick_measures(text, F.regexp_count(text, F.lit(WORD_PATTERN)))), good))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", f"{judged.columns[-1]}.*")
