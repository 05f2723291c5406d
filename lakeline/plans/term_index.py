"""Full-text index of the stored log events: which events mention a word.

A posting list names the events of one day that hold a term, for a range of event ids, so a term that every
event holds is spread over many lists of bounded size. Lists lie in folders by a hash of their term and in order of the
terms within: a search opens one folder and skips all row groups but the word's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.logs import log_index
from lakeline.plans.logs import LOG_DEDUP_SQL, dedup_events, read_events
from lakeline.plans.publish import ensure_namespace
from lakeline.plans.search_index import TERM_PATTERN
from lakeline.session import new_job_dir

# Folders of an index.
TERM_FOLDERS = 32
# A posting list covers 2^16 neighbouring event ids.
_RANGE_BITS = 16
_LIST_KEY = ("folder", "term", "log_index", "range")
# Message text per task that builds an index: about 700,000 words.
_TASK_TEXT_BYTES = 8 << 20


def _folder(term: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(folders)).cast("int")


def index_tasks(events: DataFrame) -> int:
    """How many tasks build the index of ``events``: more text takes more tasks, not larger ones."""
    text = events.agg(F.sum(F.octet_length("message"))).first()[0] or 0
    return 1 + text // _TASK_TEXT_BYTES


def _event_terms(events: DataFrame) -> DataFrame:
    """One row per event and term in its message, with the term's ``hits``; counted within the row, so no task gathers words."""
    terms = F.transform(F.regexp_extract_all("message", F.lit(TERM_PATTERN), F.lit(0)), F.lower)
    words = events.select(log_index(F.col("ts")).alias("log_index"), F.shiftright("event_id", _RANGE_BITS).alias("range"),
                          F.col("event_id").bitwiseAND(F.lit((1 << _RANGE_BITS) - 1)).cast("int").alias("place"), F.array_sort(terms).alias("words"))
    # Equal words are neighbours: each term's hits reach from its first place to the next term's.
    firsts = F.array_compact(F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i)))
    counts = F.transform("firsts", lambda first, k: F.struct(
        F.get("words", first).alias("term"), (F.coalesce(F.get("firsts", k + 1), F.size("words")) - first).alias("hits")))
    return words.withColumn("firsts", firsts).select("log_index", "range", "place", F.inline(counts))


def posting_lists(events: DataFrame, folders: int = TERM_FOLDERS, tasks: int | None = None) -> DataFrame:
    """``folder``, ``term``, ``log_index``, ``range`` and ``postings``: the place of each event in the range, and the term's hits in it.

    Expects one row per event. Terms are runs of letters and decimal digits, in lower case; messages without any
    leave nothing. The lists are sorted by their first four columns, over ``tasks`` partitions (by default ``index_tasks``).
    """
    found = _event_terms(events).withColumn("folder", _folder(F.col("term"), folders))
    # Dealt before they are gathered, all rows weigh the same: partitions with the longest lists hold the fewest.
    # The grouping keeps this distribution, so the words cross the network once.
    return (found.repartitionByRange(tasks or index_tasks(events), *_LIST_KEY)
            .groupBy(*_LIST_KEY).agg(F.array_sort(F.collect_list(F.struct("place", "hits"))).alias("postings"))
            .sortWithinPartitions(*_LIST_KEY))


def write_term_index(events: DataFrame, path: str, folders: int = TERM_FOLDERS, tasks: int | None = None) -> None:
    """Write the index of ``events`` to the new folder ``path``."""
    posting_lists(events, folders, tasks).write.partitionBy("folder").parquet(path)


def publish_term_index(events: DataFrame, name: str, path: str, folders: int = TERM_FOLDERS, tasks: int | None = None) -> DataFrame:
    """Write the index to ``path`` and let ``namespace.name`` show it, in this session and later ones; returns it."""
    spark = events.sparkSession
    write_term_index(events, path, folders, tasks)
    ensure_namespace(spark, name.rpartition(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('folders' = '{folders}') AS SELECT term, log_index, range, postings, folder FROM parquet.`{path}`")
    return spark.table(name)


def mentions(index: DataFrame) -> DataFrame:
    """One row per term and event of an index: ``log_index``, ``term``, ``event_id``, ``hits``."""
    event_id = F.shiftleft("range", _RANGE_BITS) + F.col("place")
    return index.select("log_index", "term", "range", F.inline("postings")).select("log_index", "term", event_id.alias("event_id"), F.col("hits").cast("long").alias("hits"))


def find_word(index: DataFrame, word: str, index_pattern: str = "*", folders: int = TERM_FOLDERS) -> DataFrame:
    """The events that mention ``word``, in any case, in the daily indices that match the pattern (``*`` wildcards)."""
    term = F.lower(F.lit(word))
    like = index_pattern.replace("%", r"\\%").replace("_", r"\\_").replace("*", "%")
    return mentions(index.filter((F.col("folder") == _folder(term, folders)) & (F.col("term") == term) & F.col("log_index").like(like)))


def log_term_index(spark: SparkSession, root: str, name: str = "logs.term_index") -> DataFrame:
    """Index the events, resent ones once, as ``logs.term_index``; one row per term and event that mentions it."""
    events = read_events(spark, root)
    # Sized by all copies, as that only reads the messages.
    return mentions(publish_term_index(dedup_events(events), name, new_job_dir(spark, "term_index"), tasks=index_tasks(events)))


LOG_TERM_INDEX_SQL = f"""
WITH w AS (SELECT 'logs-' || strftime(ts, '%Y.%m.%d') AS log_index, event_id, lower(unnest(regexp_extract_all(message, '{TERM_PATTERN}'))) AS term
           FROM ({LOG_DEDUP_SQL}))
SELECT log_index, term, event_id, count(*) AS hits FROM w GROUP BY ALL
"""
