"""URL filtering by explicit rules, and by association rules mined from them.

URLs that an explicit rule decides are the labelled examples. FP-growth mines which
combinations of URL tokens go with a verdict; combinations of enough support and confidence
become rules for the URLs that no explicit rule fits. An inverted index, from each rule's
rarest token, finds the rules that a URL may match.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.tables import free_name
from lakeline.sources.tables import read_table

# Host, path and verdict. A rule fits its host and all subdomains, for paths that start with its own.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

SUPPORT = 0.01
CONFIDENCE = 0.95

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A to Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def explicit_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The labels of the host and the segments of the path, marked by kind."""
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.array_distinct(F.concat(F.transform(labels, lambda t: F.concat(F.lit("host:"), t)),
                                     F.transform(segments, lambda t: F.concat(F.lit("path:"), t))))


def frequent_tokens(labelled: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """A name for each token that a share ``support`` of the URLs has; tokens that the same URLs have share a name.

    No other token can be part of a rule, and tokens of one name are worth the same in any combination. A long
    path that many URLs share thus counts as one token, not as all combinations of its segments.
    There are at most 1 / ``support`` such tokens for each token of an average URL.
    """
    least = support * labelled.count()
    urls = F.struct(F.count(F.lit(1)), F.sum(F.shiftright("url", 32)), F.sum(F.col("url").bitwiseAND(0xFFFFFFFF)))
    groups = (labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("url"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n"), urls.alias("urls")).filter(F.col("n") >= least)
              .groupBy("urls").agg(F.collect_list("token").alias("tokens")))
    return {token: min(row.tokens) for row in groups.select("tokens").collect() for token in row.tokens}


def token_names(tokens: Column, names: dict[str, str]) -> Column:
    """The distinct names of those ``tokens`` that have one."""
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair]).cast("map<string,string>")
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(known, t))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from ``labelled`` (tokens, verdict): ``token`` (the rarest), ``tokens``, ``verdict``, ``confidence``."""
    label = F.concat(F.lit("verdict:"), "verdict")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        labelled.select(F.array_append("tokens", label).alias("items")))
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.get("items", 0).alias("token"), "freq")
    rules = (model.associationRules.filter(F.get("consequent", 0).startswith("verdict:"))
             .select(F.col("antecedent").alias("tokens"), F.substring_index(F.get("consequent", 0), ":", -1).alias("verdict"), "confidence"))
    rarest = (rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))
    return rules.join(rarest, "tokens").select("token", "tokens", "verdict", "confidence")


def match_rules(urls: DataFrame, rules: DataFrame, names: dict[str, str]) -> DataFrame:
    """The verdict of the most confident matching rule for each distinct ``tokens`` of ``urls``; a tie blocks.

    ``names`` are the names of tokens that the rules are made of.
    """
    return (urls.select("tokens").distinct().withColumn("named", token_names(F.col("tokens"), names))
            .withColumn("token", F.explode("named"))
            .join(F.broadcast(rules.withColumnRenamed("tokens", "needed")), "token")
            .filter(F.size(F.array_except("needed", "named")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "verdict"))["verdict"].alias("learned")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = URL_RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the explicit rule that decides, or null) and ``verdict`` to ``pages``.

    A URL that neither an explicit nor a mined rule fits is allowed, as is a null one. Input columns named
    like the results are replaced, all others stay. Repeated rows get equal verdicts.
    """
    pages = pages.withColumn(url := free_name(pages, "judged_url"), F.col(url_col)).drop("host", "path", "rule", "verdict")
    decided, tokens = free_name(pages, "decided"), free_name(pages, "url_tokens")
    found = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
             .withColumn(decided, explicit_rule(F.col("host"), F.col("path"), rules))
             .withColumn(tokens, url_tokens(F.col("host"), F.col("path"))).drop(url))
    of_url = found.select(F.col(tokens).alias("tokens"), F.col(decided)["verdict"].alias("verdict"))
    labelled = of_url.filter("verdict is not null")
    names = frequent_tokens(labelled)
    mined = mine_rules(labelled.withColumn("tokens", token_names(F.col("tokens"), names)))
    mined_verdict = free_name(pages, "mined_verdict")
    learned = match_rules(of_url.filter("verdict is null"), mined, names).toDF(tokens, mined_verdict)
    return (found.join(learned, tokens, "left")
            .withColumns({"rule": F.col(decided)["rule"], "verdict": F.coalesce(F.col(decided)["verdict"], mined_verdict, F.lit("allow"))})
            .drop(tokens, decided, mined_verdict))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
