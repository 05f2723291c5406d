"""Learned views of log traffic: message templates and pod volume anomalies.

Neither has one fixed answer; both are built as Spark jobs over the resend-free
events so their work grows with the logs:

* :func:`message_templates` masks the variable tokens of each free-text
  message (all of its lines) and then learns, per cluster of lines with the same length and first word,
  which token positions vary; those become ``<*>``.
* :func:`volume_anomalies` learns each pod's normal hourly volume (median and
  median absolute deviation over its active hours, silent hours counted as
  zero) and flags hours far from it; new pods are held against their namespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.logs import json_object, log_index
from lakeline.operators.ordered import join_null_safe
from lakeline.plans.logs import dedup_events, read_events

WILDCARD = "<*>"
# A token belongs to the template when at least this share of its cluster's lines have it at its position.
TEMPLATE_TOKEN_SHARE = 0.2
# Hours of activity a pod needs before it is judged by its own volume, not by its namespace's.
MIN_BASELINE_HOURS = 24
# Robust z-score beyond which an hour is flagged.
ANOMALY_SCORE = 6.0


def mask_token(token: Column) -> Column:
    """``<*>`` for tokens that carry values: anything with a digit, quoted text;
    ``key=<*>`` for key=value pairs."""
    quoted = token.rlike(r'^["\'].*["\']$')
    keyed = token.rlike(r"^[A-Za-z_][A-Za-z0-9_.-]*=.+")
    return (F.when(keyed, F.concat(F.regexp_extract(token, r"^([^=]+=)", 1), F.lit(WILDCARD)))
            .when(token.rlike(r"\d") | quoted, F.lit(WILDCARD))
            .otherwise(token))


def free_text_lines(deduped: DataFrame) -> DataFrame:
    """(log_index, tokens) of free-text events: whole messages that are neither
    empty nor JSON objects, split on white space (line breaks included) and
    masked, so a multi-line trace becomes one template."""
    whole = F.regexp_replace(F.col("message"), r"^\s+|\s+$", "")
    lines = (deduped.select(log_index(F.col("ts")).alias("log_index"), whole.alias("line"),
                            json_object(F.col("message")).alias("_json"))
             .filter(F.col("line").isNotNull() & (F.col("line") != "") & F.col("_json").isNull()))
    return lines.select("log_index", F.transform(F.split("line", r"\s+"), mask_token).alias("tokens"))


def message_templates(deduped: DataFrame, token_share: float = TEMPLATE_TOKEN_SHARE) -> DataFrame:
    """Events per (log_index, template) over free-text lines.

    Shares do not change when the same lines come more often, so neither do the templates.
    """
    lines = free_text_lines(deduped).withColumn("_size", F.size("tokens")) \
        .withColumn("_head", F.col("tokens")[0])
    cluster = ["_size", "_head"]
    sizes = lines.groupBy(*cluster).agg(F.count(F.lit(1)).alias("_lines"))
    fixed = (lines.select(*cluster, F.posexplode("tokens").alias("pos", "token"))
             .groupBy(*cluster, "pos", "token").agg(F.count(F.lit(1)).alias("_n"))
             .join(sizes, cluster).filter(F.col("_n") >= token_share * F.col("_lines"))
             .groupBy(*cluster).agg(F.collect_list(F.struct("pos", "token")).alias("_fixed")))
    learned = lines.join(fixed, cluster).select(
        "log_index",
        F.array_join(F.transform("tokens", lambda t, i: F.when(
            F.array_contains(F.col("_fixed"), F.struct(i.alias("pos"), t.alias("token"))), t).otherwise(F.lit(WILDCARD))),
            " ").alias("template"))
    return learned.groupBy("log_index", "template").agg(F.count(F.lit(1)).alias("events"))


def hourly_volume(deduped: DataFrame) -> DataFrame:
    """Events per pod and hour over each pod's active span, silent hours as 0."""
    hours = deduped.select(F.col("kubernetes.pod_namespace").alias("pod_namespace"),
                           F.col("kubernetes.pod_name").alias("pod_name"),
                           F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour_start"))
    counts = hours.groupBy("pod_namespace", "pod_name", "hour_start").agg(F.count(F.lit(1)).alias("events"))
    span = counts.groupBy("pod_namespace", "pod_name").agg(F.min("hour_start").alias("_first"),
                                                          F.max("hour_start").alias("_last"))
    grid = span.select("pod_namespace", "pod_name",
                       F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    keys = ["pod_namespace", "pod_name", "hour_start"]
    joined = join_null_safe(grid, counts, keys, "left")
    return joined.select(*keys, F.coalesce(F.col("events"), F.lit(0)).alias("events"))


def _baseline(volume: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group of pod-hours: struct ``name`` of hours, median volume and median absolute deviation from it."""
    medians = volume.groupBy(*keys).agg(F.count(F.lit(1)).alias("hours"),
                                        F.percentile_approx("events", 0.5, 10_000).alias("median"))
    deviation = F.percentile_approx(F.abs(F.col("events") - F.col("median")), 0.5, 10_000)
    return (join_null_safe(volume, medians, keys).groupBy(*keys, "hours", "median").agg(deviation.alias("mad"))
            .select(*keys, F.struct("hours", "median", "mad").alias(name)))


def volume_anomalies(deduped: DataFrame, min_hours: int = MIN_BASELINE_HOURS,
                     threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Pod-hours whose volume departs from a learned hourly baseline.

    The baseline is the median hourly volume and the median absolute deviation
    (MAD) of the pod's hours or, for a pod with fewer than ``min_hours`` hours, of
    all pods in its namespace; the score is the robust z-score
    ``(events - median) / (1.4826 * max(MAD, 1))``.
    """
    volume = hourly_volume(deduped)
    pod = ["pod_namespace", "pod_name"]
    known = join_null_safe(join_null_safe(volume, _baseline(volume, pod, "own"), pod),
                           _baseline(volume, pod[:1], "shared"), pod[:1])
    scored = known.withColumn("base", F.when(F.col("own.hours") >= min_hours, F.col("own")).otherwise(F.col("shared")))
    score = (F.col("events") - F.col("base.median")) / (F.lit(1.4826) * F.greatest(F.col("base.mad"), F.lit(1)))
    return (scored.withColumn("score", score).filter(F.abs(F.col("score")) > threshold)
            .select(*pod, "hour_start", "events", F.col("base.median").cast("double").alias("baseline_median"),
                    F.col("base.mad").cast("double").alias("baseline_mad"), "score",
                    F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction")))


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Learned message templates of free-text log lines, with events per day."""
    return message_templates(dedup_events(read_events(spark, root)))


def log_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Pod-hours whose log volume departs from the pod's normal hourly volume."""
    return volume_anomalies(dedup_events(read_events(spark, root)))
