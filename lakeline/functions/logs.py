"""Expressions over container log events (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level words recognised in messages, matched as whole runs of ASCII letters, any case.
LEVEL_WORDS = ("debug", "info", "warn", "warning", "error")
_LEVEL_PATTERN = r"(?i)(?<![A-Za-z])(debug|info|warning|warn|error)(?![A-Za-z])"

# Format of event timestamps inside JSON lines: ISO-8601 with microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def log_index(ts: Column) -> Column:
    """Daily index name ``logs-yyyy.MM.dd`` of an event time (a zone-less UTC timestamp)."""
    return F.concat(F.lit("logs-"), F.date_format(ts, "yyyy.MM.dd"))


def delay_seconds(ts: Column, received_at: Column) -> Column:
    """Delivery delay ``received_at - ts`` in seconds, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", ts, received_at) / F.lit(1_000_000.0)


def log_level(message: Column) -> Column:
    """Lower-case level of the first level word in ``message`` ('warning' reads 'warn');
    'none' when there is none or the message is NULL."""
    word = F.lower(F.regexp_extract(message, _LEVEL_PATTERN, 1))
    return (F.when(message.isNull() | (word == ""), F.lit("none"))
            .when(word == "warning", F.lit("warn"))
            .otherwise(word))


def exception_name(message: Column) -> Column:
    """Exception name of a multi-line stack trace: the second line's text before
    its first ':', trimmed; NULL when there is no second line, no ':' or no name."""
    lines = F.split(message, "\n")
    second = F.when(F.size(lines) >= 2, lines.getItem(1))
    name = F.regexp_replace(F.substring_index(second, ":", 1), r"^\s+|\s+$", "")
    return F.when(F.instr(second, ":") > 0, F.when(name != "", name))


def message_bytes(message: Column) -> Column:
    """UTF-8 byte length of a message, 0 for NULL."""
    return F.coalesce(F.octet_length(message), F.lit(0))


def json_object(message: Column) -> Column:
    """The message parsed as a JSON variant when it is a JSON object, else NULL."""
    trimmed = F.regexp_replace(message, r"^\s+|\s+$", "")
    parsed = F.try_parse_json(trimmed)
    return F.when(trimmed.startswith("{") & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def json_field(obj: Column, field: str, kind: str) -> Column:
    """Field ``field`` of a JSON object variant when its JSON type is ``kind``
    ('string' or 'integer'); NULL when missing or of another type."""
    value = F.variant_get(obj, f"$.{field}", "variant")
    vtype = F.schema_of_variant(value)
    if kind == "string":
        return F.when(vtype == "STRING", F.variant_get(obj, f"$.{field}", "string"))
    if kind == "integer":
        return F.when(vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.variant_get(obj, f"$.{field}", "bigint"))
    raise ValueError(f"unknown JSON kind {kind!r}")
