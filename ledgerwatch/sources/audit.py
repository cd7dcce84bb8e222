"""The raw audit log: one JSON object per line, read schema-on-read.

Lines are parsed once into Spark's ``VARIANT`` type on the executors; lines that are
blank, truncated, not an object, single-quoted or hold a duplicate key do not parse and
go to a quarantine instead of the event table. Fields are read by exact key; missing
fields are null and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import parse_time

EVENT_COLUMNS = [
    "seq",
    "request_id",
    "timestamp",
    "tool_name",
    "role",
    "status",
    "error_type",
    "input",
    "output_preview",
    "execution_time_ms",
]
TEXT_FIELDS = ["request_id", "timestamp", "tool_name", "role", "status", "error_type"]
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON-lines log files, in the columns of the ``audit_lines`` table.

    ``line_id`` grows within each file, and from file to file as Spark lists them.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


# How log lines are written: null fields too, and times with their microseconds and a numeric
# offset, which the readers parse.
LOG_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def as_log_lines(events: DataFrame) -> DataFrame:
    """Events with their ``input`` as a JSON value, so that a written line holds the payload as an object.

    Text that is no JSON stays text.
    """
    return events.withColumn("input", F.expr("coalesce(try_parse_json(input), cast(input AS variant))"))


def _field(name: str, kind: str = "string") -> Column:
    return F.expr(f"try_variant_get(_v, '$.{name}', '{kind}')")


def _object() -> Column:
    """A line's JSON object; null when the line holds none."""
    return F.when(F.col("line").rlike(r"^\s*\{"), F.expr("try_parse_json(line)"))


def audit_events(lines: DataFrame) -> DataFrame:
    """Typed events plus two helper columns for ordering and latency statistics.

    ``ts`` is the parsed ``timestamp``; ``latency`` is ``execution_time_ms`` as a double
    when it is any JSON number (``execution_time_ms`` itself keeps JSON integers only).
    """
    # Exploding the parsed object drops lines without one and parses each line once; a filter
    # would parse it again.
    parsed = lines.select("line_id", F.explode(F.array_compact(F.array(_object()))).alias("_v"))
    raw_input = _field("input", "variant")
    raw_ms = _field("execution_time_ms", "variant")
    ms_type = F.expr("schema_of_variant(try_variant_get(_v, '$.execution_time_ms', 'variant'))")
    is_number = ms_type.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | ms_type.startswith("DECIMAL")
    events = parsed.select(
        F.col("line_id").alias("seq"),
        *[_field(f).alias(f) for f in TEXT_FIELDS],
        F.when(~F.expr("is_variant_null(try_variant_get(_v, '$.input', 'variant'))"), F.to_json(raw_input)).alias(
            "input"
        ),
        _field("output_preview").alias("output_preview"),
        F.when(ms_type.isin(*_INTEGER_TYPES), _field("execution_time_ms", "long")).alias("execution_time_ms"),
        F.when(is_number, raw_ms.cast("double")).alias("latency"),
    )
    return events.withColumn("ts", parse_time("timestamp"))


def audit_log_scan(lines: DataFrame) -> DataFrame:
    """One typed event per line that holds a JSON object; ``seq`` is the line position."""
    return audit_events(lines).select(*EVENT_COLUMNS)


def audit_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not a JSON object, kept with their position for inspection."""
    return lines.where(F.col("line").isNotNull() & _object().isNull()).select("line_id", "line")
