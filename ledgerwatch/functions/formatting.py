"""Presentation formats: labels, minute text and severity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.common import parse_time

def title_letter_runs(col: Column) -> Column:
    """Title-case every run of letters: the first letter upper, the rest lower."""
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.array_join(titled, "")


def label_text(col: Column) -> Column:
    """Display label: ``Not Available`` for null; drop ``_workflow``; ``_``/``-`` to spaces; title case."""
    cleaned = F.translate(F.regexp_replace(col, "_workflow", ""), "_-", "  ")
    return F.when(col.isNull(), F.lit("Not Available")).otherwise(title_letter_runs(cleaned))


def minute_text(time_text: Column) -> Column:
    """Parsed time as ``yyyy-MM-dd HH:mm`` in UTC, or ``N/A``."""
    return F.coalesce(F.date_format(parse_time(time_text), "yyyy-MM-dd HH:mm"), F.lit("N/A"))


def status_severity(col: Column) -> Column:
    """Severity class of a ticket's status: work to do is a warning, done work neutral, else info."""
    value = F.lower(F.coalesce(col, F.lit("")))
    return F.when(value.isin("open", "pending"), "warning").when(value == "closed", "neutral").otherwise("info")


def priority_severity(col: Column) -> Column:
    """critical and high -> error, medium -> warning, everything else -> info."""
    value = F.lower(F.coalesce(col, F.lit("")))
    return F.when(value.isin("critical", "high"), "error").when(value == "medium", "warning").otherwise("info")
