"""Column expressions shared by the jobs: time text, trimming, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: an ISO date, optionally followed by T or a space, a time with
# optional seconds and fraction, and an optional +HH:MM / -HH:MM offset. Naive times
# are UTC. Anything else, impossible calendar dates included, does not parse.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:\d{2})?)?$"

# White space as Python's str.strip()/split() see it: Unicode white space plus the
# four information separators.
SPACE_CLASS = r"[\s\x1c-\x1f]"


def parse_time(col: Column | str) -> Column:
    """Mixed time text -> UTC ``timestamp`` (null when the text does not parse).

    Requires a UTC session time zone (see ``session.prepare``) for naive values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp"))


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of mixed time text (null when it does not parse)."""
    return F.to_date(parse_time(col))


def strip(col: Column | str) -> Column:
    """Trim white space (tabs, newlines and Unicode spaces included) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def norm_lower(col: Column | str) -> Column:
    return F.lower(strip(col))


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to 1 decimal, half to even; 0.0 when whole is 0."""
    pct = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.rint(pct * 10.0) / 10.0)


def lower_or_empty(col: Column | str) -> Column:
    """Lower-cased text with null read as empty text (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.coalesce(c, F.lit("")))


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def normalized_role(col: Column | str) -> Column:
    """Caller role: trimmed, lower-cased; a missing role is ``support_agent``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(strip(c)), F.lit("support_agent"))
