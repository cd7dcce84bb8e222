"""Fragments for the DuckDB reference SQL that tests compare the jobs against."""

from __future__ import annotations


def parse_time_sql(col: str) -> str:
    """DuckDB twin of ``common.parse_time`` (expects the UTC session zone)."""
    pattern = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:\d{2})?)?$"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pattern}') "
        f"THEN try_cast({col} AS TIMESTAMPTZ) END)"
    )


def strip_sql(col: str) -> str:
    """DuckDB twin of ``common.strip`` for ASCII white space."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def day_sql(col: str) -> str:
    return f"CAST({parse_time_sql(col)} AS DATE)"


def pct_sql(part: str, whole: str) -> str:
    return (
        f"(CASE WHEN ({whole}) = 0 THEN 0.0 ELSE "
        f"round_even(CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END)"
    )


# Current payments: per transaction_id the row with greatest loaded_at, ties to the row
# sorting last on all columns (nulls first).
CURRENT_PAYMENTS_SQL = """
SELECT * FROM payments
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
           currency DESC NULLS LAST, status DESC NULLS LAST, failure_reason DESC NULLS LAST,
           created_at DESC NULLS LAST) = 1
"""
