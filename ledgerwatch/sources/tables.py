"""Declared schemas of the keyed tables, feeds and policy tables, and how to read them.

Nothing is inferred: every read names its schema, so a column that changes type upstream
fails loudly instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

CUSTOMERS = "customer_id string, full_name string, email string, risk_level string"
PAYMENTS = (
    "transaction_id string, customer_id string, amount decimal(18,2), currency string, "
    "status string, failure_reason string, created_at string, loaded_at timestamp"
)
SUPPORT_TICKETS = (
    "ticket_id string, title string, priority string, description string, status string, "
    "created_at string"
)
WORKFLOW_RUNS = (
    "workflow_id string, workflow_name string, status string, started_at string, "
    "completed_at string, triggered_by_role string, summary string"
)
WORKFLOW_UPDATES = "workflow_id string, seq bigint, ts timestamp, status string, summary string"
REQUESTS = (
    "request_id string, seq bigint, ts timestamp, role string, tool_name string, args string, "
    "exception string"
)
AUDIT_LINES = "line_id bigint, line string"
ARTIFACT_FILES = "path string, modification_time timestamp, length bigint, content binary"
ROLE_GRANTS = "role string, tool_name string"
RATE_RULES = "role string, tool_name string, max_calls int, window_seconds int"

SCHEMAS = {
    "customers": CUSTOMERS,
    "payments": PAYMENTS,
    "support_tickets": SUPPORT_TICKETS,
    "workflow_runs": WORKFLOW_RUNS,
    "workflow_updates": WORKFLOW_UPDATES,
    "requests": REQUESTS,
    "audit_lines": AUDIT_LINES,
    "artifact_files": ARTIFACT_FILES,
    "role_grants": ROLE_GRANTS,
    "rate_rules": RATE_RULES,
}

# The four keyed tables and their primary keys.
KEYED_TABLES = {
    "customers": "customer_id",
    "payments": "transaction_id",
    "support_tickets": "ticket_id",
    "workflow_runs": "workflow_id",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path for streaming one table, whether it is stored as one file or a folder.

    File stream sources need a folder or a glob; ``[u]`` turns the exact name into a glob.
    """
    return f"{folder.rstrip('/')}/{name}.parq[u]et"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Only a table that does not exist reads as empty (same columns, no rows); any other
    read error is raised.
    """
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(folder, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_scan(spark: SparkSession, folder: str, name: str = "payments") -> DataFrame:
    """One of the four keyed tables with its declared columns, values unchanged."""
    if name not in KEYED_TABLES:
        raise ValueError(f"unknown keyed table {name!r}")
    return read_table(spark, folder, name)
