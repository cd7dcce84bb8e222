"""Keyed-table maintenance: merges, rule checks, scans and filter facets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import parse_time
from ledgerwatch.functions.sqlparts import CURRENT_PAYMENTS_SQL, day_sql
from ledgerwatch.operators.audit import AUDIT_EVENTS_SQL
from ledgerwatch.operators.payments import PAYMENT_COLUMNS, current_payments
from ledgerwatch.session import job_dir, prepare
from ledgerwatch.sources.audit import audit_events
from ledgerwatch.sources.tables import KEYED_TABLES, read_table, table_scan

# Columns that must not be null, per keyed table.
REQUIRED_COLUMNS = {
    "customers": ["full_name", "email", "risk_level"],
    "payments": [c for c in PAYMENT_COLUMNS if c != "failure_reason"],
    "support_tickets": ["ticket_id", "title", "priority", "description", "status", "created_at"],
    "workflow_runs": ["workflow_id", "workflow_name", "status", "started_at", "triggered_by_role"],
}


def upsert_by_key(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``base`` by ``transaction_id``, replacing whole rows.

    Each side is first reduced to its latest row per id; a batch row always wins over a
    base row. Applying the same batch again changes nothing.
    """
    base_now, batch_now = current_payments(base), current_payments(batch)
    kept = base_now.join(batch_now.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(batch_now)


def split_at(payments: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows received before ``cutoff`` (the base) and from it on (the batch)."""
    c = F.lit(cutoff).cast("timestamp")
    return payments.where(F.col("loaded_at") < c), payments.where(F.col("loaded_at") >= c)


def _keyed_rows(df: DataFrame, name: str) -> DataFrame:
    """One record per row of a keyed table; a payment adds a second, naming its customer.

    A row is known by a hash of its cells and of which cells are null. It is only compared
    with the other rows of its key.
    """
    cells = [F.col(c) for c in df.columns]
    missing = sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(REQUIRED_COLUMNS[name])), F.lit(0))
    records = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.col(KEYED_TABLES[name]).cast("string").alias("key_value"),
            F.xxhash64(*cells, *[c.isNull() for c in cells]).alias("row"),
            missing.alias("missing"),
            F.lit(0).alias("reference"),
        )
    ]
    if name == "payments":
        records.append(
            F.struct(
                F.lit("customers").alias("table_name"),
                F.col("customer_id").alias("key_value"),
                F.lit(None).cast("long").alias("row"),
                F.lit(0).alias("missing"),
                F.lit(1).alias("reference"),
            )
        )
    return df.select(F.inline(F.array(*records)))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule violation across the keyed tables.

    * ``duplicate_key``: a key held by more than one distinct row (n = distinct rows);
      exact repeats of a row are not duplicates.
    * ``not_null``: a required column is null (one row per table, key and column).
    * ``orphan``: a payment's customer id has no customer row (n = payment rows).

    All rules are counted together in one aggregation by table and key, so every table is
    read once. Payments are counted under the customer that they name.
    """
    records = reduce(DataFrame.unionByName, [_keyed_rows(tables[name], name) for name in KEYED_TABLES])
    keys = records.groupBy("table_name", "key_value").agg(
        F.count_distinct("row").alias("rows"),
        F.bit_or("missing").alias("missing"),
        F.sum("reference").alias("references"),
    )

    def violation(table: Column, kind: str, column: Column, n: Column) -> Column:
        return F.struct(
            table.alias("table_name"),
            F.lit(kind).alias("kind"),
            F.col("key_value").alias("key_value"),
            column.alias("column_name"),
            n.cast("long").alias("n"),
        )

    table = F.col("table_name")
    key_column = F.create_map(*[F.lit(x) for pair in KEYED_TABLES.items() for x in pair])[table]
    # A null names no customer, even where a customer row lacks its id.
    unknown = (F.col("references") > 0) & ((F.col("rows") == 0) | F.col("key_value").isNull())
    found = [
        F.when(F.col("rows") > 1, violation(table, "duplicate_key", key_column, F.col("rows"))),
        F.when(unknown, violation(F.lit("payments"), "orphan", F.lit("customer_id"), F.col("references"))),
    ]
    for name, columns in REQUIRED_COLUMNS.items():
        for i, c in enumerate(columns):
            is_missing = (table == name) & (F.col("missing").bitwiseAND(F.lit(1 << i)) != 0)
            found.append(F.when(is_missing, violation(table, "not_null", F.lit(c), F.lit(1))))
    return keys.select(F.inline(F.array_compact(F.array(*found))))


def facet_values(payments: DataFrame, tickets: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct non-null values of every filter column, as (``table.column``, value)."""

    def pairs(df: DataFrame, table: str, columns: dict) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(f"{table}.{name}").alias("column_name"), expr.alias("value"))
                          for name, expr in columns.items()])
        return df.select(F.inline(cells))

    frames = [
        pairs(payments, "payments", {
            "status": F.col("status"),
            "day": F.date_format(F.to_date(parse_time("created_at")), "yyyy-MM-dd"),
        }),
        pairs(tickets, "support_tickets", {"priority": F.col("priority"), "status": F.col("status")}),
        pairs(runs, "workflow_runs", {c: F.col(c) for c in ("workflow_name", "status", "triggered_by_role")}),
        pairs(events, "audit_lines", {c: F.col(c) for c in ("tool_name", "role", "status", "error_type")}),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("value").isNotNull()).distinct()


# ---------------------------------------------------------------------------------------
# Jobs


def upsert_by_key_job(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge the payments received from ``cutoff`` on into the snapshot before it.

    Without a cutoff, the batch is the last week of deliveries; an empty feed gives an empty
    snapshot. The merged snapshot is written as a new table version named by its cutoff, then read back.
    """
    prepare(spark)
    payments = read_table(spark, folder, "payments")
    if cutoff is None:
        cutoff = payments.select(F.max("loaded_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    cutoff = cutoff or dt.datetime(1970, 1, 1)
    base, batch = split_at(payments, cutoff)
    merged = upsert_by_key(base, batch)
    version = cutoff.strftime("%Y%m%dT%H%M%S%f")
    target = f"{job_dir(spark, 'upsert_by_key', folder)}/snapshots/version={version}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*PAYMENT_COLUMNS)


def constraint_check_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return constraint_check({name: read_table(spark, folder, name) for name in KEYED_TABLES})


def table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return table_scan(spark, folder, "payments")


def facet_values_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return facet_values(
        read_table(spark, folder, "payments"),
        read_table(spark, folder, "support_tickets"),
        read_table(spark, folder, "workflow_runs"),
        audit_events(read_table(spark, folder, "audit_lines")),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

TABLE_SCAN_SQL = """
SELECT transaction_id, customer_id, amount, currency, status, failure_reason, created_at,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM payments
"""

CONSTRAINT_CHECK_SQL = """
WITH dups AS (
  SELECT 'customers' AS table_name, 'duplicate_key' AS kind, customer_id AS key_value, 'customer_id' AS column_name, count(*) AS n
  FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id HAVING count(*) > 1
  UNION ALL
  SELECT 'payments', 'duplicate_key', transaction_id, 'transaction_id', count(*)
  FROM (SELECT DISTINCT * FROM payments) GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL
  SELECT 'support_tickets', 'duplicate_key', ticket_id, 'ticket_id', count(*)
  FROM (SELECT DISTINCT * FROM support_tickets) GROUP BY ticket_id HAVING count(*) > 1
  UNION ALL
  SELECT 'workflow_runs', 'duplicate_key', workflow_id, 'workflow_id', count(*)
  FROM (SELECT DISTINCT * FROM workflow_runs) GROUP BY workflow_id HAVING count(*) > 1),
nulls AS (
  SELECT DISTINCT 'customers' AS table_name, 'not_null' AS kind, customer_id AS key_value, c AS column_name, 1 AS n
  FROM (SELECT customer_id, unnest([CASE WHEN full_name IS NULL THEN 'full_name' END,
                                    CASE WHEN email IS NULL THEN 'email' END,
                                    CASE WHEN risk_level IS NULL THEN 'risk_level' END]) AS c FROM customers) WHERE c IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'payments', 'not_null', transaction_id, c, 1
  FROM (SELECT transaction_id, unnest([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN created_at IS NULL THEN 'created_at' END, CASE WHEN loaded_at IS NULL THEN 'loaded_at' END]) AS c
        FROM payments) WHERE c IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'support_tickets', 'not_null', ticket_id, c, 1
  FROM (SELECT ticket_id, unnest([CASE WHEN ticket_id IS NULL THEN 'ticket_id' END, CASE WHEN title IS NULL THEN 'title' END,
        CASE WHEN priority IS NULL THEN 'priority' END, CASE WHEN description IS NULL THEN 'description' END,
        CASE WHEN status IS NULL THEN 'status' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c
        FROM support_tickets) WHERE c IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'workflow_runs', 'not_null', workflow_id, c, 1
  FROM (SELECT workflow_id, unnest([CASE WHEN workflow_id IS NULL THEN 'workflow_id' END,
        CASE WHEN workflow_name IS NULL THEN 'workflow_name' END, CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN started_at IS NULL THEN 'started_at' END,
        CASE WHEN triggered_by_role IS NULL THEN 'triggered_by_role' END]) AS c
        FROM workflow_runs) WHERE c IS NOT NULL),
orphans AS (
  SELECT 'payments' AS table_name, 'orphan' AS kind, customer_id AS key_value, 'customer_id' AS column_name, count(*) AS n
  FROM payments WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  GROUP BY customer_id)
SELECT table_name, kind, key_value, column_name, CAST(n AS BIGINT) AS n FROM dups
UNION ALL SELECT table_name, kind, key_value, column_name, CAST(n AS BIGINT) FROM nulls
UNION ALL SELECT table_name, kind, key_value, column_name, CAST(n AS BIGINT) FROM orphans
"""

UPSERT_BY_KEY_SQL = f"""
SELECT transaction_id, customer_id, amount, currency, status, failure_reason, created_at,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM ({CURRENT_PAYMENTS_SQL})
"""

FACET_VALUES_SQL = f"""
WITH ev AS (SELECT j->>'tool_name' AS tool_name, j->>'role' AS role, j->>'status' AS status,
                   j->>'error_type' AS error_type FROM ({AUDIT_EVENTS_SQL})),
pairs AS (
  SELECT 'payments.status' AS column_name, status AS value FROM payments
  UNION ALL SELECT 'payments.day', strftime({day_sql('created_at')}, '%Y-%m-%d') FROM payments
  UNION ALL SELECT 'support_tickets.priority', priority FROM support_tickets
  UNION ALL SELECT 'support_tickets.status', status FROM support_tickets
  UNION ALL SELECT 'workflow_runs.workflow_name', workflow_name FROM workflow_runs
  UNION ALL SELECT 'workflow_runs.status', status FROM workflow_runs
  UNION ALL SELECT 'workflow_runs.triggered_by_role', triggered_by_role FROM workflow_runs
  UNION ALL SELECT 'audit_lines.tool_name', tool_name FROM ev
  UNION ALL SELECT 'audit_lines.role', role FROM ev
  UNION ALL SELECT 'audit_lines.status', status FROM ev
  UNION ALL SELECT 'audit_lines.error_type', error_type FROM ev)
SELECT DISTINCT column_name, value FROM pairs WHERE value IS NOT NULL
"""
