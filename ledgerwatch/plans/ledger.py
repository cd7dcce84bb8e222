"""The clean payment ledger: typed current payments by day, unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import norm_lower, parse_time, strip
from ledgerwatch.functions.sqlparts import CURRENT_PAYMENTS_SQL, parse_time_sql, strip_sql
from ledgerwatch.operators.payments import load_current
from ledgerwatch.session import job_dir

PAYMENT_STATUSES = ["successful", "failed", "pending"]
LEDGER_COLUMNS = [
    "transaction_id", "customer_id", "amount", "currency", "status", "failure_reason", "created_at", "day",
    "reject_reason",
]


def ledger_rows(current: DataFrame) -> DataFrame:
    """Current payments with clean ids, currencies and statuses, a typed time and its UTC day.

    ``reject_reason`` says why a payment cannot be used: ``bad_time`` when its time does not
    parse, else ``bad_status`` when its status is none of the three known ones, else null.
    """
    clean = current.select(
        "transaction_id",
        F.upper(strip("customer_id")).alias("customer_id"),
        "amount",
        F.upper(strip("currency")).alias("currency"),
        norm_lower("status").alias("status"),
        "failure_reason",
        parse_time("created_at").alias("created_at"),
    )
    known = F.coalesce(F.col("status").isin(PAYMENT_STATUSES), F.lit(False))
    reason = F.when(F.col("created_at").isNull(), "bad_time").when(~known, "bad_status")
    return clean.withColumn("day", F.to_date("created_at")).withColumn("reject_reason", reason)


def write_ledger(rows: DataFrame, path: str) -> None:
    """Write ``path/usable=true/day=...`` and the quarantine ``path/usable=false`` in one pass.

    Both are replaced together. Spark spreads a busy day over several tasks and files.
    """
    placed = rows.withColumn("usable", F.col("reject_reason").isNull())
    placed.hint("rebalance", "usable", "day").write.mode("overwrite").partitionBy("usable", "day").parquet(path)


def ledger_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ledger and its quarantine from the payment feed, and return both."""
    rows = ledger_rows(load_current(spark, folder))
    path = job_dir(spark, "ledger_load", folder) + "/ledger"
    write_ledger(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

LEDGER_LOAD_SQL = f"""
WITH c AS (
  SELECT transaction_id, upper({strip_sql('customer_id')}) AS customer_id, amount,
         upper({strip_sql('currency')}) AS currency, lower({strip_sql('status')}) AS status, failure_reason,
         {parse_time_sql('created_at')} AS created_at
  FROM ({CURRENT_PAYMENTS_SQL}))
SELECT *, CAST(created_at AS DATE) AS day,
       CASE WHEN created_at IS NULL THEN 'bad_time'
            WHEN status IS NULL OR status NOT IN ('successful', 'failed', 'pending') THEN 'bad_status'
       END AS reject_reason
FROM c
"""
