"""Customers with their latest payment, and role-based views of customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import norm_lower, parse_time
from ledgerwatch.functions.privacy import mask_email, mask_for_role, mask_full_name
from ledgerwatch.functions.sqlparts import CURRENT_PAYMENTS_SQL, parse_time_sql, strip_sql
from ledgerwatch.operators.payments import load_current
from ledgerwatch.session import prepare
from ledgerwatch.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "risk_level"]
LATEST_COLUMNS = ["transaction_id", "amount", "currency", "status", "failure_reason", "created_at"]


def latest_payment(current: DataFrame) -> DataFrame:
    """Per customer id, the payment with the greatest parsed ``created_at``.

    Unparsed times sort lowest; ties go to the greatest ``transaction_id``. A single
    aggregation: a customer holding a large share of all payments is reduced to one row
    per partition before the shuffle.
    """
    order = F.struct(
        parse_time("created_at").alias("_ts"), *[F.col(c) for c in LATEST_COLUMNS]
    )
    return current.groupBy("customer_id").agg(F.max(order).alias("_p")).select(
        "customer_id", *[F.col(f"_p.{c}").alias(c) for c in LATEST_COLUMNS]
    )


def customer_payment_status(customers: DataFrame, current: DataFrame) -> DataFrame:
    """Every customer with their latest payment (nulls when they have none).

    Payments of ids with no customer row are not shown; ids match exactly.
    """
    return customers.select(*CUSTOMER_COLUMNS).join(latest_payment(current), "customer_id", "left")


def mask_customers(customers: DataFrame, role: str) -> DataFrame:
    """The customer columns as ``role`` may see them."""
    return customers.select(
        "customer_id",
        mask_for_role(role, F.col("full_name"), mask_full_name).alias("full_name"),
        mask_for_role(role, F.col("email"), mask_email).alias("email"),
        "risk_level",
    )


def customer_status_for_role(customers: DataFrame, current: DataFrame, role: str) -> DataFrame:
    """Customer payment status with names and e-mails masked for ``role``."""
    status = customer_payment_status(mask_customers(customers, role), current)
    return status.select("customer_id", "full_name", "email", "transaction_id", "status")


# ---------------------------------------------------------------------------------------
# Jobs


def customer_risk_exposure(customers: DataFrame, current: DataFrame) -> DataFrame:
    """Per customer risk level: customers, current failed payments and their amount.

    The risk level is trimmed and lower-cased (blank reads as null); a customer listed more
    than once takes its first level in text order. A payment is failed when its status,
    trimmed and lower-cased, is ``failed``. Failed payments whose customer id matches no
    customer row are kept, under a null level with ``customer_known`` false.

    Failed payments are first reduced to one row per customer (a partial aggregate before
    the shuffle), so a customer holding a large share of the payments costs one row in
    the join, and the join sees one row per customer on each side.
    """
    levels = customers.groupBy("customer_id").agg(
        F.min(F.nullif(norm_lower("risk_level"), F.lit(""))).alias("risk_level")
    ).withColumn("_known", F.lit(True))
    failed = (
        current.where(norm_lower("status") == "failed")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    )
    joined = levels.join(failed, "customer_id", "full_outer")
    return joined.groupBy("risk_level", F.coalesce("_known", F.lit(False)).alias("customer_known")).agg(
        F.count("_known").cast("long").alias("customers"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failed_payments"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("failed_amount"),
    )


def customer_payment_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_payment_status(read_table(spark, folder, "customers"), load_current(spark, folder))


def customer_status_for_role_job(spark: SparkSession, folder: str, role: str = "support_agent") -> DataFrame:
    return customer_status_for_role(read_table(spark, folder, "customers"), load_current(spark, folder), role)


def customer_risk_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return customer_risk_exposure(read_table(spark, folder, "customers"), load_current(spark, folder))


def mask_customers_job(spark: SparkSession, folder: str, role: str = "support_agent") -> DataFrame:
    prepare(spark)
    return mask_customers(read_table(spark, folder, "customers"), role)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

CUSTOMER_PAYMENT_STATUS_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
latest AS (
  SELECT * FROM (SELECT *, {parse_time_sql('created_at')} AS ts FROM cur)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, transaction_id DESC) = 1)
SELECT c.customer_id, c.full_name, c.email, c.risk_level, l.transaction_id, l.amount, l.currency,
       l.status, l.failure_reason, l.created_at
FROM customers c LEFT JOIN latest l ON c.customer_id = l.customer_id
"""

CUSTOMER_RISK_EXPOSURE_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
c AS (SELECT customer_id, min(nullif(lower({strip_sql('risk_level')}), '')) AS risk_level, true AS known
      FROM customers GROUP BY customer_id),
f AS (SELECT customer_id, count(*) AS n, sum(amount) AS amount FROM cur
      WHERE lower({strip_sql('status')}) = 'failed' GROUP BY customer_id)
SELECT c.risk_level, coalesce(c.known, false) AS customer_known, CAST(count(c.known) AS BIGINT) AS customers,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS failed_payments,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,2)) AS failed_amount
FROM c FULL OUTER JOIN f ON c.customer_id = f.customer_id
GROUP BY ALL
"""
