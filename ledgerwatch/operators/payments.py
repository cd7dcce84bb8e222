"""Jobs over the payment feed.

The feed delivers a payment more than once when its status changes, so every job first
reduces it to the *current* payments: per ``transaction_id`` the row received last
(greatest ``loaded_at``; on a tie, the row sorting last on all columns, nulls first).
A payment's day is the UTC date of its ``created_at`` time text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.common import (
    count_where,
    lower_or_empty,
    norm_lower,
    parse_time,
    percent,
    strip,
)
from ledgerwatch.functions.formatting import label_text, minute_text
from ledgerwatch.functions.sqlparts import CURRENT_PAYMENTS_SQL, day_sql, parse_time_sql, pct_sql, strip_sql
from ledgerwatch.session import prepare
from ledgerwatch.sources.tables import read_table

PAYMENT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount",
    "currency",
    "status",
    "failure_reason",
    "created_at",
    "loaded_at",
]
# The six columns of a failed-payment export, in file order.
EXPORT_COLUMNS = ["transaction_id", "customer_id", "amount", "currency", "failure_reason", "created_at"]

MONEY = "decimal(38,2)"


def current_payments(payments: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the delivery received last.

    A single aggregation keyed on the id: the partial aggregate runs before the shuffle,
    so ids delivered many times cost one row each in the exchange.
    """
    rest = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]
    latest = F.max(F.struct(F.col("loaded_at").alias("_order"), *rest)).alias("_row")
    return payments.groupBy("transaction_id").agg(latest).select(
        "transaction_id", *[F.col(f"_row.{c}").alias(c) for c in rest]
    )


def with_day(df: DataFrame, source: str = "created_at") -> DataFrame:
    """Add ``created_ts`` (the parsed instant) and ``day`` (its UTC date)."""
    return df.withColumn("created_ts", parse_time(source)).withColumn("day", F.to_date("created_ts"))


def _money_sum(col: str = "amount") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


# ---------------------------------------------------------------------------------------
# Operators


def transaction_summary(current: DataFrame) -> DataFrame:
    """Per UTC day and stored status: row count and amount (0 when all null)."""
    return (
        with_day(current)
        .where(F.col("day").isNotNull())
        .groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("total_count"), _money_sum().alias("total_amount"))
    )


def transaction_summary_by_currency(current: DataFrame) -> DataFrame:
    """Per UTC day, stored status and currency (trimmed, upper-cased): count and amount.

    The plain summary adds amounts of all currencies together; this one keeps them apart.
    """
    return (
        with_day(current)
        .where(F.col("day").isNotNull())
        .groupBy("day", "status", F.upper(strip("currency")).alias("currency"))
        .agg(F.count(F.lit(1)).alias("total_count"), _money_sum().alias("total_amount"))
    )


def status_share(
    current: DataFrame, day=None, statuses: Iterable[str] = ()
) -> DataFrame:
    """Per stored status: count, amount and share of the (optionally filtered) payments."""
    rows = transaction_filter(current, day, statuses)
    per_status = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("transaction_count"), _money_sum().alias("total_amount")
    )
    # The share is taken over a handful of status rows, so a frame-wide window is cheap.
    whole = F.sum("transaction_count").over(Window.partitionBy())
    return per_status.withColumn("percentage", percent(F.col("transaction_count"), whole))


def transaction_kpis(current: DataFrame) -> DataFrame:
    """One row of headline counts, total amount, cleared and exception rates."""
    status = F.lower(F.col("status"))
    agg = current.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(status == "successful").alias("successful"),
        count_where(status == "failed").alias("failed"),
        count_where(status == "pending").alias("pending"),
        _money_sum().alias("total_amount"),
    )
    return agg.select(
        "total",
        "successful",
        "failed",
        "pending",
        "total_amount",
        percent(F.col("successful"), F.col("total")).alias("cleared_pct"),
        percent(F.col("failed"), F.col("total")).alias("exception_pct"),
    )


def transaction_trend(current: DataFrame) -> DataFrame:
    """Current payments per UTC day, days ascending, no gap filling."""
    return (
        with_day(current)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("day")
    )


def failed_rate_trend(current: DataFrame) -> DataFrame:
    """Per UTC day: all payments, failed ones (any case) and the failed percentage."""
    agg = (
        with_day(current)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_where(lower_or_empty("status") == "failed").alias("failed"),
        )
    )
    return agg.withColumn("failed_pct", percent(F.col("failed"), F.col("total"))).orderBy("day")


def failed_transactions(current: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Current payments whose status is exactly ``failed``, with their day.

    ``days`` optionally restricts the result to some UTC days.
    """
    rows = with_day(current).where((F.col("status") == "failed") & F.col("day").isNotNull())
    if days is not None:
        rows = rows.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    return rows.select("day", *EXPORT_COLUMNS)


def transaction_filter(current: DataFrame, day=None, statuses: Iterable[str] = ()) -> DataFrame:
    """Payments of an optional UTC day and a status list (empty keeps all).

    Rows whose time does not parse are dropped, unless no row parses at all.
    """
    rows = with_day(current)
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day).cast("date"))
    else:
        any_day = rows.where(F.col("day").isNotNull()).exists()
        rows = rows.where(F.col("day").isNotNull() | ~any_day)
    statuses = list(statuses)
    if statuses:
        rows = rows.where(F.col("status").isin(statuses))
    return rows.select(*EXPORT_COLUMNS[:5], "created_at", "status")


def recent_failed_transactions(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest failed payments (status any case), with a reason label."""
    order = [F.col("created_ts").desc_nulls_last(), F.col("transaction_id").desc()]
    top = (
        current.where(F.lower("status") == "failed")
        .withColumn("created_ts", parse_time("created_at"))
        .orderBy(*order)
        .limit(k)
    )
    reason = F.when(
        F.col("failure_reason").isNull() | (F.col("failure_reason") == ""), F.lit("Unspecified")
    ).otherwise(F.col("failure_reason"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_id",
        "customer_id",
        "amount",
        reason.alias("reason"),
        "created_at",
    )


def failure_reason_breakdown(current: DataFrame) -> DataFrame:
    """Per UTC day and failure reason: current failed payments, their amount and share of the day.

    A payment is failed when its status, trimmed and lower-cased, is ``failed``. The reason
    is trimmed and lower-cased so spellings that differ only in case or padding group
    together; a missing or blank reason reads ``Unspecified``. Payments whose time does
    not parse have no day and are left out, as in the other daily views. The share is
    taken over the day's few reason rows, after the aggregation.
    """
    reason = F.coalesce(F.nullif(norm_lower("failure_reason"), F.lit("")), F.lit("Unspecified"))
    per_reason = (
        with_day(current)
        .where((norm_lower("status") == "failed") & F.col("day").isNotNull())
        .groupBy("day", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("failed_payments"), _money_sum().alias("failed_amount"))
    )
    day_total = F.sum("failed_payments").over(Window.partitionBy("day"))
    return per_reason.withColumn("share", percent(F.col("failed_payments"), day_total))


def daily_series(current: DataFrame, value_column: str | None = "amount") -> DataFrame:
    """Per UTC day, the sum of a column (non-numbers count 0) or the row count.

    ``is_trend`` says whether the series has at least two days, the least a trend needs.
    """
    rows = with_day(current).where(F.col("day").isNotNull())
    if value_column is None:
        value = F.count(F.lit(1)).cast(MONEY)
    else:
        numeric = F.col(value_column).try_cast(MONEY)
        value = F.sum(F.coalesce(numeric, F.lit(0).cast(MONEY))).cast(MONEY)
    per_day = rows.groupBy("day").agg(value.alias("value"))
    # One row per day: the frame-wide count runs over the small result only.
    days = F.count(F.lit(1)).over(Window.partitionBy())
    return per_day.withColumn("is_trend", days >= 2).orderBy("day")


def daily_active_customers_approx(current: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct customers and the exact row count.

    ``rsd`` is the relative standard deviation of the estimate; 0.02 keeps the error
    within 5% at 95% confidence with a fixed few-KB sketch per day, whatever the volume.
    """
    return (
        with_day(current)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"),
            F.count(F.lit(1)).alias("payments"),
        )
        .orderBy("day")
    )


def payment_status_changes(payments: DataFrame) -> DataFrame:
    """Per day, earlier and later status: how often a payment's next delivery changed its status.

    Exact repeats of a delivery count once. Case and surrounding white space make no change.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("loaded_at", *PAYMENT_COLUMNS)
    status = norm_lower("status")
    return (
        payments.select(*PAYMENT_COLUMNS)
        .distinct()
        .select(
            "transaction_id",
            F.to_date("loaded_at").alias("day"),
            F.lag(status).over(in_order).alias("from_status"),
            status.alias("to_status"),
        )
        .where("from_status != to_status")
        .groupBy("day", "from_status", "to_status")
        .agg(F.count("*").alias("changes"), F.count_distinct("transaction_id").alias("payments"))
    )


def formatted_ledger(current: DataFrame) -> DataFrame:
    """A presentation extract: money text, status label, UTC minute and severity."""
    status = F.lower(F.col("status"))
    severity = (
        F.when(status == "successful", "success")
        .when(status == "failed", "error")
        .when(status == "pending", "warning")
        .otherwise("neutral")
    )
    return current.select(
        "transaction_id",
        F.concat_ws(" ", F.col("currency"), F.format_number(F.col("amount"), 2)).alias("amount_text"),
        label_text(F.col("status")).alias("status_label"),
        minute_text(F.col("created_at")).alias("created_text"),
        severity.alias("severity"),
    )


def date_bucket(payments: DataFrame) -> DataFrame:
    """Every payment row (repeats kept) whose time parses, with its instant and UTC day."""
    return (
        payments.withColumn("created_ts", parse_time("created_at"))
        .where(F.col("created_ts").isNotNull())
        .select("transaction_id", "created_at", "created_ts", F.to_date("created_ts").alias("date_bucket"))
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def load_current(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return current_payments(read_table(spark, folder, "payments"))


def transaction_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_summary(load_current(spark, folder))


def transaction_summary_by_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_summary_by_currency(load_current(spark, folder))


def status_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_share(load_current(spark, folder))


def transaction_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_kpis(load_current(spark, folder))


def transaction_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_trend(load_current(spark, folder))


def failed_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_rate_trend(load_current(spark, folder))


def failed_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_transactions(load_current(spark, folder))


def transaction_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_filter(load_current(spark, folder))


def recent_failed_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_failed_transactions(load_current(spark, folder))


def failure_reason_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return failure_reason_breakdown(load_current(spark, folder))


def daily_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_series(load_current(spark, folder))


def daily_active_customers_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_customers_approx(load_current(spark, folder))


def payment_status_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return payment_status_changes(read_table(spark, folder, "payments"))


def formatted_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return formatted_ledger(load_current(spark, folder))


def date_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return date_bucket(read_table(spark, folder, "payments"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)

_CUR = f"cur AS ({CURRENT_PAYMENTS_SQL})"
_DAYED = f"dayed AS (SELECT *, {day_sql('created_at')} AS day FROM cur)"

TRANSACTION_SUMMARY_SQL = f"""
WITH {_CUR}, {_DAYED}
SELECT day, status, CAST(count(*) AS BIGINT) AS total_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM dayed WHERE day IS NOT NULL GROUP BY day, status
"""

TRANSACTION_SUMMARY_BY_CURRENCY_SQL = f"""
WITH {_CUR}, {_DAYED}
SELECT day, status, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency,
       CAST(count(*) AS BIGINT) AS total_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM dayed WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""

STATUS_SHARE_SQL = f"""
WITH {_CUR}, {_DAYED},
kept AS (SELECT * FROM dayed WHERE day IS NOT NULL
         OR NOT EXISTS (SELECT 1 FROM dayed WHERE day IS NOT NULL)),
g AS (SELECT status, CAST(count(*) AS BIGINT) AS transaction_count,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount FROM kept GROUP BY status)
SELECT status, transaction_count, total_amount,
       {pct_sql('transaction_count', 'sum(transaction_count) OVER ()')} AS percentage
FROM g
"""

TRANSACTION_KPIS_SQL = f"""
WITH {_CUR},
a AS (SELECT CAST(count(*) AS BIGINT) AS total,
             CAST(count_if(lower(status) = 'successful') AS BIGINT) AS successful,
             CAST(count_if(lower(status) = 'failed') AS BIGINT) AS failed,
             CAST(count_if(lower(status) = 'pending') AS BIGINT) AS pending,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount FROM cur)
SELECT total, successful, failed, pending, total_amount,
       {pct_sql('successful', 'total')} AS cleared_pct, {pct_sql('failed', 'total')} AS exception_pct
FROM a
"""

TRANSACTION_TREND_SQL = f"""
WITH {_CUR}, {_DAYED}
SELECT day, CAST(count(*) AS BIGINT) AS transactions FROM dayed
WHERE day IS NOT NULL GROUP BY day ORDER BY day
"""

FAILED_RATE_TREND_SQL = f"""
WITH {_CUR}, {_DAYED},
g AS (SELECT day, CAST(count(*) AS BIGINT) AS total,
             CAST(count_if(lower(coalesce(status, '')) = 'failed') AS BIGINT) AS failed
      FROM dayed WHERE day IS NOT NULL GROUP BY day)
SELECT day, total, failed, {pct_sql('failed', 'total')} AS failed_pct FROM g ORDER BY day
"""

FAILED_TRANSACTIONS_SQL = f"""
WITH {_CUR}, {_DAYED}
SELECT day, transaction_id, customer_id, amount, currency, failure_reason, created_at
FROM dayed WHERE status = 'failed' AND day IS NOT NULL
"""

TRANSACTION_FILTER_SQL = f"""
WITH {_CUR}, {_DAYED}
SELECT transaction_id, customer_id, amount, currency, failure_reason, created_at, status
FROM dayed WHERE day IS NOT NULL OR NOT EXISTS (SELECT 1 FROM dayed WHERE day IS NOT NULL)
"""

RECENT_FAILED_TRANSACTIONS_SQL = f"""
WITH {_CUR},
f AS (SELECT *, {parse_time_sql('created_at')} AS ts FROM cur WHERE lower(status) = 'failed')
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, transaction_id DESC) AS INTEGER) AS rank,
       transaction_id, customer_id, amount,
       CASE WHEN failure_reason IS NULL OR failure_reason = '' THEN 'Unspecified' ELSE failure_reason END AS reason,
       created_at
FROM f ORDER BY ts DESC NULLS LAST, transaction_id DESC LIMIT 5
"""

DAILY_SERIES_SQL = f"""
WITH {_CUR}, {_DAYED},
g AS (SELECT day, CAST(sum(coalesce(try_cast(amount AS DECIMAL(38,2)), 0)) AS DECIMAL(38,2)) AS value
      FROM dayed WHERE day IS NOT NULL GROUP BY day)
SELECT day, value, (count(*) OVER ()) >= 2 AS is_trend FROM g ORDER BY day
"""

DATE_BUCKET_SQL = f"""
WITH p AS (SELECT transaction_id, created_at, {parse_time_sql('created_at')} AS created_ts FROM payments)
SELECT transaction_id, created_at, CAST(created_ts AS TIMESTAMP) AS created_ts,
       CAST(created_ts AS DATE) AS date_bucket
FROM p WHERE created_ts IS NOT NULL
"""

FAILURE_REASON_BREAKDOWN_SQL = f"""
WITH {_CUR},
f AS (SELECT {day_sql('created_at')} AS day,
             coalesce(nullif(lower({strip_sql('failure_reason')}), ''), 'Unspecified') AS label, amount
      FROM cur WHERE lower({strip_sql('status')}) = 'failed'),
g AS (SELECT day, label, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
      FROM f WHERE day IS NOT NULL GROUP BY day, label)
SELECT day, label AS reason, CAST(n AS BIGINT) AS failed_payments, amount AS failed_amount,
       {pct_sql('n', 'sum(n) OVER (PARTITION BY day)')} AS share
FROM g
"""

PAYMENT_STATUS_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payments),
s AS (
  SELECT transaction_id, CAST(loaded_at AS DATE) AS day, lower({strip_sql('status')}) AS to_status,
    lag(lower({strip_sql('status')})) OVER (
      PARTITION BY transaction_id ORDER BY loaded_at, customer_id NULLS FIRST, amount NULLS FIRST,
      currency NULLS FIRST, status NULLS FIRST, failure_reason NULLS FIRST, created_at NULLS FIRST) AS from_status
  FROM d)
SELECT day, from_status, to_status, count(*) AS changes, count(DISTINCT transaction_id) AS payments
FROM s WHERE from_status <> to_status GROUP BY ALL
"""
