"""The landing page: the one-row operations overview and the feed of newest activity.

For the overview, each source table is read once: payments, tickets, runs and the audit log each go
through a single aggregation, and the one-row results are combined as scalar subqueries
rather than joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.common import count_where, lower_or_empty, parse_time
from ledgerwatch.functions.sqlparts import parse_time_sql
from ledgerwatch.operators.audit import AUDIT_FILTER_SQL, audit_filter
from ledgerwatch.operators.payments import load_current, transaction_kpis
from ledgerwatch.operators.tickets import ticket_filter
from ledgerwatch.operators.workflows import ACTIVE_STATUSES, workflow_filter
from ledgerwatch.session import prepare
from ledgerwatch.sources.audit import audit_events
from ledgerwatch.sources.tables import read_table


def audit_figures(events: DataFrame) -> DataFrame:
    """Error count, mean latency and health from one pass over the audit events."""
    error = F.upper(F.coalesce(F.col("error_type"), F.lit("")))
    degraded = error.contains("SYSTEM_ERROR") | error.contains("DATABASE_ERROR")
    watch = error.contains("ACCESS_DENIED") | error.contains("VALIDATION_ERROR")
    agg = events.agg(
        count_where(lower_or_empty("status") == "error").alias("error"),
        F.rint(F.avg("latency")).cast("long").alias("avg_ms"),
        F.max("ts").alias("latest"),
        F.max(F.when(degraded, F.col("ts"))).alias("degraded_at"),
        F.max(F.when(watch, F.col("ts"))).alias("watch_at"),
        count_where(degraded).alias("degraded_n"),
        count_where(watch).alias("watch_n"),
    )
    return agg


def _health(a) -> F.Column:
    latest = a["latest"]
    since = latest - F.expr("INTERVAL 24 HOURS")

    def hit(at, n):
        return F.when(latest.isNull(), a[n] > 0).otherwise(F.coalesce(a[at] >= since, F.lit(False)))

    return F.when(hit("degraded_at", "degraded_n"), "Degraded").when(hit("watch_at", "watch_n"), "Watch").otherwise("Healthy")


def ops_overview(current: DataFrame, tickets: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    t = tickets.agg(
        count_where(lower_or_empty("status") == "open").alias("open"),
        count_where(lower_or_empty("priority").isin("high", "critical")).alias("high_critical"),
    ).select(F.struct("*")).scalar()
    w = runs.agg(count_where(lower_or_empty("status").isin(ACTIVE_STATUSES)).alias("active")).select(
        F.struct("*")
    ).scalar()
    a = audit_figures(events).select(F.struct("*")).scalar()
    return transaction_kpis(current).select(
        "total",
        "failed",
        "cleared_pct",
        "exception_pct",
        t["open"].alias("open"),
        t["high_critical"].alias("high_critical"),
        w["active"].alias("active"),
        a["error"].alias("error"),
        a["avg_ms"].alias("avg_ms"),
        _health(a).alias("health"),
    )


def newest(items: DataFrame, feed: str, n: int, item_id: str, time: str, title: str) -> DataFrame:
    """The ``n`` items with the latest time, ranked from 1; unparsed times last, ties by greater id."""
    order = [F.col("occurred_at").desc_nulls_last(), F.col("_id").desc()]
    top = (
        items.select(
            F.col(item_id).alias("_id"), parse_time(time).alias("occurred_at"), F.col(title).alias("title"), "status"
        )
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.lit(feed).alias("feed"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("_id").cast("string").alias("item_id"),
        "occurred_at",
        "title",
        "status",
    )


def activity_feed(
    tickets: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    n: int = 12,
    ticket_filters: Mapping[str, Iterable[str]] | None = None,
    run_filters: Mapping[str, Iterable[str]] | None = None,
    event_filters: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """The ``n`` newest tickets, workflow runs and audit events, as one feed.

    The filters are the arguments of ``ticket_filter``, ``workflow_filter`` and
    ``audit_filter``, and apply before the newest are taken.
    """
    feeds = [
        newest(ticket_filter(tickets, **ticket_filters or {}), "tickets", n, "ticket_id", "created_at", "title"),
        newest(workflow_filter(runs, **run_filters or {}), "workflows", n, "workflow_id", "started_at", "workflow_name"),
        newest(audit_filter(events, **event_filters or {}), "audit", n, "seq", "timestamp", "tool_name"),
    ]
    return reduce(DataFrame.unionByName, feeds)


def activity_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return activity_feed(
        read_table(spark, folder, "support_tickets"),
        read_table(spark, folder, "workflow_runs"),
        audit_events(read_table(spark, folder, "audit_lines")),
    )


def ops_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ops_overview(
        load_current(spark, folder),
        read_table(spark, folder, "support_tickets"),
        read_table(spark, folder, "workflow_runs"),
        audit_events(read_table(spark, folder, "audit_lines")),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

ACTIVITY_FEED_SQL = f"""
WITH items AS (
  SELECT 'tickets' AS feed, ticket_id AS item_id, 0 AS number, {parse_time_sql('created_at')} AS occurred_at,
         title, status FROM support_tickets
  UNION ALL
  SELECT 'workflows', workflow_id, 0, {parse_time_sql('started_at')}, workflow_name, status FROM workflow_runs
  UNION ALL
  SELECT 'audit', CAST(seq AS VARCHAR), seq, {parse_time_sql('timestamp')}, tool_name, status
  FROM ({AUDIT_FILTER_SQL})),
ranked AS (
  SELECT feed, row_number() OVER (
    PARTITION BY feed ORDER BY occurred_at DESC NULLS LAST, number DESC, item_id DESC) AS rank,
    item_id, occurred_at, title, status FROM items)
SELECT * FROM ranked WHERE rank <= 12
"""
