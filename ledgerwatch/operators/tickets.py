"""Support tickets: headline counts, filters, redaction and opening new tickets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerwatch.functions.common import count_where, lower_or_empty, norm_lower, utc_day
from ledgerwatch.functions.formatting import label_text, minute_text, priority_severity, status_severity
from ledgerwatch.functions.privacy import redact
from ledgerwatch.functions.sqlparts import day_sql, strip_sql
from ledgerwatch.session import job_dir, prepare
from ledgerwatch.sources.tables import read_table

TICKET_COLUMNS = ["ticket_id", "title", "priority", "description", "status", "created_at"]
PRIORITIES = ["low", "medium", "high", "critical"]


def ticket_id_for(key) -> F.Column:
    """``TICKET-`` and 16 hex digits hashed from a business key: the same on every rerun."""
    return F.concat(F.lit("TICKET-"), F.upper(F.substring(F.sha2(key.cast("string"), 256), 1, 16)))


def ticket_kpis(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of ticket counts plus the number of customers.

    Both tables go through one aggregation (a tagged union), so each is scanned once and
    no join is needed to put the figures side by side.
    """
    tagged = tickets.select(F.lit(True).alias("_t"), "status", "priority").unionByName(
        customers.select(F.lit(False).alias("_t"), F.lit(None).cast("string").alias("status"),
                         F.lit(None).cast("string").alias("priority"))
    )
    t = F.col("_t")
    status, priority = lower_or_empty("status"), lower_or_empty("priority")
    return tagged.agg(
        count_where(t).alias("total"),
        count_where(t & (status == "open")).alias("open"),
        count_where(t & (priority == "high")).alias("high"),
        count_where(t & (priority == "critical")).alias("critical"),
        count_where(t & priority.isin("high", "critical")).alias("high_critical"),
        count_where(~t).alias("customers"),
    )


def ticket_filter(tickets: DataFrame, priorities: Iterable[str] = (), statuses: Iterable[str] = ()) -> DataFrame:
    """Tickets whose priority and status are in the lists (an empty list keeps all)."""
    rows = tickets
    for column, values in (("priority", list(priorities)), ("status", list(statuses))):
        if values:
            rows = rows.where(F.col(column).isin(values))
    return rows.select(*TICKET_COLUMNS)


def ticket_backlog_trend(tickets: DataFrame) -> DataFrame:
    """Per UTC day of creation and priority: tickets opened, and how many of them are still open.

    Priority and status are trimmed and lower-cased (a blank priority reads as null);
    tickets whose creation time does not parse have no day and are left out, as in the
    other daily trends.
    """
    return (
        tickets.withColumn("day", utc_day("created_at"))
        .where(F.col("day").isNotNull())
        .groupBy("day", F.nullif(norm_lower("priority"), F.lit("")).alias("priority"))
        .agg(
            F.count(F.lit(1)).alias("opened"),
            count_where(norm_lower("status") == "open").alias("still_open"),
        )
    )


def redact_descriptions(tickets: DataFrame) -> DataFrame:
    """Ticket descriptions with e-mail addresses and quoted full names scrubbed."""
    return tickets.select("ticket_id", redact(F.col("description")).alias("description"))


def formatted_ticket_ledger(tickets: DataFrame) -> DataFrame:
    """A presentation extract of tickets: labels, UTC minute and severity classes.

    Descriptions are scrubbed of addresses and quoted names before they are shown.
    """
    return tickets.select(
        "ticket_id",
        "title",
        label_text(F.col("priority")).alias("priority_label"),
        priority_severity(F.col("priority")).alias("priority_severity"),
        label_text(F.col("status")).alias("status_label"),
        status_severity(F.col("status")).alias("status_severity"),
        minute_text(F.col("created_at")).alias("created_text"),
        redact(F.col("description")).alias("description"),
    )


def decide_ticket_requests(requests: DataFrame) -> DataFrame:
    """Ticket requests -> accepted open tickets, or rejected rows with no ticket id.

    Only ``open_support_ticket`` calls whose arguments are a JSON object count, once per
    ``seq``. The priority is trimmed and lower-cased; an unknown priority is rejected.
    """
    calls = (
        requests.where(F.col("tool_name") == "open_support_ticket")
        .dropDuplicates(["seq"])
        .withColumn("_a", F.expr("try_parse_json(args)"))
        .where(F.col("args").rlike(r"^\s*\{") & F.col("_a").isNotNull())
    )
    priority = norm_lower(F.expr("try_variant_get(_a, '$.priority', 'string')"))
    accepted = F.coalesce(priority.isin(PRIORITIES), F.lit(False))
    return calls.select(
        "seq",
        F.when(accepted, ticket_id_for(F.concat(F.lit("request:"), F.col("seq")))).alias("ticket_id"),
        F.expr("try_variant_get(_a, '$.title', 'string')").alias("title"),
        priority.alias("priority"),
        F.expr("try_variant_get(_a, '$.description', 'string')").alias("description"),
        F.when(accepted, F.lit("open")).alias("status"),
        F.col("ts").alias("created_at"),
        accepted.alias("accepted"),
    )


def open_tickets(requests: DataFrame) -> DataFrame:
    """The decision per ticket request (see ``decide_ticket_requests``)."""
    return decide_ticket_requests(requests).drop("description")


def append_new_tickets(tickets: DataFrame, path: str) -> None:
    """Append tickets whose id is not yet stored at ``path`` (a rerun adds nothing)."""
    spark = tickets.sparkSession
    try:
        existing = spark.read.parquet(path).select("ticket_id")
        tickets = tickets.join(existing, "ticket_id", "left_anti")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    tickets.write.mode("append").parquet(path)


# ---------------------------------------------------------------------------------------
# Jobs


def ticket_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ticket_kpis(read_table(spark, folder, "support_tickets"), read_table(spark, folder, "customers"))


def ticket_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ticket_filter(read_table(spark, folder, "support_tickets"))


def ticket_backlog_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ticket_backlog_trend(read_table(spark, folder, "support_tickets"))


def redact_text_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return redact_descriptions(read_table(spark, folder, "support_tickets"))


def formatted_ticket_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return formatted_ticket_ledger(read_table(spark, folder, "support_tickets"))


def open_tickets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decide every ticket request, append the accepted ones once, keep the rejects."""
    prepare(spark)
    decided = decide_ticket_requests(read_table(spark, folder, "requests"))
    out = job_dir(spark, "open_tickets", folder)
    decided.write.mode("overwrite").parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    created = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("created_at")
    new = decided.where("accepted").select(
        "ticket_id", "title", "priority", "description", "status", created
    )
    append_new_tickets(new, f"{out}/tickets")
    return decided.drop("description")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

TICKET_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(lower(coalesce(status, '')) = 'open') AS BIGINT) AS open,
  CAST(count_if(lower(coalesce(priority, '')) = 'high') AS BIGINT) AS high,
  CAST(count_if(lower(coalesce(priority, '')) = 'critical') AS BIGINT) AS critical,
  CAST(count_if(lower(coalesce(priority, '')) IN ('high', 'critical')) AS BIGINT) AS high_critical,
  (SELECT CAST(count(*) AS BIGINT) FROM customers) AS customers
FROM support_tickets
"""

TICKET_FILTER_SQL = """
SELECT ticket_id, title, priority, description, status, created_at FROM support_tickets
"""

TICKET_BACKLOG_TREND_SQL = f"""
SELECT day, level AS priority, CAST(count(*) AS BIGINT) AS opened,
       CAST(count_if(lower({strip_sql('status')}) = 'open') AS BIGINT) AS still_open
FROM (SELECT status, {day_sql('created_at')} AS day,
             nullif(lower({strip_sql('priority')}), '') AS level FROM support_tickets)
WHERE day IS NOT NULL
GROUP BY day, level
"""
