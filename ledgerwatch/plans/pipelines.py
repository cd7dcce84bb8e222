"""Daily payment pipelines: spike alerts, operations reports, exports and incidents.

Each pipeline takes a set of UTC days and handles all of them in one plan. A requested
day without failures still gets its row (counts are left-joined onto the days).

Writes are safe to repeat: ids are hashed from the business key (day, threshold), new
tickets and run events are anti-joined against what is stored, and report and export
folders are overwritten per day. A tracked run gets its ``started`` event first and its
terminal event (``completed``, ``no_action_required`` or ``failed``) last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.sqlparts import CURRENT_PAYMENTS_SQL, day_sql
from ledgerwatch.operators.payments import EXPORT_COLUMNS, MONEY, failed_transactions, load_current, with_day
from ledgerwatch.operators.tickets import append_new_tickets, ticket_id_for
from ledgerwatch.operators.workflows import workflow_id_for
from ledgerwatch.plans.tracking import append_new_runs, finish_runs, run_store
from ledgerwatch.session import job_dir
from ledgerwatch.sources.tables import SUPPORT_TICKETS

DEFAULT_THRESHOLD = 2
RUN_ROLE = "admin"
# Stored incident decisions; the folder names the threshold.
DECISIONS = "failed_count long, incident_detected boolean, run_status string, ticket_id string, day date"
# Element types of the report arrays.
SUMMARY_TYPE = "array<struct<status:string,total_count:bigint,total_amount:decimal(38,2)>>"
FAILED_ROWS_TYPE = (
    "array<struct<transaction_id:string,customer_id:string,amount:decimal(18,2),currency:string,"
    "failure_reason:string,created_at:string>>"
)
# What a reader of a daily report should know about its figures.
REPORT_NOTES = [
    "Days are UTC days, and every payment counts once, by its newest delivery.",
    "Deliveries after this report was written can still change the day's figures.",
]


def recommended_steps(ticket_id: F.Column, failed_count: F.Column) -> F.Column:
    """What to do about an incident, as the incident report says it."""
    return F.array(
        F.format_string("Record the cause of the %d failed payments in ticket %s.", failed_count, ticket_id),
        F.lit("Compare them by reason and by customer: one value behind most of them points to the source."),
        F.lit("Retry payments that failed for a passing reason, and tell the customers of all others."),
    )


def day_frame(spark: SparkSession, days: Iterable) -> DataFrame:
    """A one-column frame of requested UTC days."""
    values = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    return spark.createDataFrame([(d,) for d in values], "day date")


def payment_days(current: DataFrame) -> DataFrame:
    """Every UTC day that has at least one current payment."""
    return with_day(current).where(F.col("day").isNotNull()).select("day").distinct()


def requested_days(spark: SparkSession, current: DataFrame, days: Iterable | None) -> DataFrame:
    """The requested days, or every day with payments, as a small local frame.

    Days are calendar dates, so even the full list is a few thousand values at most.
    """
    if days is None:
        days = [r.day for r in payment_days(current).collect()]
    return day_frame(spark, days)


def failed_counts(current: DataFrame, days: DataFrame) -> DataFrame:
    """Per requested day, the current payments whose status is exactly ``failed``."""
    counts = (
        with_day(current)
        .where(F.col("status") == "failed")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("failed_count"))
    )
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("failed_count", F.lit(0)).cast("long").alias("failed_count")
    )


def failed_rows(current: DataFrame, days: DataFrame) -> DataFrame:
    """The failed payments of the requested days (six export columns and the day)."""
    rows = with_day(current).where(F.col("status") == "failed")
    return rows.join(days, "day", "left_semi").select("day", *EXPORT_COLUMNS)


def _failed_array(current: DataFrame, days: DataFrame) -> DataFrame:
    # One array per day, sorted by transaction id (the first struct field).
    row = F.struct(*EXPORT_COLUMNS)
    return failed_rows(current, days).groupBy("day").agg(F.sort_array(F.collect_list(row)).alias("failed_transactions"))


def _spike_ticket(day, count, threshold) -> dict:
    return {
        "title": F.concat(F.lit("Failed payment spike on "), F.date_format(day, "yyyy-MM-dd")),
        "description": F.format_string(
            "%d failed payments on %s reached the alert threshold of %d.",
            count,
            F.date_format(day, "yyyy-MM-dd"),
            threshold,
        ),
    }


def _alert_ticket_id(kind: str, threshold: F.Column) -> F.Column:
    """The ticket of one day and threshold."""
    return ticket_id_for(F.concat_ws(":", F.lit(kind), F.col("day").cast("string"), threshold.cast("string")))


def spike_tickets(decisions: DataFrame, kind: str) -> DataFrame:
    """Open high-priority tickets for the detected days of a decision frame."""
    hits = decisions.where("incident_detected")
    text = _spike_ticket(F.col("day"), F.col("failed_count"), F.col("threshold"))
    return hits.select(
        _alert_ticket_id(kind, F.col("threshold")).alias("ticket_id"),
        text["title"].alias("title"),
        F.lit("high").alias("priority"),
        text["description"].alias("description"),
        F.lit("open").alias("status"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("created_at"),
    )


# ---------------------------------------------------------------------------------------
# Spike detection


def spike_detection(current: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per day with payments: failed count and whether it reaches ``threshold``."""
    counts = failed_counts(current, payment_days(current))
    return counts.withColumn("incident_detected", F.col("failed_count") >= F.lit(threshold))


def spike_detection_job(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Detect spikes on every day and open one ticket per hit day (no workflow run)."""
    decisions = spike_detection(load_current(spark, folder), threshold)
    out = job_dir(spark, "spike_detection", folder)
    decisions.write.mode("overwrite").parquet(f"{out}/decisions/threshold={threshold}")
    decisions = spark.read.parquet(f"{out}/decisions/threshold={threshold}")
    tickets = spike_tickets(decisions.withColumn("threshold", F.lit(threshold)), "spike")
    append_new_tickets(tickets, f"{out}/tickets")
    return decisions.select("day", "failed_count", "incident_detected")


def spike_evidence(current: DataFrame, decisions: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The failed payments behind every detected spike, with the ticket opened for their day."""
    spikes = decisions.where("incident_detected").select(
        "day", _alert_ticket_id("spike", F.lit(threshold)).alias("ticket_id"), "failed_count"
    )
    return failed_transactions(current).join(spikes, "day").select("day", "ticket_id", "failed_count", *EXPORT_COLUMNS)


def spike_evidence_job(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Detect spikes, open their tickets once, and return the payments behind them."""
    decisions = spike_detection_job(spark, folder, threshold)
    return spike_evidence(load_current(spark, folder), decisions, threshold)


# ---------------------------------------------------------------------------------------
# Tracked runs


def _runs_for(days: DataFrame, name: str, key: F.Column) -> DataFrame:
    return days.select(
        "day",
        workflow_id_for(F.col("day"), F.concat_ws(":", F.lit(name), key)).alias("workflow_id"),
        F.lit(name).alias("workflow_name"),
        F.current_timestamp().alias("started_at"),
        F.lit(RUN_ROLE).alias("triggered_by_role"),
    )


def _finish(runs: DataFrame, status: F.Column, summary: F.Column, store: str) -> None:
    finish_runs(
        runs.select(
            "workflow_id",
            "workflow_name",
            status.alias("status"),
            F.current_timestamp().alias("at"),
            "triggered_by_role",
            summary.alias("summary"),
        ),
        store,
    )


def _tracked(spark, folder, runs: DataFrame, work, status: F.Column, summary: F.Column) -> None:
    """Record ``started``, run ``work``; record ``failed`` and re-raise if it fails.

    ``work`` may return a DataFrame by ``day`` with columns that ``status`` and ``summary`` use.
    """
    store = run_store(spark, folder)
    append_new_runs(runs, store, again=True)
    try:
        outcome = work()
    except Exception:
        _finish(runs, F.lit("failed"), F.lit("The run stopped on an error."), store)
        raise
    _finish(runs if outcome is None else runs.join(outcome, "day"), status, summary, store)


# ---------------------------------------------------------------------------------------
# Daily operations report


def daily_ops_report(current: DataFrame, days: DataFrame) -> DataFrame:
    """One report row per requested day: status summary, failed count and failed rows."""
    dayed = with_day(current).where(F.col("day").isNotNull()).join(days, "day", "left_semi")
    summary = (
        dayed.groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("total_count"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"))
        .groupBy("day")
        .agg(F.sort_array(F.collect_list(F.struct("status", "total_count", "total_amount"))).alias("summary"))
    )
    report_id = F.concat(
        F.lit("REPORT-"),
        F.date_format("day", "yyyyMMdd"),
        F.lit("-"),
        F.upper(F.substring(F.sha2(F.concat(F.lit("daily_ops_report:"), F.col("day").cast("string")), 256), 1, 16)),
    )
    empty_summary = F.array().cast(SUMMARY_TYPE)
    empty_failed = F.array().cast(FAILED_ROWS_TYPE)
    return (
        failed_counts(current, days)
        .join(summary, "day", "left")
        .join(_failed_array(current, days), "day", "left")
        .select(
            "day",
            report_id.alias("report_id"),
            F.coalesce("summary", empty_summary).alias("summary"),
            F.col("failed_count").alias("failed_transaction_count"),
            F.coalesce("failed_transactions", empty_failed).alias("failed_transactions"),
        )
    )


def write_reports(reports: DataFrame, path: str) -> None:
    """One JSON document per day under ``path/day=...``; a rerun replaces that day."""
    (
        reports.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("day")
        .json(path)
    )


def daily_ops_report_job(spark: SparkSession, folder: str, days: Iterable | None = None) -> DataFrame:
    """Build, write and track the daily report of every requested day (default: all days)."""
    # Several writes read the current payments: keep them for the length of the job.
    current = load_current(spark, folder).persist()
    try:
        wanted = requested_days(spark, current, days)
        out = job_dir(spark, "daily_ops_report", folder)
        reports = daily_ops_report(current, wanted)
        runs = _runs_for(wanted, "generate_daily_ops_report", F.col("day").cast("string"))
        documents = reports.join(runs.select("day", "workflow_id", "triggered_by_role"), "day").select(
            "report_id",
            "workflow_id",
            F.lit("daily_operations_report").alias("report_type"),
            F.date_format("day", "yyyy-MM-dd").alias("date"),
            F.current_timestamp().alias("generated_at"),
            F.col("triggered_by_role").alias("generated_by_role"),
            F.col("summary").alias("transaction_summary"),
            "failed_transaction_count",
            "failed_transactions",
            F.array(*map(F.lit, REPORT_NOTES)).alias("notes"),
            "day",
        )
        _tracked(
            spark, folder, runs, lambda: write_reports(documents, f"{out}/reports"),
            F.lit("completed"), F.lit("Daily operations report written."),
        )
    finally:
        current.unpersist()
    written = spark.read.schema(
        f"report_id string, transaction_summary {SUMMARY_TYPE}, failed_transaction_count long, "
        f"failed_transactions {FAILED_ROWS_TYPE}, day date"
    ).json(f"{out}/reports")
    return written.join(wanted, "day", "left_semi").select(
        "day",
        "report_id",
        F.col("transaction_summary").alias("summary"),
        "failed_transaction_count",
        "failed_transactions",
    )


# ---------------------------------------------------------------------------------------
# Failed-payment exports


# The header is a row of the data, see ``write_exports``. With any other line end, Spark would
# also change the line feeds within values.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_exports(rows: DataFrame, manifest: DataFrame, out: str, files_per_day: int = 1) -> None:
    """Header-first UTF-8 CSV per day, in one write; a day without rows gets the header alone.

    Spark opens no file for a day without rows. So every file's header is a row that is sorted
    before the payments, which are ordered by transaction id.

    A day is written by one task into one file. Where days are too large for that, more
    ``files_per_day`` spread each of them over as many tasks and files.
    """
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(files_per_day))
    payments = rows.select(
        "day", part.alias("_part"), F.lit(1).alias("_place"), *[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS]
    )
    headers = manifest.select(
        "day",
        F.explode(F.expr(f"sequence(0L, {files_per_day - 1}L)")).alias("_part"),
        F.lit(0).alias("_place"),
        *[F.lit(c).alias(c) for c in EXPORT_COLUMNS],
    )
    # The parts of a day go to tasks next to each other, never two of them to the same one.
    tasks = max(files_per_day, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    task = F.pmod(F.xxhash64("day") % tasks + F.col("_part"), F.lit(tasks)).cast("int")
    (
        payments.unionByName(headers)
        .repartitionById(tasks, task)
        .sortWithinPartitions("day", "_place", "transaction_id")
        .select("day", *EXPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("day")
        .csv(f"{out}/exports")
    )
    # One manifest row per day; a rerun replaces only the days it exported.
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        f"{out}/manifest"
    )


def failed_transactions_export_job(
    spark: SparkSession, folder: str, days: Iterable | None = None, files_per_day: int = 1
) -> DataFrame:
    """Export each requested day's failed payments, record a manifest, track the runs."""
    current = load_current(spark, folder).persist()
    try:
        wanted = requested_days(spark, current, days)
        out = job_dir(spark, "failed_transactions_export", folder)
        counts = failed_counts(current, wanted)
        manifest = counts.select(
            "day",
            F.col("failed_count").alias("rows_exported"),
            F.concat(F.lit(f"{out}/exports/day="), F.col("day").cast("string")).alias("export_path"),
        )
        rows = failed_rows(current, wanted)
        runs = _runs_for(wanted, "export_failed_transactions_csv", F.col("day").cast("string"))
        _tracked(
            spark, folder, runs, lambda: write_exports(rows, manifest, out, files_per_day),
            F.lit("completed"), F.lit("Failed payments exported."),
        )
    finally:
        current.unpersist()
    manifest_schema = "rows_exported long, export_path string, day date"
    return (
        spark.read.schema(manifest_schema).parquet(f"{out}/manifest")
        .join(wanted, "day", "left_semi")
        .select("day", "rows_exported", "export_path")
    )


# ---------------------------------------------------------------------------------------
# Incident workflow


def incident_decisions(current: DataFrame, days: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per requested day: failed count against ``threshold``, run outcome and ticket id."""
    counts = failed_counts(current, days).withColumn("threshold", F.lit(threshold).cast("int"))
    detected = F.col("failed_count") >= F.col("threshold")
    return counts.select(
        "day",
        "threshold",
        "failed_count",
        detected.alias("incident_detected"),
        F.when(detected, "completed").otherwise("no_action_required").alias("run_status"),
        F.when(detected, _alert_ticket_id("incident", F.col("threshold"))).alias("ticket_id"),
    )


def incident_workflow_job(
    spark: SparkSession, folder: str, days: Iterable | None = None, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Decide every requested day; open tickets and write reports for hits; track runs."""
    current = load_current(spark, folder).persist()
    try:
        wanted = requested_days(spark, current, days)
        out = job_dir(spark, "incident_workflow", folder)
        target = f"{out}/decisions/threshold={threshold}"
        runs = _runs_for(
            wanted, "run_failed_transaction_incident_workflow",
            F.concat_ws(":", F.col("day").cast("string"), F.lit(str(threshold))),
        )

        def decided() -> DataFrame:
            stored = spark.read.schema(DECISIONS).parquet(target).join(wanted, "day", "left_semi")
            return stored.withColumn("threshold", F.lit(threshold))

        def work() -> DataFrame:
            incident_decisions(current, wanted, threshold).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("day").parquet(target)
            decisions = decided()
            append_new_tickets(spike_tickets(decisions, "incident"), f"{out}/tickets")
            hits = decisions.where("incident_detected")
            # As stored: a report that is written again names the time at which its ticket was opened.
            opened = spark.read.schema(SUPPORT_TICKETS).parquet(f"{out}/tickets")
            ticket = F.struct("ticket_id", "title", "priority", "status", "created_at")
            report = (
                hits.join(opened.select("ticket_id", ticket.alias("ticket")), "ticket_id")
                .join(_failed_array(current, hits.select("day")), "day", "left")
                .join(runs.select("day", "workflow_id"), "day")
                .select(
                    F.concat(F.lit("INCIDENT-"), F.substring(F.col("ticket_id"), 8, 16)).alias("incident_report_id"),
                    "workflow_id",
                    F.lit("failed_transaction_incident").alias("report_type"),
                    F.date_format("day", "yyyy-MM-dd").alias("date"),
                    F.current_timestamp().alias("generated_at"),
                    F.lit(RUN_ROLE).alias("generated_by_role"),
                    "threshold",
                    "failed_count",
                    "incident_detected",
                    "ticket",
                    F.coalesce("failed_transactions", F.array()).alias("failed_transactions"),
                    recommended_steps(F.col("ticket_id"), F.col("failed_count")).alias("recommended_actions"),
                    "day",
                )
            )
            write_reports(report, f"{out}/reports/threshold={threshold}")
            return decisions.select("day", "run_status", "ticket_id")

        summary = F.when(
            F.col("run_status") == "completed",
            F.concat(F.lit("Incident opened as "), F.col("ticket_id"), F.lit(".")),
        ).otherwise(F.lit("Failed payments stayed below the threshold."))
        _tracked(spark, folder, runs, work, F.col("run_status"), summary)
    finally:
        current.unpersist()
    return decided().select("day", "threshold", "failed_count", "incident_detected", "run_status", "ticket_id")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

SPIKE_DETECTION_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
d AS (SELECT {day_sql('created_at')} AS day, status FROM cur)
SELECT day, CAST(count_if(status = 'failed') AS BIGINT) AS failed_count,
       count_if(status = 'failed') >= 2 AS incident_detected
FROM d WHERE day IS NOT NULL GROUP BY day
"""

SPIKE_EVIDENCE_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
d AS (SELECT {day_sql('created_at')} AS day, * FROM cur WHERE status = 'failed'),
f AS (SELECT *, count(*) OVER (PARTITION BY day) AS failed_count FROM d WHERE day IS NOT NULL)
SELECT day, 'TICKET-' || upper(left(sha256('spike:' || day || ':2'), 16)) AS ticket_id, failed_count,
       transaction_id, customer_id, amount, currency, failure_reason, created_at
FROM f WHERE failed_count >= 2
"""
