"""Workflow runs: headline counts, trend, search, start and status transitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.common import count_where, lower_or_empty, norm_lower, normalized_role, parse_time, strip
from ledgerwatch.functions.sqlparts import day_sql, parse_time_sql, strip_sql
from ledgerwatch.session import job_dir, prepare
from ledgerwatch.sources.tables import read_table

RUN_COLUMNS = [
    "workflow_id",
    "workflow_name",
    "status",
    "started_at",
    "completed_at",
    "triggered_by_role",
    "summary",
]
# Workflow statuses a run may be given; the last three end a run.
RUN_STATUSES = ["started", "completed", "failed", "no_action_required"]
TERMINAL_STATUSES = ["completed", "failed", "no_action_required"]
ACTIVE_STATUSES = ["started", "running", "pending", "queued"]
# Tools that run as tracked workflows.
WORKFLOW_TOOLS = [
    "export_failed_transactions_csv",
    "generate_daily_ops_report",
    "run_failed_transaction_incident_workflow",
]


def workflow_id_for(ts, key) -> F.Column:
    """``WF-yyyyMMdd-`` and 16 hex digits hashed from a business key (stable on rerun)."""
    return F.concat(
        F.lit("WF-"),
        F.date_format(ts, "yyyyMMdd"),
        F.lit("-"),
        F.upper(F.substring(F.sha2(key.cast("string"), 256), 1, 16)),
    )


def _newest_first():
    return [F.col("_started").desc_nulls_last(), F.col("workflow_id").desc()]


def workflow_kpis(runs: DataFrame) -> DataFrame:
    """One row: runs by state (lower-cased status, no trimming)."""
    status = lower_or_empty("status")
    return runs.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(status == "completed").alias("completed"),
        count_where(status == "failed").alias("failed"),
        count_where(status == "no_action_required").alias("no_action_required"),
        count_where(status.isin(ACTIVE_STATUSES)).alias("active"),
    )


def workflow_trend(runs: DataFrame) -> DataFrame:
    """Runs started per UTC day; runs whose start does not parse are left out."""
    return (
        runs.withColumn("day", F.to_date(parse_time("started_at")))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("runs"))
        .orderBy("day")
    )


def workflow_durations(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per workflow name (trimmed): completed runs and their median and p95 run time.

    A run counts when its status, trimmed and lower-cased, is ``completed`` and both its
    start and completion times parse. Runs completed before they started are counted in
    ``out_of_order_runs`` and left out of the timings. Times are in seconds.

    ``percentile_approx`` keeps a bounded, mergeable sketch per name, so the partial
    aggregate runs before the shuffle and a name holding most of the runs needs no
    per-name sort; each answer is an actual run time whose rank is within
    ``n / accuracy`` of the exact rank (exact while a name has fewer than ``accuracy`` runs).
    """
    started, completed = parse_time("started_at"), parse_time("completed_at")
    seconds = (F.unix_micros(completed) - F.unix_micros(started)) / F.lit(1_000_000.0)
    done = runs.where((norm_lower("status") == "completed") & started.isNotNull() & completed.isNotNull())
    timed = done.select(strip("workflow_name").alias("workflow_name"), seconds.alias("_s"))
    in_order = F.when(F.col("_s") >= 0, F.col("_s"))
    pct = F.percentile_approx(in_order, [0.5, 0.95], accuracy)
    return timed.groupBy("workflow_name").agg(
        count_where(F.col("_s") >= 0).alias("completed_runs"),
        count_where(F.col("_s") < 0).alias("out_of_order_runs"),
        pct.alias("_p"),
    ).select(
        "workflow_name",
        "completed_runs",
        "out_of_order_runs",
        F.col("_p")[0].alias("median_seconds"),
        F.col("_p")[1].alias("p95_seconds"),
    )


def workflow_search(
    runs: DataFrame,
    workflow_name: str | None = None,
    status: str | None = None,
    triggered_by_role: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """The ``limit`` newest runs matching the exact filters, newest first."""
    rows = runs
    for column, value in (("workflow_name", workflow_name), ("status", status), ("triggered_by_role", triggered_by_role)):
        if value is not None:
            rows = rows.where(F.col(column) == value)
    top = rows.withColumn("_started", parse_time("started_at")).orderBy(*_newest_first()).limit(limit)
    return top.select(*RUN_COLUMNS)


def recent_workflow_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest runs by start time, ranked from 1."""
    top = runs.withColumn("_started", parse_time("started_at")).orderBy(*_newest_first()).limit(limit)
    rank = F.row_number().over(Window.orderBy(*_newest_first())).cast("int")
    return top.select(rank.alias("rank"), *RUN_COLUMNS).orderBy("rank")


def workflow_filter(
    runs: DataFrame,
    names: Iterable[str] = (),
    statuses: Iterable[str] = (),
    roles: Iterable[str] = (),
) -> DataFrame:
    """Runs whose name, status and role are in the lists (an empty list keeps all)."""
    rows = runs
    for column, values in (("workflow_name", names), ("status", statuses), ("triggered_by_role", roles)):
        values = list(values)
        if values:
            rows = rows.where(F.col(column).isin(values))
    return rows.select(*RUN_COLUMNS)


def checked_updates(updates: DataFrame) -> DataFrame:
    """Updates with the status trimmed and lower-cased, and ``_valid`` for a known status."""
    status = norm_lower("status")
    return updates.withColumn("status", status).withColumn(
        "_valid", F.coalesce(status.isin(RUN_STATUSES), F.lit(False))
    )


def workflow_transition(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest valid update of each run (greatest ``ts``, then ``seq``).

    It sets status and summary, and ``completed_at`` to the update time for a terminal
    status (null otherwise). Runs without valid updates keep their columns, with
    ``completed_at`` read as a timestamp. Any order of statuses is allowed.
    """
    valid = checked_updates(updates).where("_valid")
    latest = valid.groupBy("workflow_id").agg(
        F.max(F.struct("ts", "seq", "status", "summary")).alias("_u")
    )
    joined = runs.join(latest, "workflow_id", "left")
    has = F.col("_u").isNotNull()
    new_status = F.col("_u.status")
    completed = F.when(new_status.isin(TERMINAL_STATUSES), F.col("_u.ts"))
    return joined.select(
        "workflow_id",
        "workflow_name",
        F.when(has, new_status).otherwise(F.col("status")).alias("status"),
        "started_at",
        F.when(has, completed).otherwise(parse_time("completed_at")).alias("completed_at"),
        "triggered_by_role",
        F.when(has, F.col("_u.summary")).otherwise(F.col("summary")).alias("summary"),
    )


def rejected_updates(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates that are not applied: an invalid status first, then an unknown run."""
    checked = checked_updates(updates)
    invalid = checked.where(~F.col("_valid")).withColumn("reason", F.lit("invalid_status"))
    unknown = (
        checked.where("_valid")
        .join(runs.select("workflow_id"), "workflow_id", "left_anti")
        .withColumn("reason", F.lit("unknown_run"))
    )
    return invalid.unionByName(unknown).drop("_valid")


def workflow_start(requests: DataFrame) -> DataFrame:
    """One ``started`` run per distinct workflow request, with a stable id."""
    calls = requests.where(F.col("tool_name").isin(WORKFLOW_TOOLS)).dropDuplicates(["seq"])
    return calls.select(
        "seq",
        workflow_id_for(F.col("ts"), F.concat(F.lit("request:"), F.col("seq"))).alias("workflow_id"),
        F.col("tool_name").alias("workflow_name"),
        F.lit("started").alias("status"),
        F.col("ts").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        normalized_role("role").alias("triggered_by_role"),
    )


# ---------------------------------------------------------------------------------------
# Jobs


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "workflow_runs")


def workflow_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return workflow_kpis(_runs(spark, folder))


def workflow_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return workflow_trend(_runs(spark, folder))


def workflow_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return workflow_durations(_runs(spark, folder))


def workflow_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return workflow_search(_runs(spark, folder))


def recent_workflow_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_workflow_runs(_runs(spark, folder))


def workflow_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return workflow_filter(_runs(spark, folder))


def rejects_path(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, "workflow_transition", folder) + "/rejects"


def workflow_transition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the status updates; those that can't be applied are written with their reason."""
    runs, updates = _runs(spark, folder), read_table(spark, folder, "workflow_updates")
    rejected_updates(runs, updates).write.mode("overwrite").parquet(rejects_path(spark, folder))
    return workflow_transition(runs, updates)


def workflow_start_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open runs for every workflow request and append the new ones to the run table once."""
    from ledgerwatch.plans.tracking import append_new_runs, run_store

    prepare(spark)
    started = workflow_start(read_table(spark, folder, "requests"))
    append_new_runs(started.drop("seq"), run_store(spark, folder))
    return started


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_RUNS = f"r AS (SELECT *, {parse_time_sql('started_at')} AS st FROM workflow_runs)"

WORKFLOW_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(lower(coalesce(status, '')) = 'completed') AS BIGINT) AS completed,
  CAST(count_if(lower(coalesce(status, '')) = 'failed') AS BIGINT) AS failed,
  CAST(count_if(lower(coalesce(status, '')) = 'no_action_required') AS BIGINT) AS no_action_required,
  CAST(count_if(lower(coalesce(status, '')) IN ('started', 'running', 'pending', 'queued')) AS BIGINT) AS active
FROM workflow_runs
"""

WORKFLOW_TREND_SQL = f"""
SELECT day, CAST(count(*) AS BIGINT) AS runs
FROM (SELECT {day_sql('started_at')} AS day FROM workflow_runs) WHERE day IS NOT NULL
GROUP BY day ORDER BY day
"""

WORKFLOW_SEARCH_SQL = f"""
WITH {_RUNS}
SELECT workflow_id, workflow_name, status, started_at, completed_at, triggered_by_role, summary
FROM r ORDER BY st DESC NULLS LAST, workflow_id DESC LIMIT 10
"""

RECENT_WORKFLOW_RUNS_SQL = f"""
WITH {_RUNS}
SELECT CAST(row_number() OVER (ORDER BY st DESC NULLS LAST, workflow_id DESC) AS INTEGER) AS rank,
       workflow_id, workflow_name, status, started_at, completed_at, triggered_by_role, summary
FROM r ORDER BY st DESC NULLS LAST, workflow_id DESC LIMIT 10
"""

WORKFLOW_FILTER_SQL = """
SELECT workflow_id, workflow_name, status, started_at, completed_at, triggered_by_role, summary
FROM workflow_runs
"""

WORKFLOW_TRANSITION_SQL = f"""
WITH u AS (
  SELECT workflow_id, ts, seq, lower(trim(status)) AS status, summary FROM workflow_updates
  WHERE lower(trim(status)) IN ('started', 'completed', 'failed', 'no_action_required')),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY ts DESC, seq DESC) = 1)
SELECT r.workflow_id, r.workflow_name,
  CASE WHEN l.workflow_id IS NULL THEN r.status ELSE l.status END AS status,
  r.started_at,
  CASE WHEN l.workflow_id IS NULL THEN CAST({parse_time_sql('r.completed_at')} AS TIMESTAMP)
       WHEN l.status IN ('completed', 'failed', 'no_action_required') THEN CAST(l.ts AS TIMESTAMP) END AS completed_at,
  r.triggered_by_role,
  CASE WHEN l.workflow_id IS NULL THEN r.summary ELSE l.summary END AS summary
FROM workflow_runs r LEFT JOIN latest l ON r.workflow_id = l.workflow_id
"""
