"""Tracked workflow runs, stored as an append-only table of run events.

Parquet files cannot be updated in place, so a run's life is recorded as events: one
``started`` event, then one terminal event. A run that is done again is a new attempt with
two events of its own, so a run that failed and then succeeded reads completed. The current
state of every run is the latest event of its latest attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerwatch.session import job_dir

RUN_EVENT_SCHEMA = (
    "workflow_id string, workflow_name string, status string, at timestamp, "
    "triggered_by_role string, summary string, attempt int, step int"
)


def run_store(spark: SparkSession, folder: str) -> str:
    """The run-event table shared by the jobs over one input folder."""
    return job_dir(spark, "workflow_runs", folder)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(RUN_EVENT_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _append(events: DataFrame, path: str) -> None:
    events.select(*[c.split()[0] for c in RUN_EVENT_SCHEMA.split(", ")]).write.mode("append").parquet(path)


def _with_latest(runs: DataFrame, path: str) -> DataFrame:
    """``runs`` with ``_done``: the number of their latest attempt and its latest step, if any."""
    stored = _existing(runs.sparkSession, path)
    if stored is None:
        stored = runs.sparkSession.createDataFrame([], RUN_EVENT_SCHEMA)
    latest = stored.groupBy("workflow_id").agg(F.max(F.struct("attempt", "step")).alias("_done"))
    return runs.join(latest, "workflow_id", "left")


def append_new_runs(runs: DataFrame, path: str, again: bool = False) -> None:
    """Record ``started`` runs (``workflow_id, workflow_name, started_at, triggered_by_role``).

    Runs that are stored already are left as they are; with ``again``, those that have ended
    start their next attempt.
    """
    new = F.col("_done").isNull()
    if again:
        new |= F.col("_done.step") == 1
    _append(
        _with_latest(runs, path)
        .where(new)
        .select(
            "workflow_id",
            "workflow_name",
            F.lit("started").alias("status"),
            F.col("started_at").alias("at"),
            "triggered_by_role",
            F.lit(None).cast("string").alias("summary"),
            (F.coalesce("_done.attempt", F.lit(0)) + 1).alias("attempt"),
            F.lit(0).alias("step"),
        ),
        path,
    )


def finish_runs(runs: DataFrame, path: str) -> None:
    """End the open attempts (``workflow_id, workflow_name, status, at, triggered_by_role, summary``)."""
    open_runs = _with_latest(runs, path).where("_done.step = 0")
    _append(open_runs.withColumn("attempt", F.col("_done.attempt")).withColumn("step", F.lit(1)), path)


def current_runs(spark: SparkSession, path: str) -> DataFrame:
    """The latest state of every recorded run, in the run table's columns."""
    stored = _existing(spark, path)
    if stored is None:
        stored = spark.createDataFrame([], RUN_EVENT_SCHEMA)
    latest = stored.groupBy("workflow_id").agg(
        F.max(F.struct("attempt", "step", "at", "status", "summary", "workflow_name", "triggered_by_role")).alias("_e"),
        F.max(F.when(F.col("step") == 0, F.struct("attempt", "at"))).alias("_s"),
    )
    return latest.select(
        "workflow_id",
        F.col("_e.workflow_name").alias("workflow_name"),
        F.col("_e.status").alias("status"),
        F.col("_s.at").alias("started_at"),
        F.when(F.col("_e.step") == 1, F.col("_e.at")).alias("completed_at"),
        F.col("_e.triggered_by_role").alias("triggered_by_role"),
        F.col("_e.summary").alias("summary"),
    )
