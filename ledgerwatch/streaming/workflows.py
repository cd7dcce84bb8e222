"""Workflow status updates as a stream, applied continuously to the run table.

Each micro-batch is checked (invalid status first, then unknown run), and its valid
updates are reduced to the latest per run and appended to a change log under the batch
id. The live run state is the latest valid update per run over the log, applied to the
run table exactly as the batch transition does, so any micro-batch split and any
restart give the same final table. The log is folded into a compacted base from time to
time, so reading the state touches one row per run plus the batches after the base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.workflows import WORKFLOW_TRANSITION_SQL, checked_updates, workflow_transition
from ledgerwatch.session import job_dir, prepare
from ledgerwatch.sources.tables import WORKFLOW_UPDATES, read_table, stream_path
from ledgerwatch.streaming.common import (
    COMPACT_AFTER_BATCHES,
    compact_log,
    read_or_empty,
    read_stream,
    run_until_caught_up,
    state_from_log,
    write_batch,
)


def apply_update_batch(batch: DataFrame, batch_id: int, runs: DataFrame, out: str) -> None:
    checked = checked_updates(batch)
    ids = runs.select("workflow_id").distinct()
    invalid = checked.where(~F.col("_valid")).withColumn("reason", F.lit("invalid_status"))
    valid = checked.where("_valid")
    unknown = valid.join(ids, "workflow_id", "left_anti").withColumn("reason", F.lit("unknown_run"))
    write_batch(invalid.unionByName(unknown).drop("_valid"), f"{out}/rejects", batch_id)
    latest = valid.join(ids, "workflow_id", "left_semi").groupBy("workflow_id").agg(
        F.max(F.struct("ts", "seq", "status", "summary")).alias("_u")
    )
    write_batch(latest.select("workflow_id", "_u.*"), f"{out}/changes", batch_id)


def run_workflow_stream(spark: SparkSession, source: str, runs: DataFrame, out: str, files_per_batch=None) -> None:
    prepare(spark)
    updates = read_stream(spark, source, "workflow_updates", files_per_batch)
    writer = updates.writeStream.foreachBatch(lambda df, bid: apply_update_batch(df, bid, runs, out))
    run_until_caught_up(writer, f"{out}/checkpoint")


def latest_updates(changes: DataFrame) -> DataFrame:
    """The latest logged update per run (greatest ``ts``, then ``seq``)."""
    latest = changes.groupBy("workflow_id").agg(F.max(F.struct("ts", "seq", "status", "summary")).alias("_u"))
    return latest.select("workflow_id", "_u.*")


def compact_updates(spark: SparkSession, out: str, after_batches: int = COMPACT_AFTER_BATCHES):
    """Fold the update log into a base of one row per run once enough batches have landed."""
    return compact_log(spark, out, WORKFLOW_UPDATES, latest_updates, after_batches)


def runs_now(spark: SparkSession, runs: DataFrame, out: str) -> DataFrame:
    changes = state_from_log(spark, out, WORKFLOW_UPDATES, latest_updates)
    return workflow_transition(runs, changes).select("workflow_id", "status", "completed_at", "summary")


def rejects_now(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/rejects", WORKFLOW_UPDATES + ", reason string, batch_id long").drop("batch_id")


def workflow_state_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    runs = read_table(spark, folder, "workflow_runs")
    out = job_dir(spark, "workflow_state_stream", folder)
    run_workflow_stream(spark, stream_path(folder, "workflow_updates"), runs, out)
    compact_updates(spark, out)
    return runs_now(spark, runs, out)


# Reference SQL (DuckDB): the final state equals the batch transition.
WORKFLOW_STATE_STREAM_SQL = f"""
SELECT workflow_id, status, completed_at, summary FROM ({WORKFLOW_TRANSITION_SQL})
"""
