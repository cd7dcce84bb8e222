"""The payment feed as a stream: keyed snapshot, live daily summary and spike alerts.

One streaming query serves three views. Each micro-batch is merged into what the batches
before it left:

* The batch's deliveries are reduced to one row per ``transaction_id``, and compared with
  the rows that the snapshot holds for these ids. Newer ones go to a change log
  partitioned by batch id; the snapshot is the latest change per id, read from a compacted
  base plus the batches after it. Repeated and outdated deliveries leave no trace.
  Both are divided by a hash of the id, and a batch reads only the parts of its payments.
* Old -/new + contributions of the changed payments are folded into a small versioned
  per-day, per-status summary.
* A ticket is opened the first time a day's failed count reaches the threshold.

What was current before a batch is decided by batch ids, never by a clock, and every write
is keyed by the batch id, so a replayed batch rewrites the same output. No watermark drops
rows: late deliveries land in their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import parse_time
from ledgerwatch.operators.payments import MONEY, PAYMENT_COLUMNS, current_payments
from ledgerwatch.operators.tickets import append_new_tickets
from ledgerwatch.operators.payments import TRANSACTION_SUMMARY_SQL
from ledgerwatch.operators.tables import UPSERT_BY_KEY_SQL
from ledgerwatch.plans.pipelines import DEFAULT_THRESHOLD, SPIKE_DETECTION_SQL, spike_tickets
from ledgerwatch.session import job_dir, prepare
from ledgerwatch.sources.tables import PAYMENTS, stream_path
from ledgerwatch.streaming.common import (
    COMPACT_AFTER_BATCHES,
    compact_log,
    read_or_empty,
    read_stream,
    run_until_caught_up,
    state_from_log,
    write_batch,
)

SUMMARY_SCHEMA = "day date, status string, total_count long, total_amount decimal(38,2)"
# The snapshot is stored in this many parts. A stored snapshot keeps the number it began with.
SNAPSHOT_PARTS = 64
CHANGE_SCHEMA = PAYMENTS + ", part int"
# Which of two deliveries is the later one, as in ``current_payments``.
_ORDER = ["loaded_at", "customer_id", "amount", "currency", "status", "failure_reason", "created_at"]


def snapshot_part() -> Column:
    """The part of the snapshot that holds a payment."""
    return F.pmod(F.xxhash64("transaction_id"), F.lit(SNAPSHOT_PARTS)).cast("int")


def changed_payments(delivered: DataFrame, out: str, batch_id: int) -> DataFrame:
    """``transaction_id, new, old``: payments for which a batch brings a later row than is stored.

    ``old`` is the stored row before the batch, null for a new payment.
    """
    latest = _latest_rows(delivered)
    ids = latest.select("transaction_id")
    # Spark reads the files of these parts alone; there are at most SNAPSHOT_PARTS of them.
    parts = [r.part for r in delivered.select(snapshot_part().alias("part")).distinct().collect()]
    stored = state_from_log(
        delivered.sparkSession,
        out,
        CHANGE_SCHEMA,
        lambda log: _latest_rows(log.where(F.col("part").isin(parts)).join(ids, "transaction_id", "left_semi")),
        through_batch=batch_id - 1,
    )
    row = F.struct(*_ORDER, F.to_date(parse_time("created_at")).alias("day"))
    return (
        latest.select("transaction_id", row.alias("new"))
        .join(stored.select("transaction_id", row.alias("old")), "transaction_id", "left")
        .where("old IS NULL OR new > old")
    )


def _latest_version(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    versions = read_or_empty(spark, path, schema + ", batch_id long").where(F.col("batch_id") < before)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def apply_changes(delivered: DataFrame, batch_id: int, out: str, threshold: int) -> None:
    """``foreachBatch`` sink: change log, summary version and alerts for one batch."""
    spark = delivered.sparkSession
    changes = changed_payments(delivered, out, batch_id).persist()
    new, old = F.col("new"), F.col("old")
    rows = changes.select("transaction_id", *[new[c].alias(c) for c in _ORDER])
    write_batch(_in_parts(rows), f"{out}/changes", batch_id, by=("part",))

    def contribution(row: Column, sign: int) -> DataFrame:
        return changes.where(row.isNotNull() & row["day"].isNotNull()).select(
            row["day"].alias("day"), row["status"].alias("status"), F.lit(sign).alias("n"),
            (row["amount"] * sign).cast(MONEY).alias("a"),
        )

    previous = _latest_version(spark, f"{out}/summary", SUMMARY_SCHEMA, batch_id).select(
        "day", "status", F.col("total_count").alias("n"), F.col("total_amount").alias("a")
    )
    # Null amounts count as 0, as in the batch summary.
    summary = (
        previous.unionByName(contribution(new, 1)).unionByName(contribution(old, -1))
        .groupBy("day", "status")
        .agg(F.sum("n").cast("long").alias("total_count"), F.coalesce(F.sum("a"), F.lit(0)).cast(MONEY).alias("total_amount"))
        .where("total_count > 0")
    )
    write_batch(summary, f"{out}/summary", batch_id)
    current = spark.read.schema(SUMMARY_SCHEMA + ", batch_id long").parquet(f"{out}/summary").where(
        F.col("batch_id") == batch_id
    )
    alerts = spike_tickets(spike_view(current, threshold).withColumn("threshold", F.lit(threshold)), "spike")
    append_new_tickets(alerts, f"{out}/tickets")
    changes.unpersist()


def spike_view(summary: DataFrame, threshold: int) -> DataFrame:
    """Per day in the summary: exact-``failed`` count and whether it reaches ``threshold``."""
    per_day = summary.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("total_count"))), F.lit(0)).cast("long").alias("failed_count")
    )
    return per_day.withColumn("incident_detected", F.col("failed_count") >= F.lit(threshold))


def run_payment_stream(
    spark: SparkSession, source: str, out: str, threshold: int = DEFAULT_THRESHOLD, files_per_batch: int | None = None
) -> None:
    """Process the payment files available under ``source``; resumable from ``out``."""
    prepare(spark)
    writer = read_stream(spark, source, "payments", files_per_batch).writeStream.foreachBatch(
        lambda df, bid: apply_changes(df, bid, out, threshold)
    )
    run_until_caught_up(writer, f"{out}/checkpoint")


def summary_now(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed per-day, per-status summary."""
    return _latest_version(spark, f"{out}/summary", SUMMARY_SCHEMA, 1 << 62)


def _latest_rows(changes: DataFrame) -> DataFrame:
    return current_payments(changes).select(*PAYMENT_COLUMNS)


def _in_parts(rows: DataFrame) -> DataFrame:
    """Rows with their ``part``, dealt out so that a small part is one file and a large one a few."""
    return rows.withColumn("part", snapshot_part()).hint("rebalance", "part")


def compact_snapshot(spark: SparkSession, out: str, after_batches: int = COMPACT_AFTER_BATCHES):
    """Fold the change log into a base of one row per payment once enough batches have landed."""
    return compact_log(spark, out, CHANGE_SCHEMA, lambda log: _in_parts(_latest_rows(log)), after_batches, by=("part",))


def snapshot_now(spark: SparkSession, out: str) -> DataFrame:
    """The keyed snapshot: the latest change of every transaction id."""
    return state_from_log(spark, out, CHANGE_SCHEMA, _latest_rows)


# ---------------------------------------------------------------------------------------
# Jobs


def _stream_dir(spark: SparkSession, folder: str, threshold: int) -> str:
    return f"{job_dir(spark, 'payment_stream', folder)}/threshold={threshold}"


def _run(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> str:
    out = _stream_dir(spark, folder, threshold)
    run_payment_stream(spark, stream_path(folder, "payments"), out, threshold)
    compact_snapshot(spark, out)
    return out


def payment_summary_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary_now(spark, _run(spark, folder))


def payments_upsert_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_now(spark, _run(spark, folder))


def failed_spike_stream_job(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return spike_view(summary_now(spark, _run(spark, folder, threshold)), threshold)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state of each stream equals its batch counterpart.

PAYMENT_SUMMARY_STREAM_SQL = TRANSACTION_SUMMARY_SQL
PAYMENTS_UPSERT_STREAM_SQL = UPSERT_BY_KEY_SQL
FAILED_SPIKE_STREAM_SQL = SPIKE_DETECTION_SQL
