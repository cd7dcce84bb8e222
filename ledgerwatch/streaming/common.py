"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerwatch.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` (a file, folder or glob) with the table's schema.

    Files are taken oldest first; ``files_per_batch`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; the session's own setting comes back after."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint`` next time)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output under ``batch_id=N``; a replay of N replaces it.

    Columns named by ``by`` become folders below that.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *by)
        .parquet(path)
    )


# A change log is folded into a compacted base once this many micro-batches have landed
# after the newest base, so reading the current state never rescans the whole history.
COMPACT_AFTER_BATCHES = 50


def _max_long(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def _newest_base(spark: SparkSession, out: str, through_batch: int | None = None):
    """The batch id covered by the newest complete base (marked only after it is written)."""
    marks = read_or_empty(spark, f"{out}/compaction_marks", "upto_batch long")
    if through_batch is not None:
        marks = marks.where(F.col("upto_batch") <= through_batch)
    return _max_long(marks, "upto_batch")


def state_from_log(
    spark: SparkSession,
    out: str,
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
    through_batch: int | None = None,
) -> DataFrame:
    """Current state of a keyed change log: ``reduce`` over the newest base and later changes.

    ``out/changes`` holds the log (partitioned by ``batch_id``), ``out/compacted`` the bases
    (partitioned by ``upto_batch``, each the reduced state of every batch up to it) and
    ``out/compaction_marks`` one row per finished base.
    ``reduce`` must keep the latest row per key, so reducing a base together with the
    changes after it equals reducing the whole log. ``through_batch`` gives the state after
    that batch, whatever has been written since.
    """
    upto = _newest_base(spark, out, through_batch)
    changes = read_or_empty(spark, f"{out}/changes", schema + ", batch_id long")
    if through_batch is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(through_batch))
    if upto is None:
        return reduce(changes.drop("batch_id"))
    bases = read_or_empty(spark, f"{out}/compacted", schema + ", upto_batch long")
    base = bases.where(F.col("upto_batch") == F.lit(upto)).drop("upto_batch")
    newer = changes.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    return reduce(base.unionByName(newer))


def compact_log(
    spark: SparkSession,
    out: str,
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
    after_batches: int = COMPACT_AFTER_BATCHES,
    by: tuple[str, ...] = (),
) -> int | None:
    """Write a new base when ``after_batches`` or more batches follow the newest one.

    Returns the batch id the new base covers, or None when none was due. Bases and the log
    are only ever added to; older log partitions can be expired by the storage's own
    retention once a newer base covers them. A rerun rewrites the same base. Columns named by
    ``by`` become folders of the base, as in the log.
    """
    last = _max_long(read_or_empty(spark, f"{out}/changes", schema + ", batch_id long"), "batch_id")
    if last is None:
        return None
    upto = _newest_base(spark, out)
    if last - (-1 if upto is None else upto) < after_batches:
        return None
    # Only the batches the base will cover, so a batch landing meanwhile is never half-read.
    state = state_from_log(spark, out, schema, reduce, through_batch=last)
    (
        state.withColumn("upto_batch", F.lit(last).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto_batch", *by)
        .parquet(f"{out}/compacted")
    )
    spark.createDataFrame([(last,)], "upto_batch long").write.mode("append").parquet(f"{out}/compaction_marks")
    return last
