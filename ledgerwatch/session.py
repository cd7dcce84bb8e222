"""Session settings shared by every job."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_APP_DIR = "ledgerwatch"
# Version of the stored layouts (run events, change logs, streaming state). A change to
# any of them gets a new version, so a new release never resumes from old state.
STORAGE_VERSION = "v6"
# Optional session setting naming a separate set of outputs under the shared folder
# (for example one per environment or per benchmark run); default ``main``.
SCOPE_SETTING = "ledgerwatch.scope"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every day bucket in this library is a UTC day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). On a cluster this must be set to shared storage. Only when Spark runs in
    local mode and nothing is set does this fall back to a fresh local folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    base = tempfile.mkdtemp(prefix="ledgerwatch-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder, so a rerun finds its own outputs."""
    key = hashlib.sha256(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    scope = spark.conf.get(SCOPE_SETTING, "main")
    return f"{shared_root(spark)}/{_APP_DIR}/{STORAGE_VERSION}/{scope}/{job}/{key}"
