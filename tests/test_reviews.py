"""The payment ledger, spike evidence, the activity feed, and the reviews of stored records."""

import collections
import datetime as dt
import json

import pytest
from ledgerwatch.plans import ledger, overview, pipelines
from ledgerwatch.session import job_dir
from ledgerwatch.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (ledger.ledger_load_job, ledger.LEDGER_LOAD_SQL),
        (pipelines.spike_evidence_job, pipelines.SPIKE_EVIDENCE_SQL),
        (overview.activity_feed_job, overview.ACTIVITY_FEED_SQL),
    ],
)
def test_against_sql(spark, data_root, scale, job, sql):
    assert_same(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


def test_ledger_rerun_replaces_and_keeps_rejects_apart(spark, tiny):
    rows = ledger.ledger_load_job(spark, tiny).count()
    assert ledger.ledger_load_job(spark, tiny).count() == rows
    stored = spark.read.parquet(job_dir(spark, "ledger_load", tiny) + "/ledger")
    assert stored.where("usable != (reject_reason IS NULL)").count() == 0
    assert stored.select("usable").distinct().count() == 2


def test_spike_evidence_names_the_opened_tickets(spark, tiny):
    for _ in range(2):
        named = {r.ticket_id for r in pipelines.spike_evidence_job(spark, tiny).collect()}
    opened = spark.read.parquet(job_dir(spark, "spike_detection", tiny) + "/tickets").collect()
    assert named and sorted(named) == sorted(t.ticket_id for t in opened)
