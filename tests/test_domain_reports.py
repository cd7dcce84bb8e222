"""Risk exposure by customer risk level, workflow run times and the ticket backlog."""

import math

import pytest

from ledgerwatch.operators import customers as C
from ledgerwatch.operators import tickets as T
from ledgerwatch.operators import workflows as W
from tests.oracle import assert_same

CASES = [
    (C.customer_risk_exposure_job, C.CUSTOMER_RISK_EXPOSURE_SQL),
    (T.ticket_backlog_trend_job, T.TICKET_BACKLOG_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_risk_exposure_small(spark):
    customers = spark.createDataFrame(
        [("CUST001", " High "), ("CUST002", "low"), ("CUST003", None), ("CUST004", "  "), ("CUST002", "medium")],
        "customer_id string, risk_level string",
    )
    payments = spark.createDataFrame(
        [
            ("T1", "CUST001", "10.00", "failed"),
            ("T2", "CUST001", "5.50", " FAILED "),
            ("T3", "CUST002", "1.00", "successful"),
            ("T4", "cust002", "7.00", "failed"),  # lower-cased id: no customer row matches
            ("T5", None, "2.00", "failed"),
            ("T6", "CUST003", None, "failed"),
        ],
        "transaction_id string, customer_id string, amount string, status string",
    ).selectExpr("transaction_id", "customer_id", "CAST(amount AS decimal(18,2)) AS amount", "status")
    got = {
        (r.risk_level, r.customer_known): (r.customers, r.failed_payments, float(r.failed_amount))
        for r in C.customer_risk_exposure(customers, payments).collect()
    }
    assert got == {
        ("high", True): (1, 2, 15.5),
        ("low", True): (1, 0, 0.0),  # CUST002 is listed twice and takes "low"
        (None, True): (2, 1, 0.0),  # no level and a blank level; CUST003's failure has no amount
        (None, False): (0, 2, 9.0),
    }


def _rank_ok(values, got, q, accuracy=10000):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, abs_tol=1e-9)]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= max(1, n / accuracy) + 1


def test_workflow_durations_small(spark):
    runs = spark.createDataFrame(
        [
            ("WF-1", " nightly ", "completed", "2026-06-01T10:00:00", "2026-06-01T10:00:30"),
            ("WF-2", "nightly", "Completed ", "2026-06-01 10:00:00", "2026-06-01T10:01:00+00:00"),
            ("WF-3", "nightly", "completed", "2026-06-01T10:00:00", "2026-06-01T09:59:00"),  # ends before it starts
            ("WF-4", "nightly", "completed", "junk", "2026-06-01T10:00:00"),
            ("WF-5", "nightly", "failed", "2026-06-01T10:00:00", "2026-06-01T10:05:00"),
            ("WF-6", "backfill", "completed", "2026-06-01T12:00:00+02:00", "2026-06-01T10:02:00Z"),
        ],
        "workflow_id string, workflow_name string, status string, started_at string, completed_at string",
    )
    got = {r.workflow_name: r for r in W.workflow_durations(runs).collect()}
    assert set(got) == {"nightly"}  # "Z" is not an accepted offset, so WF-6 has no completion time
    row = got["nightly"]
    assert (row.completed_runs, row.out_of_order_runs) == (2, 1)
    assert (row.median_seconds, row.p95_seconds) == (30.0, 60.0)


def test_workflow_durations_against_plain_python(spark, sf):
    import datetime as dt
    import re

    from ledgerwatch.sources.tables import read_table

    runs = read_table(spark, sf, "workflow_runs")
    got = {r.workflow_name: r for r in W.workflow_durations(runs).collect()}
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:\d{2})?)?$")

    def parse(text):
        if text is None or not pattern.match(text):
            return None
        try:
            value = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)

    want = {}
    for r in runs.collect():
        start, end = parse(r.started_at), parse(r.completed_at)
        if (r.status or "").strip().lower() != "completed" or start is None or end is None:
            continue
        want.setdefault(r.workflow_name.strip(), []).append((end - start).total_seconds())
    assert set(got) == set(want)
    for name, secs in want.items():
        ordered = [s for s in secs if s >= 0]
        assert got[name].completed_runs == len(ordered)
        assert got[name].out_of_order_runs == len(secs) - len(ordered)
        if ordered:
            assert _rank_ok(ordered, got[name].median_seconds, 0.5)
            assert _rank_ok(ordered, got[name].p95_seconds, 0.95)


def test_ticket_backlog_small(spark):
    tickets = spark.createDataFrame(
        [
            ("2026-06-01T08:00:00", " HIGH", "open"),
            ("2026-06-01T23:30:00-02:00", "high", "closed"),  # 01:30 UTC on the next day
            ("2026-06-01", "high", "OPEN "),
            ("2026-02-30T10:00:00", "low", "open"),  # impossible date: no day
            ("2026-06-01", "", "pending"),
        ],
        "created_at string, priority string, status string",
    )
    got = {(str(r.day), r.priority): (r.opened, r.still_open) for r in T.ticket_backlog_trend(tickets).collect()}
    assert got == {("2026-06-01", "high"): (2, 2), ("2026-06-02", "high"): (1, 0), ("2026-06-01", None): (1, 0)}


def test_workflow_durations_only_out_of_order(spark):
    runs = spark.createDataFrame(
        [("WF-1", "recon", "completed", "2026-06-01T10:00:00", "2026-06-01T09:00:00")],
        "workflow_id string, workflow_name string, status string, started_at string, completed_at string",
    )
    (row,) = W.workflow_durations(runs).collect()
    assert (row.workflow_name, row.completed_runs, row.out_of_order_runs) == ("recon", 0, 1)
    assert row.median_seconds is None and row.p95_seconds is None
