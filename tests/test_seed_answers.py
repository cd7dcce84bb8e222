import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerwatch.operators import customers as C
from ledgerwatch.operators import payments as P
from ledgerwatch.plans import pipelines as PL
from ledgerwatch.session import job_dir
from tests.seed import write_seed

D4, D5, D6 = dt.date(2026, 6, 4), dt.date(2026, 6, 5), dt.date(2026, 6, 6)


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_seed(spark, str(tmp_path_factory.mktemp("seed")))


def test_summary(spark, seed):
    got = {(r.day, r.status): (r.total_count, r.total_amount) for r in P.transaction_summary_job(spark, seed).collect()}
    assert got == {
        (D4, "successful"): (3, Decimal("1038.25")),
        (D4, "failed"): (1, Decimal("10.00")),
        (D4, "pending"): (1, Decimal("8.00")),
        (D5, "successful"): (2, Decimal("175.00")),
        (D5, "pending"): (1, Decimal("40.00")),
        (D5, "failed"): (4, Decimal("93.25")),
    }


def test_kpis_and_trends(spark, seed):
    k = P.transaction_kpis_job(spark, seed).first()
    assert (k.total, k.successful, k.failed, k.pending) == (12, 5, 5, 2)
    assert (k.total_amount, k.cleared_pct, k.exception_pct) == (Decimal("1364.50"), 41.7, 41.7)
    trend = [(r.day, r.total, r.failed_pct) for r in P.failed_rate_trend_job(spark, seed).collect()]
    assert trend == [(D4, 5, 20.0), (D5, 7, 57.1)]


def test_latest_payment_ties(spark, seed):
    got = {r.customer_id: (r.transaction_id, r.status) for r in C.customer_payment_status_job(spark, seed).collect()}
    assert got["CUST101"] == ("PAY-B", "failed")
    assert [got[c][0] for c in ("CUST102", "CUST103", "CUST105")] == ["PAY-L", "PAY-F", "PAY-J"]


def test_failed_rows(spark, seed):
    got = {r.transaction_id for r in P.failed_transactions_job(spark, seed).where("day = date'2026-06-05'").collect()}
    assert got == {"PAY-B", "PAY-F", "PAY-H", "PAY-J"}


def test_spike_detection(spark, seed):
    got = {r.day: (r.failed_count, r.incident_detected) for r in PL.spike_detection_job(spark, seed).collect()}
    assert got == {D4: (1, False), D5: (4, True)}
    tickets = spark.read.parquet(job_dir(spark, "spike_detection", seed) + "/tickets")
    assert tickets.count() == 1
    PL.spike_detection_job(spark, seed)
    assert tickets.count() == 1


def test_incident_workflow(spark, seed):
    from ledgerwatch.plans.tracking import current_runs, run_store

    for _ in range(2):  # a rerun must not duplicate anything
        got = {r.day: r for r in PL.incident_workflow_job(spark, seed, days=[D4, D5, D6], threshold=3).collect()}
    assert (got[D4].run_status, got[D4].ticket_id) == ("no_action_required", None)
    assert got[D5].run_status == "completed" and got[D5].ticket_id.startswith("TICKET-")
    assert (got[D6].failed_count, got[D6].incident_detected) == (0, False)
    out = job_dir(spark, "incident_workflow", seed)
    assert spark.read.parquet(out + "/tickets").count() == 1
    reports = spark.read.json(out + "/reports/threshold=3").collect()
    assert len(reports) == 1 and len(reports[0].failed_transactions) == 4
    opened = spark.read.parquet(out + "/tickets").where(f"ticket_id = '{reports[0].ticket.ticket_id}'").first()
    assert reports[0].ticket.created_at == opened.created_at and opened.ticket_id in reports[0].recommended_actions[0]
    runs = current_runs(spark, run_store(spark, seed)).where(
        "workflow_name = 'run_failed_transaction_incident_workflow'").collect()
    assert sorted(r.status for r in runs) == ["completed", "no_action_required", "no_action_required"]
    assert all(r.completed_at is not None for r in runs)


def test_daily_report_empty_day(spark, seed):
    got = {r.day: r for r in PL.daily_ops_report_job(spark, seed, days=[D5, D6]).collect()}
    assert got[D6].failed_transaction_count == 0 and got[D6].summary == [] and got[D6].failed_transactions == []
    assert got[D5].failed_transaction_count == 4
    assert [s.status for s in got[D5].summary] == ["failed", "pending", "successful"]
    assert [t.transaction_id for t in got[D5].failed_transactions] == sorted(
        t.transaction_id for t in got[D5].failed_transactions)
    assert got[D5].report_id.startswith("REPORT-20260605-")


def test_export_files(spark, seed):
    got = {r.day: r for r in PL.failed_transactions_export_job(spark, seed, days=[D5, D6]).collect()}
    assert (got[D5].rows_exported, got[D6].rows_exported) == (4, 0)
    for day, n in ((D5, 4), (D6, 0)):
        folder = got[day].export_path
        files = [f for f in os.listdir(folder) if f.endswith(".csv")]
        lines = []
        for f in files:
            with open(os.path.join(folder, f), "rb") as fh:
                text = fh.read().decode("utf-8")
            assert text.startswith("transaction_id,customer_id,amount,currency,failure_reason,created_at\n")
            lines += [x for x in text.split("\n")[1:] if x]
        assert len(files) == 1 and len(lines) == n


def test_exports_of_many_days_in_several_files(spark, tmp_path):
    first = dt.date(2026, 1, 1)
    days = [first + dt.timedelta(days=n) for n in range(40)]
    # Made-up payments on every fourth day, with text that needs quotes.
    rows = [
        (day, f"TX-{n:03}", 'C "7", Ltd', Decimal("1.50"), "EUR", ["two\nlines", "two\r\nlines", None][n % 3], f"{day}T10:00:00")
        for day in days[::4]
        for n in range(50)
    ]
    failed = spark.createDataFrame(
        rows, "day date, transaction_id string, customer_id string, amount decimal(18,2), currency string, "
        "failure_reason string, created_at string",
    )
    counts = {day: 50 if day in days[::4] else 0 for day in days}
    manifest = spark.createDataFrame(list(counts.items()), "day date, rows_exported long")
    out = str(tmp_path)
    PL.write_exports(failed, manifest, out, files_per_day=3)
    for day, n in counts.items():
        folder = f"{out}/exports/day={day}"
        files = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert len(files) == 3
        read = []
        for name in files:
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                header, *records = csv.reader(f)
            assert header == PL.EXPORT_COLUMNS
            assert records == sorted(records)
            read += records
        want = [[r[1], r[2], "1.50", r[4], r[5] or "", r[6]] for r in rows if r[0] == day]
        assert sorted(read) == want and len(read) == n
