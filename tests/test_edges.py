import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.common import parse_time, percent
from ledgerwatch.operators import payments as P
from ledgerwatch.operators import tickets as T
from ledgerwatch.operators.tables import upsert_by_key_job
from ledgerwatch.sources.tables import SCHEMAS

LOADED = dt.datetime(2026, 6, 12)


def test_time_text(spark):
    cases = {
        "2026-06-10": dt.date(2026, 6, 10),
        "2026-06-10T09:15:00": dt.date(2026, 6, 10),
        "2026-06-10T01:15:00+02:00": dt.date(2026, 6, 9),
        "2026-06-10 23:59:59.999999": dt.date(2026, 6, 10),
        "2026-06-10T22:30:00-05:00": dt.date(2026, 6, 11),
        "2026-02-30T10:00:00": None,
        "junk": None,
        "N/A": None,
        "": None,
        "10/06/2026": None,
        "2026": None,
        "unknown": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", F.to_date(parse_time("t")).alias("d")).collect()}
    assert got == cases


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (5, 0), (7, 11)], "p long, w long")
    got = [r.x for r in df.select(percent(F.col("p"), F.col("w")).alias("x")).collect()]
    assert got == [12.5, 33.3, 66.7, 0.0, 0.0, 63.6]


def _payments(spark, rows):
    data = [(t, c, Decimal(a), "ZAR", s, None, d, LOADED) for t, c, a, s, d in rows]
    return spark.createDataFrame(data, SCHEMAS["payments"])


def test_status_case(spark):
    rows = [("T1", "C1", "1.00", "FAILED", "2026-06-10"), ("T2", "C1", "2.00", "failed", "2026-06-10"),
            ("T3", "C2", "3.00", "failed ", "2026-06-10"), ("T4", "C2", "4.00", "Successful", "2026-06-10")]
    cur = P.current_payments(_payments(spark, rows))
    groups = {r.status: r.total_count for r in P.transaction_summary(cur).collect()}
    assert groups == {"FAILED": 1, "failed": 1, "failed ": 1, "Successful": 1}
    k = P.transaction_kpis(cur).first()
    assert (k.failed, k.successful) == (2, 1)
    assert {r.transaction_id for r in P.failed_transactions(cur).collect()} == {"T2"}
    assert {r.transaction_id for r in P.recent_failed_transactions(cur).collect()} == {"T1", "T2"}
    assert P.failed_rate_trend(cur).first().failed == 2


def test_latest_delivery_wins(spark):
    data = [
        ("T1", "C1", Decimal("1.00"), "ZAR", "pending", None, "2026-06-10", dt.datetime(2026, 6, 10, 1)),
        ("T1", "C1", Decimal("1.00"), "ZAR", "failed", "x", "2026-06-10", dt.datetime(2026, 6, 10, 2)),
        ("T1", "C1", Decimal("1.00"), "ZAR", "failed", "x", "2026-06-10", dt.datetime(2026, 6, 10, 2)),
        ("T2", "C1", Decimal("5.00"), "ZAR", "b", None, "2026-06-10", dt.datetime(2026, 6, 10, 2)),
        ("T2", "C1", Decimal("5.00"), "ZAR", "a", None, "2026-06-10", dt.datetime(2026, 6, 10, 2)),
        ("T2", "C1", None, "ZAR", "z", None, "2026-06-10", dt.datetime(2026, 6, 10, 2)),
    ]
    cur = {r.transaction_id: r.status for r in P.current_payments(spark.createDataFrame(data, SCHEMAS["payments"])).collect()}
    assert cur == {"T1": "failed", "T2": "b"}


@pytest.mark.parametrize("job_name", ["transaction_summary_job", "transaction_kpis_job", "failed_rate_trend_job"])
def test_no_python_in_payment_plans(spark, sf, job_name):
    plan = getattr(P, job_name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_formatting(spark):
    from ledgerwatch.functions.formatting import label_text

    # Ticket rows made up for the test.
    rows = [("TICKET-1", "Title", " CRITICAL", "note to dana@x.org", "OPEN ", "2026-06-10T01:15:00+02:00"),
            ("TICKET-2", "Title", "4-not specified", "x", "pending", "junk")]
    got = {r.ticket_id: r for r in T.formatted_ticket_ledger(spark.createDataFrame(rows, SCHEMAS["support_tickets"])).collect()}
    assert (got["TICKET-1"].priority_severity, got["TICKET-1"].created_text) == ("info", "2026-06-09 23:15")
    assert got["TICKET-1"].description == "note to MASKED_EMAIL"
    assert (got["TICKET-2"].priority_label, got["TICKET-2"].status_severity, got["TICKET-2"].created_text) == (
        "4 Not Specified", "warning", "N/A")
    words = ["run_failed_transaction_incident_workflow", "o'neil v2x", "FAILED", None, "no_action_required"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = [r.l for r in df.select(label_text(F.col("w")).alias("l")).collect()]
    expected = [w.replace("_workflow", "").replace("_", " ").replace("-", " ").title() if w else "Not Available" for w in words]
    assert out == expected


def test_upsert_of_an_empty_feed(spark, tmp_path):
    assert upsert_by_key_job(spark, str(tmp_path)).count() == 0
