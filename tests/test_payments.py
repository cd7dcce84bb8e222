import pytest

from ledgerwatch.operators import payments as P
from tests.oracle import assert_same

CASES = [
    (P.transaction_summary_job, P.TRANSACTION_SUMMARY_SQL, False),
    (P.transaction_summary_by_currency_job, P.TRANSACTION_SUMMARY_BY_CURRENCY_SQL, False),
    (P.status_share_job, P.STATUS_SHARE_SQL, False),
    (P.transaction_kpis_job, P.TRANSACTION_KPIS_SQL, False),
    (P.transaction_trend_job, P.TRANSACTION_TREND_SQL, True),
    (P.failed_rate_trend_job, P.FAILED_RATE_TREND_SQL, True),
    (P.failed_transactions_job, P.FAILED_TRANSACTIONS_SQL, False),
    (P.transaction_filter_job, P.TRANSACTION_FILTER_SQL, False),
    (P.recent_failed_transactions_job, P.RECENT_FAILED_TRANSACTIONS_SQL, True),
    (P.daily_series_job, P.DAILY_SERIES_SQL, True),
    (P.date_bucket_job, P.DATE_BUCKET_SQL, False),
    (P.failure_reason_breakdown_job, P.FAILURE_REASON_BREAKDOWN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, job, sql, ordered, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_failure_reason_breakdown_small(spark):
    rows = spark.createDataFrame(
        [
            ("T1", "failed", "Insufficient funds", "2026-06-01T10:00:00", "10.00"),
            ("T2", " FAILED", "INSUFFICIENT FUNDS ", "2026-06-01 11:00:00", "5.00"),
            ("T3", "failed", None, "2026-06-01", None),
            ("T4", "failed", "  ", "2026-06-01T23:00:00-02:00", "1.00"),  # 01:00 UTC on the next day
            ("T5", "successful", "Insufficient funds", "2026-06-01", "9.00"),
            ("T6", "failed", "expired card", "N/A", "4.00"),  # no day
        ],
        "transaction_id string, status string, failure_reason string, created_at string, amount string",
    ).selectExpr("*", "CAST(amount AS decimal(18,2)) AS amt").drop("amount").withColumnRenamed("amt", "amount")
    got = {
        (str(r.day), r.reason): (r.failed_payments, float(r.failed_amount), r.share)
        for r in P.failure_reason_breakdown(rows).collect()
    }
    assert got == {
        ("2026-06-01", "insufficient funds"): (2, 15.0, 66.7),
        ("2026-06-01", "Unspecified"): (1, 0.0, 33.3),
        ("2026-06-02", "Unspecified"): (1, 1.0, 100.0),
    }
