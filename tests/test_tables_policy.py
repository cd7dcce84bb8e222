import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import customers as C
from ledgerwatch.operators import policy as Po
from ledgerwatch.operators import tickets as T
from ledgerwatch.operators import workflows as W
from tests.oracle import assert_same

CASES = [
    (C.customer_payment_status_job, C.CUSTOMER_PAYMENT_STATUS_SQL, False),
    (T.ticket_kpis_job, T.TICKET_KPIS_SQL, False),
    (T.ticket_filter_job, T.TICKET_FILTER_SQL, False),
    (W.workflow_kpis_job, W.WORKFLOW_KPIS_SQL, False),
    (W.workflow_trend_job, W.WORKFLOW_TREND_SQL, True),
    (W.workflow_search_job, W.WORKFLOW_SEARCH_SQL, True),
    (W.recent_workflow_runs_job, W.RECENT_WORKFLOW_RUNS_SQL, True),
    (W.workflow_filter_job, W.WORKFLOW_FILTER_SQL, False),
    (W.workflow_transition_job, W.WORKFLOW_TRANSITION_SQL, False),
    (Po.authorize_requests_job, Po.AUTHORIZE_REQUESTS_SQL, False),
    (Po.effective_rate_limits_job, Po.EFFECTIVE_RATE_LIMITS_SQL, False),
    (Po.permission_matrix_job, Po.PERMISSION_MATRIX_SQL, False),
    (Po.role_entitlements_job, Po.ROLE_ENTITLEMENTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, job, sql, ordered, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_masks(spark):
    # Names and addresses made up for the test.
    rows = [
        ("C1", "Ana de la cruz", "dana@x.org", "low"),
        ("C2", "Ana", "d@x.org", "low"),
        ("C3", "   ", "@x.org", None),
        ("C4", None, "ab@c@d", None),
        ("C5", "", "nope", None),
        ("C6", "  Émile   zoë ", None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id string, full_name string, email string, risk_level string")
    got = {r.customer_id: (r.full_name, r.email) for r in C.mask_customers(df, " Support_Agent ").collect()}
    assert got == {
        "C1": ("Ana C.", "d***@x.org"),
        "C2": ("Ana", "*@x.org"),
        "C3": ("MASKED", "*@x.org"),
        "C4": ("MASKED", "a***@c@d"),
        "C5": ("MASKED", "MASKED"),
        "C6": ("Émile Z.", "MASKED"),
    }
    again = C.mask_customers(C.mask_customers(df, "support_agent"), "support_agent")
    assert {r.customer_id: (r.full_name, r.email) for r in again.collect()} == got
    admin = {r.customer_id: r.full_name for r in C.mask_customers(df, "admin").collect()}
    assert admin["C1"] == "Ana de la cruz"
    for role in ("auditor", "finance_manager", "guest"):
        assert {r.email for r in C.mask_customers(df, role).collect()} == {"MASKED"}


def test_no_ticket_keeps_an_address(spark, sf):
    left = T.redact_text_job(spark, sf).where(F.col("description").rlike(r"(?U)\w@[\w-]+(\.[\w-]+)*\.\p{L}{2}"))
    assert left.count() == 0


def test_transition_rules(spark):
    runs = spark.createDataFrame(
        [("WF-1", "n", "started", "2026-06-10", "2026-06-10T10:00:00", "admin", "s")],
        "workflow_id string, workflow_name string, status string, started_at string, completed_at string, "
        "triggered_by_role string, summary string",
    )
    ups = spark.createDataFrame(
        [
            ("WF-1", 1, "2026-06-10 10:00:00", " Completed ", "done it"),
            ("WF-1", 2, "2026-06-10 11:00:00", "started", None),
            ("WF-1", 3, "2026-06-10 12:00:00", "done", "x"),
            ("WF-9", 4, "2026-06-10 12:00:00", "failed", "x"),
        ],
        "workflow_id string, seq long, ts string, status string, summary string",
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    row = W.workflow_transition(runs, ups).first()
    assert (row.status, row.completed_at, row.summary) == ("started", None, None)
    rej = {r.seq: r.reason for r in W.rejected_updates(runs, ups).collect()}
    assert rej == {3: "invalid_status", 4: "unknown_run"}


def test_open_tickets_idempotent(spark, tiny):
    first = T.open_tickets_job(spark, tiny)
    n_acc = first.where("accepted").count()
    assert first.where("accepted and ticket_id is null").count() == 0
    assert first.where("not accepted and ticket_id is not null").count() == 0
    from ledgerwatch.session import job_dir

    path = job_dir(spark, "open_tickets", tiny) + "/tickets"
    before = spark.read.parquet(path).count()
    T.open_tickets_job(spark, tiny)
    assert spark.read.parquet(path).count() == before >= n_acc
