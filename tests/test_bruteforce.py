"""Queries without reference SQL, checked against plain-Python versions over the same rows."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
from ledgerwatch.operators import customers as C
from ledgerwatch.operators import payments as P
from ledgerwatch.sources.tables import read_table


def _current_rows(folder):
    rows = pq.read_table(f"{folder}/payments.parquet").to_pylist()
    best = {}
    cols = ["loaded_at", "customer_id", "amount", "currency", "status", "failure_reason", "created_at"]

    def key(r):
        return tuple((0,) if r[c] is None else (1, r[c]) for c in cols)

    for r in rows:
        t = r["transaction_id"]
        if t not in best or key(r) > key(best[t]):
            best[t] = r
    return best


def _py_time(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:\d{2})?)?", text):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def test_distinct_customers_within_five_percent(spark, sf):
    best = _current_rows(sf)
    exact = {}
    for r in best.values():
        t = _py_time(r["created_at"])
        if t is not None:
            exact.setdefault(t.date(), set()).add(r["customer_id"])
    got = {r.day: r for r in P.daily_active_customers_approx_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day].customers - len(ids)) <= 0.05 * len(ids)


# The ledger's commonest status texts as they are shown.
STATUS_LABELS = {"successful": "Successful", "failed": "Failed", "FAILED": "Failed", "pending": "Pending", "failed ": "Failed "}


def test_formatted_ledger(spark, sf):
    best = _current_rows(sf)
    got = {r.transaction_id: r for r in P.formatted_ledger_job(spark, sf).collect()}
    assert set(got) == set(best)
    for tid, r in best.items():
        g = got[tid]
        assert g.amount_text == f"{r['currency']} {Decimal(r['amount']):,.2f}"
        t = _py_time(r["created_at"])
        assert g.created_text == (t.strftime("%Y-%m-%d %H:%M") if t else "N/A")
        assert g.status_label == STATUS_LABELS.get(r["status"], g.status_label)
        sev = {"successful": "success", "failed": "error", "pending": "warning"}.get(r["status"].lower(), "neutral")
        assert g.severity == sev


def test_status_for_role_is_masked_status(spark, sf):
    base = {r.customer_id: r for r in C.customer_payment_status_job(spark, sf).collect()}
    masked = {r.customer_id: r for r in C.mask_customers_job(spark, sf).collect()}
    got = {r.customer_id: r for r in C.customer_status_for_role_job(spark, sf).collect()}
    assert set(got) == set(base)
    for cid, r in got.items():
        assert (r.full_name, r.email) == (masked[cid].full_name, masked[cid].email)
        assert (r.transaction_id, r.status) == (base[cid].transaction_id, base[cid].status)
