import datetime as dt

import pytest

from ledgerwatch.operators import workflows as W
from ledgerwatch.plans import pipelines as PL
from ledgerwatch.plans.tracking import current_runs, run_store
from tests.seed import write_seed


def test_workflow_start_appends_once(spark, tiny):
    spark.conf.set("ledgerwatch.scope", "test-workflow-start")
    try:
        first = W.workflow_start_job(spark, tiny)
        n = first.count()
        assert first.where("status = 'started' and completed_at is null").count() == n
        assert first.select("workflow_id").distinct().count() == n
        assert first.where("workflow_id not rlike '^WF-[0-9]{8}-[0-9A-F]{16}$'").count() == 0
        W.workflow_start_job(spark, tiny)
        runs = current_runs(spark, run_store(spark, tiny))
        assert runs.count() == n and runs.where("status = 'started'").count() == n
    finally:
        spark.conf.unset("ledgerwatch.scope")


def test_failed_write_marks_run_failed(spark, tmp_path, monkeypatch):
    seed = write_seed(spark, str(tmp_path / "seed"))

    def broken(*_args, **_kwargs):
        raise OSError("disk full (made up for the test)")

    monkeypatch.setattr(PL, "write_reports", broken)
    with pytest.raises(OSError):
        PL.daily_ops_report_job(spark, seed, days=[dt.date(2026, 6, 5)])
    runs = current_runs(spark, run_store(spark, seed)).collect()
    assert [r.status for r in runs] == ["failed"]
    assert runs[0].completed_at is not None


def test_each_attempt_counts(spark, tmp_path, monkeypatch):
    seed = write_seed(spark, str(tmp_path / "seed"))
    day, write_reports = [dt.date(2026, 6, 5)], PL.write_reports

    def status():
        (run,) = current_runs(spark, run_store(spark, seed)).collect()
        return run.status

    def broken(*_args, **_kwargs):
        raise OSError("disk full (made up for the test)")

    for works, expected in ((True, "completed"), (False, "failed"), (True, "completed")):
        monkeypatch.setattr(PL, "write_reports", write_reports if works else broken)
        if works:
            PL.incident_workflow_job(spark, seed, days=day, threshold=2)
        else:
            with pytest.raises(OSError):
                PL.incident_workflow_job(spark, seed, days=day, threshold=2)
        assert status() == expected


def test_jobs_on_an_empty_payment_feed(spark, scratch_dir):
    from ledgerwatch.sources.tables import PAYMENTS

    spark.createDataFrame([], PAYMENTS).write.parquet(f"{scratch_dir}/payments.parquet")
    for job in (PL.incident_workflow_job, PL.daily_ops_report_job, PL.failed_transactions_export_job, PL.spike_detection_job):
        assert job(spark, scratch_dir).count() == 0, job.__name__
