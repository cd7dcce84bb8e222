import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators import payments as P
from ledgerwatch.operators import tables as T
from ledgerwatch.sources.tables import SCHEMAS
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_constraint_check(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(T.constraint_check_job(spark, folder), folder, T.CONSTRAINT_CHECK_SQL)


def test_constraint_check_reads_each_table_once(spark, sf, capsys):
    T.constraint_check_job(spark, sf).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == len(T.KEYED_TABLES)


def test_constraint_check_compares_nulls_by_column(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in T.KEYED_TABLES}
    assert T.constraint_check(tables).count() == 0
    # The same cells, but the null is in another column; the second customer is only repeated.
    rows = [("C1", None, "x", "low"), ("C1", "x", None, "low"), ("C2", "y", "y", "low"), ("C2", "y", "y", "low")]
    tables["customers"] = spark.createDataFrame(rows, "customer_id string, full_name string, email string, risk_level string")
    got = sorted(tuple(r) for r in T.constraint_check(tables).collect())
    assert got == [
        ("customers", "duplicate_key", "C1", "customer_id", 2),
        ("customers", "not_null", "C1", "email", 1),
        ("customers", "not_null", "C1", "full_name", 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_scan(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(T.table_scan_job(spark, folder), folder, T.TABLE_SCAN_SQL)


def test_missing_table_is_empty(spark, tmp_path):
    from ledgerwatch.sources.tables import table_scan

    df = table_scan(spark, str(tmp_path), "workflow_runs")
    assert df.count() == 0 and df.columns[0] == "workflow_id"


def test_upsert_laws(spark, sf):
    from ledgerwatch.sources.tables import read_table

    payments = read_table(spark, sf, "payments")
    cutoff = dt.datetime(2026, 6, 1)
    base, batch = T.split_at(payments, cutoff)
    merged = T.upsert_by_key(base, batch)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    again = T.upsert_by_key(merged, batch)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(merged))
    assert sorted(rows_of_spark(merged)) == sorted(rows_of_spark(P.current_payments(payments)))
    job = T.upsert_by_key_job(spark, sf)
    assert job.count() == merged.count()


def test_facets(spark, sf):
    got = T.facet_values_job(spark, sf)
    cols = {r.column_name for r in got.select("column_name").distinct().collect()}
    assert "payments.day" in cols and "audit_lines.error_type" in cols
    assert got.where("value is null").count() == 0
    assert got.count() == got.distinct().count()
