"""Payment status changes and tool error rates."""

import collections

import pytest

from ledgerwatch.operators import payments as P
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_changes_against_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(P.payment_status_changes_job(spark, folder), folder, P.PAYMENT_STATUS_CHANGES_SQL)
