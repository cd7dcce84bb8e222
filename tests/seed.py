"""A small ledger with known answers: 5 customers and 12 payments over two days.

Everything in it is made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

from ledgerwatch.sources.tables import SCHEMAS

LOADED = dt.datetime(2026, 6, 12, 8, 0, 0)

CUSTOMERS = [
    ("CUST101", "Ilse Hartog", "ilse@mail.example", "high"),
    ("CUST102", "Bongani", "b@mail.example", "low"),
    ("CUST103", "Rosa del Monte", None, "medium"),
    ("CUST104", "  ", "no address", "low"),
    ("CUST105", "Emil Brandt", "emil@mail.example", "high"),
]

# (id, customer, amount, status, day)
PAYMENTS = [
    ("PAY-A", "CUST101", "10.00", "failed", "2026-06-04"),
    ("PAY-B", "CUST101", "20.50", "failed", "2026-06-05"),
    ("PAY-C", "CUST102", "5.25", "successful", "2026-06-04"),
    ("PAY-D", "CUST102", "75.00", "successful", "2026-06-05"),
    ("PAY-E", "CUST103", "40.00", "pending", "2026-06-05"),
    ("PAY-F", "CUST103", "60.00", "failed", "2026-06-05"),
    ("PAY-G", "CUST101", "1000.00", "successful", "2026-06-04"),
    ("PAY-H", "CUST105", "0.75", "failed", "2026-06-05"),
    ("PAY-I", "CUST105", "33.00", "successful", "2026-06-04"),
    ("PAY-J", "CUST105", "12.00", "failed", "2026-06-05"),
    ("PAY-K", "CUST104", "8.00", "pending", "2026-06-04"),
    ("PAY-L", "CUST102", "100.00", "successful", "2026-06-05"),
]


def write_seed(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    customers = spark.createDataFrame(CUSTOMERS, SCHEMAS["customers"])
    payments = spark.createDataFrame(
        [
            (tid, c, Decimal(a), "ZAR", status, "card_declined" if status == "failed" else None, day, LOADED)
            for tid, c, a, status, day in PAYMENTS
        ],
        SCHEMAS["payments"],
    )
    customers.coalesce(1).write.mode("overwrite").parquet(f"{folder}/customers.parquet")
    payments.coalesce(1).write.mode("overwrite").parquet(f"{folder}/payments.parquet")
    return folder
