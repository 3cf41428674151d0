"""Reports on a small star whose answers were worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from starmart.operators.facts import FACT_SCHEMA
from starmart.operators.kpis import payment_reconciliation
from starmart.operators.quality import foreign_key_orphans


def fact(order, item, customer, product, seller, bought, price, status="delivered", arrived=None):
    day = dt.datetime.fromisoformat(bought) if bought else None
    key = int(bought[:10].replace("-", "")) if bought else None
    return (f"{order}_{item}", order, item, customer, product, seller, key, status, day, arrived and dt.datetime.fromisoformat(arrived), Decimal(price), Decimal("1.00"), None)


ROWS = [
    fact("o1", 1, "c1", "p1", "s1", "2023-01-05 10:00:00", "10.00", arrived="2023-01-12 09:00:00"),
    fact("o1", 2, "c1", "p2", "s2", "2023-01-05 10:00:00", "5.00", arrived="2023-01-12 09:00:00"),
    fact("o2", 1, "c2", "p1", "s1", "2023-03-01 10:00:00", "20.00", arrived="2023-03-04 23:00:00"),
    fact("o2", 2, "c2", "p2", "s1", "2023-03-01 10:00:00", "1.00", arrived="2023-03-04 23:00:00"),
    fact("o3", 1, "c3", "p1", "lost", "2023-03-09 10:00:00", "7.00", arrived="2023-03-10 00:00:00"),
    fact("o4", 1, "gone", "p3", None, None, "3.00", status="shipped"),
]


@pytest.fixture(scope="module")
def star(spark):
    # c1 and c2 are the same person
    return {
        "fact": spark.createDataFrame(ROWS, FACT_SCHEMA),
        "dim_customer": spark.createDataFrame([("c1", "ann", "SP"), ("c2", "ann", "SP"), ("c3", "bob", "RJ")], "customer_id string, customer_unique_id string, customer_state string"),
        "dim_seller": spark.createDataFrame([("s1", "SP"), ("s2", "RJ")], "seller_id string, seller_state string"),
        "dim_product": spark.createDataFrame([("p1",), ("p2",), ("p3",)], "product_id string"),
        "dim_date": spark.createDataFrame([(20230105,), (20230301,)], "date_key int"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_orphan_references(star):
    # o4 has no seller and no date: null references are no orphans
    assert rows(foreign_key_orphans(star["fact"], star)) == [("o3_1", "date", "20230309"), ("o3_1", "seller", "lost"), ("o4_1", "customer", "gone")]


def test_payment_reconciliation(spark, star):
    paid = [("o1", 1, Decimal("17.00")), ("o2", 1, Decimal("20.00")), ("o2", 1, Decimal("20.00")), ("o3", 1, Decimal("8.02"))]
    payments = spark.createDataFrame(paid, "order_id string, payment_sequential int, payment_value decimal(10,2)")
    got = {r.order_id: (r.difference, r.status) for r in payment_reconciliation(star["fact"], payments).collect()}
    assert got == {"o1": (Decimal("0.00"), "matched"), "o2": (Decimal("-3.00"), "underpaid"), "o3": (Decimal("0.02"), "overpaid"), "o4": (None, "unpaid")}
