"""The four KPIs on a small star whose answers were worked out by hand."""

from starmart.operators import kpis

# order, customer, seller, date, status, price, delivery days
ITEMS = [
    ("o1", "c1", "s1", 20230131, "delivered", "10.00", "2.00"),
    ("o1", "c1", "s2", 20230131, "delivered", "5.50", "2.00"),
    ("o2", "c2", "s1", 20230201, "delivered", "4.50", "5.01"),
    ("o3", "c3", "s2", 20230201, "shipped", "99.00", None),
    ("o4", "c3", "s2", 20221215, "delivered", "1.00", None),
]


def test_kpis(spark):
    columns = "order_id string, customer_id string, seller_id string, date_key int, order_status string, price string, delivery_time_days string"
    fact = spark.createDataFrame(ITEMS, columns).selectExpr(
        "*", "cast(price as decimal(10,2)) p", "cast(delivery_time_days as decimal(10,2)) d"
    ).drop("price", "delivery_time_days").withColumnsRenamed({"p": "price", "d": "delivery_time_days"})
    dates = spark.createDataFrame([(20230131, 2023, 1), (20230201, 2023, 2), (20221215, 2022, 12)], "date_key int, year int, month int")
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "SP"), ("c3", "RJ")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s1", "A", "SP"), ("s2", "B", "RJ")], "seller_id string, seller_city string, seller_state string")

    assert [tuple(r) for r in kpis.revenue_by_month(fact, dates).collect()] == [(2022, 12, 1.0), (2023, 1, 15.5), (2023, 2, 4.5)]
    assert [tuple(r) for r in kpis.top_sellers(fact, sellers).collect()] == [("s1", "A", "SP", 14.5), ("s2", "B", "RJ", 6.5)]
    # (2.00 + 2.00 + 5.01) / 3 = 3.00; the order without a delivery time does not count
    assert [tuple(r) for r in kpis.delivery_time_by_state(fact, customers).collect()] == [("SP", 3.0, 2)]
    assert sorted(tuple(r) for r in kpis.orders_by_state(fact, customers).collect()) == [("RJ", 2), ("SP", 2)]
