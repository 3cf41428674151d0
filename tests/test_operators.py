"""Validation, cleaning, dimensions, fact and KPIs on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import kpis
from starmart.operators.clean import clean
from starmart.operators.dedup import latest_by_key
from starmart.operators.dimensions import dim_date_from_dates, project_dimension
from starmart.operators.facts import build_fact
from starmart.operators.upsert import keyed_upsert
from starmart.operators.validate import validate, validation_counts

CUSTOMER = "customer_id string, customer_unique_id string, customer_state string, row_seq long"


def test_validation_gives_first_failing_reason(spark):
    df = spark.createDataFrame(
        [("c1", "cu1", "SP", 1), (None, "cu2", "RJ", 2), ("c3", "cu3", "S", 3), (None, None, "XYZ", 4), ("c5", "u5", " sp ", 5)],
        CUSTOMER,
    )
    tagged = validate(df, "customers")
    reasons = {r.row_seq: r.quarantine_reason for r in tagged.collect()}
    assert reasons == {
        1: None,
        2: "Missing required column: customer_id",
        3: "Invalid state length (must be 2)",
        4: "Missing required column: customer_id",
        5: None,
    }
    c = validation_counts(tagged).first()
    assert (c.total_records, c.valid_records, c.invalid_records) == (5, 2, 3)


def test_absent_required_column_rejects_every_row(spark):
    df = spark.createDataFrame([("c1", "cu1", 1)], "customer_id string, customer_unique_id string, row_seq long")
    assert [r.quarantine_reason for r in validate(df, "customers").collect()] == [
        "Missing column from schema: customer_state"
    ]


def test_price_rules(spark):
    rows = [("o", "1", "p", "s", v, "1.0", i) for i, v in enumerate(["0", "-0.004", "abc", None, "1e2", "12,50"])]
    df = spark.createDataFrame(
        rows,
        "order_id string, order_item_id string, product_id string, seller_id string, price string, "
        "freight_value string, row_seq long",
    )
    got = [r.quarantine_reason for r in validate(df, "items").orderBy("row_seq").collect()]
    bad = "Price less than 0.0 or invalid"
    assert got == [None, bad, bad, "Missing required column: price", None, bad]


def test_clean_products_category(spark):
    df = spark.createDataFrame(
        [("p1", "perfumaria ", 1), ("p2", None, 2), ("p3", "CASA_JARDIM", 3), ("p4", "   ", 4)],
        "product_id string, product_category_name string, row_seq long",
    )
    got = [r.product_category_name for r in clean(df, "products").orderBy("row_seq").collect()]
    assert got == ["Perfumaria", "Unknown", "Casa Jardim", ""]


def test_clean_is_idempotent_for_customers(spark):
    df = spark.createDataFrame(
        [("c1", "u1", "01310", " são  JOSÉ-dos campos ", " sp\t", 1)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, row_seq long",
    )
    once = clean(df, "customers")
    assert once.collect() == clean(once, "customers").collect()
    assert once.first().customer_city == "São  José-Dos Campos"
    assert once.first().customer_state == "SP"


def test_latest_by_key_keeps_the_last_arrival(spark):
    df = spark.createDataFrame([("k", "a", 1), ("k", None, 3), ("k", "c", 2), ("j", "x", 5)], "k string, v string, row_seq long")
    got = {r.k: (r.v, r.row_seq) for r in latest_by_key(df, ["k"]).collect()}
    assert got == {"k": (None, 3), "j": ("x", 5)}


def test_dimension_takes_latest_row_whole_and_reads_zip(spark):
    df = spark.createDataFrame(
        [("c1", "u1", "01310", "A", "SP", 1), ("c1", "u1", "12345-000", None, "RJ", 2), ("c2", "u2", "12345.0", "B", "MG", 3)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, row_seq long",
    )
    got = {r.customer_id: tuple(r) for r in project_dimension(df, "dim_customer").collect()}
    assert got == {"c1": ("c1", "u1", None, None, "RJ"), "c2": ("c2", "u2", 12345, "B", "MG")}


def test_dim_date_row(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 24),), (dt.date(2026, 6, 24),), (None,)], "date date")
    rows = dim_date_from_dates(df).collect()
    assert [tuple(r) for r in rows] == [(20260624, dt.date(2026, 6, 24), 2026, 6, 24, 2, 3, "Wednesday", 0)]


def test_fact_row_of_one_order(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", dt.datetime(2026, 6, 24, 10), dt.datetime(2026, 6, 26, 12), 1)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, row_seq long",
    )
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", Decimal("100.00"), Decimal("15.00"), 1)],
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2), "
        "freight_value decimal(10,2), row_seq long",
    )
    r = build_fact(orders, items).first()
    assert (r.fact_key, r.date_key, r.delivery_time_days) == ("o1_1", 20260624, Decimal("2.08"))


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "1", 1), ("b", "2", 2)], "k string, v string, row_seq long")
    delta = spark.createDataFrame([("b", None, 5), ("c", "3", 6)], "k string, v string, row_seq long")
    once = keyed_upsert(target, delta, ["k"])
    twice = keyed_upsert(once, delta, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", "1", 1), ("b", None, 5), ("c", "3", 6)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    older = spark.createDataFrame([("b", "old", 0)], "k string, v string, row_seq long")
    guarded = keyed_upsert(once, older, ["k"], order_col="row_seq")
    assert sorted(map(tuple, guarded.collect())) == sorted(map(tuple, once.collect()))


def _fact(spark, rows):
    return spark.createDataFrame(
        rows,
        "fact_key string, order_id string, customer_id string, seller_id string, date_key int, order_status string, "
        "price decimal(10,2), delivery_time_days decimal(10,2)",
    )


def test_delivery_mean_is_per_item(spark):
    fact = _fact(
        spark,
        [
            ("o1_1", "o1", "c1", "s", 1, "delivered", Decimal(1), Decimal("1.00")),
            ("o1_2", "o1", "c1", "s", 1, "delivered", Decimal(1), Decimal("1.00")),
            ("o2_1", "o2", "c2", "s", 1, "delivered", Decimal(1), Decimal("4.00")),
            ("o3_1", "o3", "c2", "s", 1, "shipped", Decimal(1), Decimal("9.00")),
        ],
    )
    cust = spark.createDataFrame([("c1", "SP"), ("c2", "SP")], "customer_id string, customer_state string")
    r = kpis.delivery_time_by_state(fact, cust).first()
    assert (r.customer_state, r.avg_delivery_time_days, r.delivered_orders_count) == ("SP", 2.0, 2)


def test_top_sellers_ties_by_id_and_excludes_unknown_sellers(spark):
    rows = [(f"o{i}_1", f"o{i}", "c", s, 1, "delivered", Decimal(p), None) for i, (s, p) in enumerate(
        [("b", 5), ("a", 5), ("c", 7), ("zz", 100)] + [(f"s{i}", 1) for i in range(10)]
    )]
    fact = _fact(spark, rows)
    sellers = spark.createDataFrame(
        [(s, "X", "YY") for s in ["a", "b", "c"] + [f"s{i}" for i in range(10)]],
        "seller_id string, seller_city string, seller_state string",
    )
    got = [r.seller_id for r in kpis.top_sellers(fact, sellers).collect()]
    assert got[:3] == ["c", "a", "b"] and len(got) == 10 and "zz" not in got


def test_approximate_orders_per_state_within_five_percent(spark):
    rows = [(f"o{i}_1", f"o{i}", f"c{i % 3}", "s", 1, "shipped", Decimal(1), None) for i in range(3000)]
    rows.append(("x_1", "x", "lonely", "s", 1, "shipped", Decimal(1), None))
    fact = _fact(spark, rows)
    cust = spark.createDataFrame(
        [("c0", "AA"), ("c1", "BB"), ("c2", "BB"), ("lonely", "CC")], "customer_id string, customer_state string"
    )
    exact = {r.customer_state: r.total_orders for r in kpis.orders_by_state(fact, cust).collect()}
    approx = {r.customer_state: r.approx_total_orders for r in kpis.orders_by_state_approx(fact, cust).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_kpi_suite_carries_on_past_a_failing_kpi(spark):
    def broken():
        # made up for the test: a KPI whose query cannot be analysed
        return spark.range(3).select(F.col("no_such_column"))

    kpi_list = [
        ("first", lambda: spark.range(3)),
        ("second", broken),
        ("third", lambda: spark.range(5)),
    ]
    got = [tuple(r) for r in kpis.run_kpi_suite(spark, kpi_list, show=False).orderBy("position").collect()]
    assert got == [(1, "first", True, 3), (2, "second", False, None), (3, "third", True, 5)]


def test_items_of_other_orders_are_dropped_before_the_match(spark):
    """Orders and items made up for the test; some items have no order id."""
    from starmart.operators.facts import active_items, possible_items

    orders = spark.range(200).select(F.concat(F.lit("o"), "id").alias("order_id"))
    items = spark.range(6000).select(F.when(F.col("id") % 50 > 0, F.concat(F.lit("o"), "id")).alias("order_id"), F.col("id").alias("row_seq"))
    possible = possible_items(items, orders, 200)
    assert possible.columns == items.columns and possible.count() < 1500
    assert sorted(r.row_seq for r in active_items(possible, orders).collect()) == [n for n in range(200) if n % 50]
