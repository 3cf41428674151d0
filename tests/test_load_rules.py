"""A load under the caller's rules, loads refused for broken constraints, and rows regained by looking back."""

import pytest

from starmart.functions.text import MISSING_TOKENS, WHITESPACE_CHARS
from starmart.operators.validate import RULES, RuleSet
from starmart.plans import runs
from starmart.plans.pipeline import LoadFailed, read_audit, read_star, run_load
from starmart.plans.star import RawSources
from starmart.plans.warehouse import TableStore
from starmart.plans.watermark import load_watermark


def test_strict_rules_reject_more(spark, root):
    source = f"{root}/sf0.001"
    raw = {r.row_seq: r for r in RawSources(spark, source).read("items").collect()}
    rejected = runs.strict_load_quarantine(spark, source).collect()
    low = [r for r in rejected if r.quarantine_reason == "Price less than 10.0 or invalid"]
    assert low
    for r in low:
        price = raw[r.row_seq].price.strip()
        assert not price.replace(".", "", 1).isdigit() or float(price) < 10 or float(price) >= 1e8
    assert any(r.quarantine_reason == "Missing required column: product_category_name" for r in rejected)


def test_rules_that_let_null_keys_through_fail_the_load(spark, root, workdir):
    store = TableStore(spark, workdir, new=True)
    with pytest.raises(LoadFailed, match="dim_customer not_null:customer_id"):
        run_load(RawSources(spark, f"{root}/sf0.01"), store, rules={**RULES, "customers": RuleSet()})
    assert all(table.count() == 0 for table in read_star(store).values())
    assert load_watermark(store) is None
    assert read_audit(store).count() == 0


def test_looking_back_regains_late_orders(spark, workdir):
    # made up for the test: the second extract brings a late order, a late correction and one too old
    def order(oid, status, time, batch, seq):
        return (oid, f"c-{oid}", status, time, None, None, None, None, batch, seq)

    orders = [
        order("a", "shipped", "2022-05-01 10:00:00", 1, 1),
        order("b", "shipped", "2022-06-01 10:00:00", 1, 2),
        order("a", "delivered", "2022-05-01 10:00:00", 2, 3),
        order("late", "shipped", "2022-05-20 10:00:00", 2, 4),
        order("old", "shipped", "2021-01-01 10:00:00", 2, 5),
        order("new", "shipped", "2022-07-01 10:00:00", 2, 6),
    ]
    names = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, batch_id int, row_seq long"
    )
    spark.createDataFrame(orders, names).write.parquet(f"{workdir}/raw_orders.parquet")
    items = [(o, "1", "p", "s", None, "5.00", "1.00", b, i) for i, (o, b) in enumerate([("a", 1), ("b", 1), ("late", 2), ("old", 2), ("new", 2)])]
    names = (
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
        "price string, freight_value string, batch_id int, row_seq long"
    )
    spark.createDataFrame(items, names).write.parquet(f"{workdir}/raw_order_items.parquet")
    gained = {r.order_id: (r.order_status, r.gain) for r in runs.late_rows_regained(spark, workdir).collect()}
    assert gained == {"a": ("delivered", "updated"), "late": ("shipped", "new")}


def test_missing_values_and_white_space_are_the_usual_ones():
    from pandas._libs.parsers import STR_NA_VALUES

    assert set(MISSING_TOKENS) == set(STR_NA_VALUES)
    assert set(WHITESPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
