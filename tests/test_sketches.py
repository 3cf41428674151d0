"""Sketches kept month by month against exact counts."""

from pyspark.sql import functions as F

from starmart.plans.incremental import replay_extracts
from starmart.plans.pipeline import read_star, run_load
from starmart.plans.sketches import active_buyers, orders_by_state, update_sketches
from starmart.plans.star import RawSources
from starmart.plans.warehouse import TableStore


def exact_buyers(star):
    rows = star["fact_orders"].where("order_status = 'delivered' and order_purchase_timestamp is not null").join(star["dim_customer"], "customer_id")
    rows = rows.select("customer_state", F.trunc("order_purchase_timestamp", "month").alias("month"), "customer_unique_id").distinct().collect()
    months = {(r.customer_state, r.month) for r in rows}
    number = {m: m.year * 12 + m.month for _, m in months}
    return {(s, m): len({r.customer_unique_id for r in rows if r.customer_state == s and 0 <= number[m] - number[r.month] < 12}) for s, m in months}


def check(store):
    star = read_star(store)
    want = exact_buyers(star)
    got = {(r.customer_state, r.month): r.active_buyers for r in active_buyers(store).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    orders = star["fact_orders"].join(star["dim_customer"], "customer_id").groupBy("customer_state").agg(F.count_distinct("order_id")).collect()
    got = {r.customer_state: r.approx_total_orders for r in orders_by_state(store).collect()}
    assert got.keys() == {s for s, _ in orders} and all(abs(got[s] - n) <= 0.05 * n for s, n in orders)


def test_sketches_updated_after_each_run(spark, root, workdir):
    source, store = f"{root}/sf0.001", TableStore(spark, workdir, new=True)
    replay_extracts(spark, source, store, runs=3)
    update_sketches(store)
    check(store)
    run_load(RawSources(spark, source, max_batch=5), store)
    before, read, opened = set(store.folders("fact_orders")), store.read, []
    store.read = lambda name, folders=None: (opened.extend(folders or ()) if name == "fact_orders" else None, read(name, folders))[1]
    update_sketches(store)
    assert 0 < len(opened) < len(before)
    opened.clear()
    update_sketches(store)
    assert not opened
    store.read = read
    check(store)
