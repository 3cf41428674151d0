"""Approximate counts that grow month by month: a small sketch per purchase month and customer state.

Sketches can be merged, so a count over any months needs no fact row of theirs.
Only months whose facts were written anew since the last update are read. Facts
whose customer is not known yet wait in a table of their own and are added as
soon as the customer arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.pipeline import FACT_PARTITION, read_dimension
from starmart.plans.warehouse import TableStore, part_of

SKETCHES, WAITING = "monthly_sketches", "sketches_waiting"
SKETCH_SCHEMA = "fact_folder string, month date, customer_state string, orders binary, buyers binary"
WAITING_SCHEMA = "fact_folder string, month date, order_id string, customer_id string, bought boolean"

# 2^14 registers: estimates are within 0.8 % in two of three cases, and within 5 % in practically all.
LOG_REGISTERS = 14


def update_sketches(store: TableStore) -> None:
    """Bring the sketches up to date with the published fact.

    `orders` counts the orders of a month, `buyers` the people with a delivered one;
    a customer counts in the state known when the month was last read.
    """
    store.create_if_absent({SKETCHES: SKETCH_SCHEMA, WAITING: WAITING_SCHEMA})
    current = store.folders("fact_orders")
    # One row for each month's folder, as many as the fact has folders.
    seen = store.read(SKETCHES).select("fact_folder").union(store.read(WAITING).select("fact_folder"))
    covered = {r[0] for r in seen.distinct().collect()} & set(current)
    new = [f for f in current if f not in covered]

    folder = F.regexp_extract(F.col("_metadata.file_path"), "/fact_orders/(.+)/[^/]+$", 1)
    bought = (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
    fresh = store.read("fact_orders", new).select(
        *([folder.alias("fact_folder")] if new else [F.lit("").alias("fact_folder")]), F.trunc("order_purchase_timestamp", "month").alias("month"),
        "order_id", "customer_id", F.coalesce(bought, F.lit(False)).alias("bought"),
    )
    waiting = store.read(WAITING).where(F.col("fact_folder").isin(list(covered)))
    rows = fresh.distinct().unionByName(waiting)
    customers = read_dimension(store, "dim_customer").select("customer_id", "customer_unique_id", "customer_state", F.lit(True).alias("known"))
    matched = rows.join(customers, "customer_id", "left")
    sketches = matched.where("known").groupBy("fact_folder", "month", "customer_state").agg(
        F.hll_sketch_agg("order_id", LOG_REGISTERS).alias("orders"),
        F.hll_sketch_agg(F.when(F.col("bought"), F.col("customer_unique_id")), LOG_REGISTERS).alias("buyers"),
    )
    kept = [f for f in store.folders(SKETCHES) if part_of(f) not in {part_of(f) for f in new}]
    month = F.regexp_extract("fact_folder", f"{FACT_PARTITION}=(.+)$", 1)
    staged = store.stage(SKETCHES, sketches.withColumn(FACT_PARTITION, month), FACT_PARTITION)
    left = store.stage(WAITING, matched.where("known is null").select("fact_folder", "month", "order_id", "customer_id", "bought"))
    store.point({SKETCHES: kept + staged, WAITING: left})


def orders_by_state(store: TableStore) -> DataFrame:
    """Approximate distinct orders per customer state over all months, from the stored sketches."""
    merged = store.read(SKETCHES).groupBy("customer_state").agg(F.hll_union_agg("orders").alias("orders"))
    return merged.select("customer_state", F.hll_sketch_estimate("orders").cast("double").alias("approx_total_orders"))


def active_buyers(store: TableStore, months: int = 12) -> DataFrame:
    """Approximate number of people per customer state with a delivered order in the `months` up to each month.

    There is a row for each state and month in which somebody from there bought.
    """
    bought = store.read(SKETCHES).where(F.col("month").isNotNull() & (F.hll_sketch_estimate("buyers") > 0))
    counted = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n)))
    merged = bought.select("customer_state", "buyers", counted.alias("later", "until")).groupBy("customer_state", F.col("until").alias("month")).agg(
        F.hll_union_agg("buyers").alias("buyers"), F.min("later").alias("later")
    )
    return merged.where("later = 0").select("customer_state", "month", F.hll_sketch_estimate("buyers").cast("double").alias("active_buyers"))
