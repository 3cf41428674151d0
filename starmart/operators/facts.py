"""The order-item fact: items matched to accepted orders, keyed and measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import date_key, delivery_days
from starmart.operators.dedup import latest_by_key

FACT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("fact_key", "string"),
    ("order_id", "string"),
    ("order_item_id", "int"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("seller_id", "string"),
    ("date_key", "int"),
    ("order_status", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"),
    ("price", "decimal(10,2)"),
    ("freight_value", "decimal(10,2)"),
    ("delivery_time_days", "decimal(10,2)"),
)
FACT_SCHEMA = ", ".join(f"{c} {t}" for c, t in FACT_COLUMNS)
FACT_KEY = "fact_key"

# Date key given to orders without a purchase date by the default-date variant.
DEFAULT_DATE_KEY = 19700101


def order_ids(cleaned_orders: DataFrame) -> DataFrame:
    """Distinct order ids of cleaned orders (one row per id)."""
    return cleaned_orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()


def active_items(raw_items: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Item rows whose raw order id equals an accepted order's id exactly.

    A left semi join on the distinct order ids: no key set is collected to the
    driver, and each item row is kept at most once whatever the order versions.
    Padded, unknown and missing order ids do not match.
    """
    return raw_items.join(order_ids(cleaned_orders), "order_id", "left_semi")


# Up to this many orders, the bits of `possible_items` take a few megabytes.
MOST_MARKED_ORDERS = 4_000_000


def possible_items(raw_items: DataFrame, cleaned_orders: DataFrame, orders: int) -> DataFrame:
    """Item rows without most of those that `active_items` would drop, found before anything is shuffled.

    Every order id sets one of eight bits per order, chosen by its hash. The bits are
    broadcast in words of 64. All items of the orders pass, and about one in eight others.
    Beyond `MOST_MARKED_ORDERS` all items pass.
    """
    if orders > MOST_MARKED_ORDERS:
        return raw_items
    place = F.pmod(F.xxhash64("order_id"), F.lit(8 * orders))
    word, bit = F.floor(place / 64), (place % 64).cast("int")
    marked = cleaned_orders.select(word.alias("marked word"), bit.alias("marked bit")).groupBy("marked word").agg(F.expr("bit_or(shiftleft(1L, `marked bit`))").alias("marked bits"))
    placed = raw_items.select("*", word.alias("word"), bit.alias("bit"))
    is_marked = (F.col("word") == F.col("marked word")) & (F.getbit("marked bits", F.col("bit")) == 1)
    return placed.join(F.broadcast(marked), is_marked, "left_semi").select(*raw_items.columns)


def dropped_items(raw_items: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Item rows that match no accepted order (the complement of `active_items`).

    Rows without an order id cannot match and bypass the join: in a shuffle
    they would all hash to one partition, however many there are.
    """
    keyed = raw_items.filter(F.col("order_id").isNotNull())
    unmatched = keyed.join(order_ids(cleaned_orders), "order_id", "left_anti")
    return unmatched.unionByName(raw_items.filter(F.col("order_id").isNull()))


def build_fact(
    cleaned_orders: DataFrame,
    cleaned_items: DataFrame,
    default_date_key: int | None = None,
) -> DataFrame:
    """Join the latest version of each item to the latest version of its order.

    fact_key is order_id, "_", order_item_id; date_key is the purchase date as
    yyyymmdd (null, or `default_date_key`, without a purchase time);
    delivery_time_days is delivery minus purchase in days, 2 places.
    Both sides are reduced to one row per key before the join, so the join
    cannot multiply rows; the orders are not shuffled again for it. Items must already be restricted to
    those whose raw order id carries no outer white space (as `active_items`
    guarantees), since the join compares cleaned ids.
    """
    # Only the columns the fact keeps go into the dedup, so the scans read and
    # the shuffles move nothing else.
    order_cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"]
    item_cols = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    orders = latest_by_key(cleaned_orders.select(*order_cols, "row_seq"), ["order_id"]).select(*order_cols)
    items = latest_by_key(cleaned_items.select(*item_cols, "row_seq"), ["order_id", "order_item_id"]).select(*item_cols)
    return fact_rows(items.join(orders, "order_id", "inner"), default_date_key)


def fact_rows(matched: DataFrame, default_date_key: int | None = None) -> DataFrame:
    """Fact rows of cleaned items that stand beside the columns of their order (see `build_fact`)."""
    dk = date_key("order_purchase_timestamp").cast("int")
    if default_date_key is not None:
        dk = F.coalesce(dk, F.lit(default_date_key))
    return matched.select(
        F.concat(F.col("order_id"), F.lit("_"), F.col("order_item_id").cast("string")).alias("fact_key"),
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "customer_id",
        "product_id",
        "seller_id",
        dk.alias("date_key"),
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("freight_value").cast("decimal(10,2)").alias("freight_value"),
        delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_time_days"),
    )


def delivered(fact: DataFrame, require_delivery_time: bool = True) -> DataFrame:
    """Fact rows of delivered orders, optionally only with a known delivery time."""
    cond = F.col("order_status") == F.lit("delivered")
    if require_delivery_time:
        cond = cond & F.col("delivery_time_days").isNotNull()
    return fact.filter(cond)


def orders_without_facts(cleaned_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Latest version of each accepted order that has no fact row."""
    cols = ["order_id", "order_status", "order_purchase_timestamp"]
    latest = latest_by_key(cleaned_orders.select(*cols, "row_seq"), ["order_id"])
    return latest.join(fact.select("order_id"), "order_id", "left_anti").select(*cols)
