"""Business KPIs over the star schema.

Each KPI aggregates the fact down to the join key before joining a dimension,
so the join sees one row per key instead of one per item, and partial
aggregation happens on the map side, where a hot seller or date is reduced
before any shuffle. Money sums are exact decimals rounded half away from zero
and returned as double.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import delivered

log = logging.getLogger(__name__)


def _money(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered item revenue (freight excluded) per purchase year and month."""
    per_day = (
        delivered(fact, require_delivery_time=False)
        .groupBy("date_key")
        .agg(F.sum("price").alias("revenue"))
    )
    return (
        per_day.join(dim_date.select("date_key", "year", "month"), "date_key")
        .groupBy("year", "month")
        .agg(_money(F.sum("revenue")).alias("monthly_revenue"))
        .orderBy("year", "month")
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, items and revenue (freight excluded) per purchase day and order status.

    Facts without a purchase time are left out. Orders are counted after one row
    per order is left, so no day's orders have to meet in one task.
    """
    per_order = (
        fact.select(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status", "order_id", "price")
        .filter(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date", "order_status", "order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    return per_order.groupBy("purchase_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def top_sellers(fact: DataFrame, dim_seller: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest delivered revenue; ties by seller_id."""
    per_seller = (
        delivered(fact, require_delivery_time=False)
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    return (
        per_seller.join(dim_seller.select("seller_id", "seller_city", "seller_state"), "seller_id")
        .select("seller_id", "seller_city", "seller_state", _money(F.col("revenue")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
        .limit(k)
    )


def delivery_time_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean delivery days per item and distinct delivered orders per state.

    The mean is over the already rounded per-item values, computed exactly in
    hundredths: sum h and count n give (2|h| + n) div 2n, signed, half away
    from zero.
    """
    per_order = (
        delivered(fact)
        .groupBy("order_id", "customer_id")
        .agg(
            F.sum((F.col("delivery_time_days") * 100).cast("long")).alias("h"),
            F.count("delivery_time_days").alias("n"),
        )
    )
    per_state = (
        per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("h").alias("h"),
            F.sum("n").alias("n"),
            F.count_distinct("order_id").alias("delivered_orders_count"),
        )
    )
    mean_cents = F.expr("cast(signum(h) as bigint) * ((abs(h) * 2 + n) div (n * 2))")
    return per_state.select(
        "customer_state",
        (mean_cents.cast("decimal(20,0)") / 100).cast("double").alias("avg_delivery_time_days"),
        F.col("delivered_orders_count").cast("bigint"),
    ).orderBy("avg_delivery_time_days")


def _order_customers(fact: DataFrame) -> DataFrame:
    return fact.select("order_id", "customer_id").distinct()


def orders_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct orders per customer state, every status, largest first."""
    return (
        _order_customers(fact)
        .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))
        .orderBy(F.col("total_orders").desc())
    )


def orders_by_state_approx(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per state with HyperLogLog++.

    Each task keeps one small sketch per state, so that shuffle is a few
    kilobytes whatever the fact size; items are reduced to their orders before
    customers are joined. With rsd=0.01 the estimate stays well within 5% of
    the exact count.
    """
    return (
        _order_customers(fact)
        .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_total_orders"))
    )


def payment_reconciliation(fact: DataFrame, payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Per order of the fact: what was paid against item price plus freight.

    `payments` are cleaned, accepted payment lines of accepted orders; lines
    that are exact copies of each other are counted once. Both sides are
    aggregated per order before they meet, so the join is between two tables
    already partitioned by order_id and no further shuffle is needed.
    status: unpaid (no accepted payment), matched (within `tolerance`),
    underpaid or overpaid.
    """
    owed = fact.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(12,2)").alias("items_total")
    )
    paid = (
        payments.distinct()
        .groupBy("order_id")
        .agg(F.sum("payment_value").cast("decimal(12,2)").alias("payments_total"))
    )
    diff = (F.col("payments_total") - F.col("items_total")).cast("decimal(12,2)")
    tol = F.lit(tolerance).cast("decimal(12,2)")
    return owed.join(paid, "order_id", "left").select(
        "order_id",
        "items_total",
        "payments_total",
        diff.alias("difference"),
        F.when(F.col("payments_total").isNull(), "unpaid")
        .when(F.abs(diff) <= tol, "matched")
        .when(diff < 0, "underpaid")
        .otherwise("overpaid")
        .alias("status"),
    )


# KPI names in the order the suite runs them.
KPI_NAMES = (
    "Revenue by Month",
    "Top Sellers",
    "Average Delivery Time (Days by State)",
    "Orders by State",
)


def standard_kpis(star: Mapping[str, DataFrame]) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The four KPIs as (name, builder) pairs over a star's tables."""
    f = star["fact_orders"]
    return [
        (KPI_NAMES[0], lambda: revenue_by_month(f, star["dim_date"])),
        (KPI_NAMES[1], lambda: top_sellers(f, star["dim_seller"])),
        (KPI_NAMES[2], lambda: delivery_time_by_state(f, star["dim_customer"])),
        (KPI_NAMES[3], lambda: orders_by_state(f, star["dim_customer"])),
    ]


@dataclass
class KpiOutcome:
    position: int
    kpi_name: str
    ok: bool
    row_count: int | None


def run_kpi_suite(
    spark: SparkSession,
    kpis: list[tuple[str, Callable[[], DataFrame]]],
    preview_rows: int = 10,
    show: bool = True,
) -> DataFrame:
    """Run KPIs in order, preview each, and carry on past one that fails.

    Returns one row per KPI: position, kpi_name, ok, row_count (null when the
    KPI failed). Each KPI result is computed once: its row count and preview
    come from the same cached result, which is small (one row per group).
    """
    outcomes = []
    for i, (name, build) in enumerate(kpis, start=1):
        try:
            df = build().cache()
            n = df.count()
            if show:
                print(f"--- {name} ---")
                df.show(preview_rows, truncate=False)
            df.unpersist()
            outcomes.append(KpiOutcome(i, name, True, n))
        except Exception as exc:
            log.error("KPI %s failed: %s", name, exc)
            outcomes.append(KpiOutcome(i, name, False, None))
    return spark.createDataFrame(
        [(o.position, o.kpi_name, o.ok, o.row_count) for o in outcomes],
        "position int, kpi_name string, ok boolean, row_count bigint",
    )
