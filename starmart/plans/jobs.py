"""Ready-made jobs over a directory of raw landing tables.

Each job takes a SparkSession and the directory holding the raw tables
(`raw_customers`, `raw_orders`, ...) and returns a DataFrame. They read whole
tables and leave execution to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import format_timestamp
from starmart.functions.text import strip
from starmart.operators import kpis, reports
from starmart.operators.clean import clean
from starmart.operators.dedup import latest_by_key
from starmart.operators.dimensions import purchase_dates as distinct_purchase_dates
from starmart.operators.facts import DEFAULT_DATE_KEY, delivered, dropped_items, orders_without_facts
from starmart.operators.quality import constraint_check, foreign_key_orphans, reason_counts
from starmart.operators.validate import REASON, accepted, validate
from starmart.plans.star import RawSources, StarBuild, new_mark, watermark_filter
from starmart.sources.raw import read_source, seven_source_scan

# Mark used by the single-run watermark reports when none is given.
EXAMPLE_MARK = "2023-01-01 00:00:00"


def _star(spark: SparkSession, source_dir: str, mark: str | None = None) -> StarBuild:
    return StarBuild(RawSources(spark, source_dir), mark=mark)


# ---- scans -----------------------------------------------------------------
def raw_orders_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_orders as text, missing-value tokens as null, every row kept."""
    return read_source(spark, source_dir, "orders")


def raw_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven raw sources; absent ones are skipped with a warning."""
    return seven_source_scan(spark, source_dir)


# ---- validation ------------------------------------------------------------
def _validated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return validate(read_source(spark, source_dir, name), name)


def validated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row with its first failing reason (null when accepted)."""
    return _validated(spark, source_dir, "customers")


def validated_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw seller row with its first failing reason: id and state required, state of 2 characters."""
    return _validated(spark, source_dir, "sellers")


def validated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product row with its reason: only the product id is required."""
    return _validated(spark, source_dir, "products")


def validated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row with its reason: id, customer, status and purchase time required."""
    return _validated(spark, source_dir, "orders")


def validated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw item row with its reason: five required columns, then a non-negative price that fits."""
    return _validated(spark, source_dir, "items")


def validated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw payment line with its reason: order id and a non-negative value that fits."""
    return _validated(spark, source_dir, "payments")


def customers_without_state_column(customers: DataFrame) -> DataFrame:
    """Validate customers whose schema lacks a required column.

    Every row is rejected with the first absent required column named.
    """
    return validate(customers, "customers").select("row_seq", REASON)


# ---- cleaning --------------------------------------------------------------
def cleaned_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted customers, trimmed, state upper-cased, city title-cased; repeated keys kept."""
    return _star(spark, source_dir).cleaned("customers")


def cleaned_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sellers, trimmed, state upper-cased, city title-cased."""
    return _star(spark, source_dir).cleaned("sellers")


def cleaned_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted products, trimmed, category made readable with `Unknown` for a missing one."""
    return _star(spark, source_dir).cleaned("products")


def cleaned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted orders, trimmed, status lower-cased, the five times parsed to whole seconds."""
    return _star(spark, source_dir).cleaned("orders")


def cleaned_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw item rows accepted by validation and cleaned (no order match)."""
    return clean(accepted(_validated(spark, source_dir, "items")), "items")


def cleaned_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw payment rows accepted by validation and cleaned."""
    return clean(accepted(_validated(spark, source_dir, "payments")), "payments")


# ---- dimensions ------------------------------------------------------------
def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension built in one plan: latest accepted record per customer id."""
    return _star(spark, source_dir).dim_customer


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension built in one plan, measures as integers."""
    return _star(spark, source_dir).dim_product


def seller_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension built in one plan."""
    return _star(spark, source_dir).dim_seller


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sparse date dimension of accepted purchase dates."""
    return _star(spark, source_dir).dim_date


def purchase_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchase dates of every accepted order version."""
    return distinct_purchase_dates(_star(spark, source_dir).cleaned("orders"))


# ---- fact and joins --------------------------------------------------------
def order_item_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-item fact of a full load, built in one plan."""
    return _star(spark, source_dir).fact()


def order_item_fact_default_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with date key 19700101 for orders without a purchase date."""
    return _star(spark, source_dir).fact(default_date_key=DEFAULT_DATE_KEY)


def items_of_accepted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw item rows whose order id equals an accepted order's id exactly."""
    return _star(spark, source_dir).active_items


def items_matching_no_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows a load ignores: their order id matches no accepted order."""
    star = _star(spark, source_dir)
    return dropped_items(star.source("items"), star.cleaned("orders")).select("row_seq", "order_id")


def accepted_orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest versions of accepted orders that have no fact row."""
    star = _star(spark, source_dir)
    return orders_without_facts(star.cleaned("orders"), star.fact())


def payments_of_accepted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose order id matches an accepted order, validated and cleaned."""
    return _star(spark, source_dir).cleaned("payments")


def delivered_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of delivered orders with a known delivery time."""
    return delivered(_star(spark, source_dir).fact()).select("fact_key", "order_id", "delivery_time_days")


def fact_with_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact inner-joined to its four dimensions, as the KPIs see it."""
    star = _star(spark, source_dir)
    fact = star.fact()
    # dim_date has one row per calendar day that saw a purchase (a few thousand
    # rows for decades of data), so broadcasting it is bounded whatever the
    # fact size; the other dimensions grow with the data and are left to
    # adaptive execution.
    return (
        fact.join(star.dim_customer.select("customer_id", "customer_state", "customer_city"), "customer_id")
        .join(star.dim_seller.select("seller_id", "seller_state"), "seller_id")
        .join(star.dim_product.select("product_id", "product_category_name"), "product_id")
        .join(F.broadcast(star.dim_date.select("date_key", "year", "month")), "date_key")
        .select(
            "fact_key",
            "order_status",
            "price",
            "customer_state",
            "customer_city",
            "seller_state",
            "product_category_name",
            "year",
            "month",
        )
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact references with no row in their dimension; such rows stay loaded."""
    star = _star(spark, source_dir)
    return foreign_key_orphans(star.fact(), star.tables())


def star_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and uniqueness violations of the star built in one plan."""
    return constraint_check(_star(spark, source_dir).tables())


def rejected_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows lost per source and reason in a full load."""
    return reason_counts(_star(spark, source_dir).quarantine())


# ---- last write wins -------------------------------------------------------
def latest_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trimmed order id, the raw order row that arrived last."""
    raw = read_source(spark, source_dir, "orders").filter(F.col("order_id").isNotNull())
    return latest_by_key(raw, [strip("order_id")])


# ---- watermark over one run ------------------------------------------------
def orders_after_mark(spark: SparkSession, source_dir: str, mark: str = EXAMPLE_MARK) -> DataFrame:
    """Raw order rows purchased strictly after the mark, before validation."""
    return watermark_filter(read_source(spark, source_dir, "orders"), mark)


def advanced_mark(spark: SparkSession, source_dir: str, mark: str = EXAMPLE_MARK) -> DataFrame:
    """The mark after a run behind `mark`: latest accepted purchase, or `mark`."""
    star = _star(spark, source_dir, mark)
    latest = new_mark(star.cleaned("orders"))
    return latest.select(
        F.coalesce(format_timestamp("mark"), F.lit(mark)).alias("last_processed_timestamp")
    )


# ---- KPIs over the full-load star -----------------------------------------
def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per purchase year and month, freight excluded."""
    star = _star(spark, source_dir)
    return kpis.revenue_by_month(star.fact(), star.dim_date)


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest delivered revenue."""
    star = _star(spark, source_dir)
    return kpis.top_sellers(star.fact(), star.dim_seller)


def delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days per item and delivered orders per customer state."""
    star = _star(spark, source_dir)
    return kpis.delivery_time_by_state(star.fact(), star.dim_customer)


def orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per customer state, all statuses."""
    star = _star(spark, source_dir)
    return kpis.orders_by_state(star.fact(), star.dim_customer)


def orders_by_state_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders per customer state (HyperLogLog, within 5%)."""
    star = _star(spark, source_dir)
    return kpis.orders_by_state_approx(star.fact(), star.dim_customer)


def payments_against_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order of the full-load fact, payments received against price plus freight."""
    star = _star(spark, source_dir)
    return kpis.payment_reconciliation(star.fact(), star.cleaned("payments"))


# ---- further reports on the star --------------------------------------------
def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score and number of reviews per seller over delivered orders."""
    return reports.review_scores_by_seller(_star(spark, source_dir).fact(), read_source(spark, source_dir, "reviews"))


def route_delivery_promises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state and customer state: shipments, late ones, mean days late."""
    star = _star(spark, source_dir)
    return reports.delivery_promises(star.fact(), star.cleaned("orders"), star.dim_customer, star.dim_seller)


def buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many first-time buyers of each month buy again later, and what they spend."""
    star = _star(spark, source_dir)
    return reports.customer_cohorts(star.fact(), star.dim_customer)


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products repeatedly bought in one order, with their lift over chance."""
    return reports.products_bought_together(_star(spark, source_dir).fact())


def address_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address a customer or seller had, with the extracts it was valid for."""
    star = _star(spark, source_dir)
    customers = reports.address_history(star.cleaned("customers"), "customer")
    return customers.unionByName(reports.address_history(star.cleaned("sellers"), "seller"))
