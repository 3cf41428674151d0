"""DuckDB SQL stating what the jobs in `jobs` return, used to test them.

Each constant is one query over views named like the raw tables
(`raw_customers`, `raw_orders`, ...). They are written independently of the
Spark code, with DuckDB's own functions, and are built from small text helpers
so the shared cleaning rules read the same everywhere.
"""

from __future__ import annotations

from starmart.functions.numbers import DECIMAL_NUMBER
from starmart.functions.text import MISSING_TOKENS, WHITESPACE_CHARS
from starmart.functions.times import TIMESTAMP_FORM


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
_WS = "chr(" + ") || chr(".join(str(ord(c)) for c in WHITESPACE_CHARS) + ")"
_NUM = _quote(DECIMAL_NUMBER)
_TS = _quote(TIMESTAMP_FORM)


def m(c: str) -> str:
    """Missing-value tokens to null."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def s(c: str) -> str:
    """Outer white space removed."""
    return f"trim({c}, {_WS})"


def title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def dbl(c: str) -> str:
    t = s(c)
    return f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END)"


def money(c: str) -> str:
    r = f"round_even({dbl(c)} * 100, 0)"
    return f"(CASE WHEN abs({r}) < 1e10 THEN CAST(CAST({r} AS DECIMAL(12,0)) / 100 AS DECIMAL(10,2)) END)"


def amount_ok(c: str) -> str:
    x = dbl(c)
    return f"coalesce({x} >= 0 AND abs(round_even({x} * 100, 0)) < 1e10, false)"


def whole(c: str) -> str:
    x = dbl(c)
    return f"(CASE WHEN abs({x}) <= 2147483647 AND {x} = floor({x}) THEN CAST({x} AS INTEGER) END)"


def ts(c: str) -> str:
    t = s(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, {_TS}) "
        f"THEN TRY_CAST(replace(substr({t}, 1, 19), 'T', ' ') AS TIMESTAMP) END)"
    )


def frac9(c: str) -> str:
    t = s(c)
    return f"rpad(coalesce(regexp_extract({t}, '\\.([0-9]{{1,9}})$', 1), ''), 9, '0')"


def after_mark(c: str, mark: str) -> str:
    t = ts(c)
    mk = f"TIMESTAMP {_quote(mark)}"
    return f"({t} IS NOT NULL AND ({t} > {mk} OR ({t} = {mk} AND {frac9(c)} > '000000000')))"


def days(a: str, b: str) -> str:
    sec = f"date_diff('second', {a}, {b})"
    return f"CAST(sign({sec}) * ((abs({sec}) + 432) // 864) / 100 AS DECIMAL(10,2))"


def dkey(t: str) -> str:
    return f"CAST(year({t}) * 10000 + month({t}) * 100 + day({t}) AS INTEGER)"


# ---- raw views with missing values as null ---------------------------------
COLS = {
    "raw_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ],
    "raw_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "raw_products": [
        "product_id", "product_category_name", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "raw_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "raw_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "raw_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
}


def scan(table: str) -> str:
    landing = "batch_id" if table == "raw_payments" else "batch_id, row_seq"
    cols = ", ".join(f"{m(c)} AS {c}" for c in COLS[table])
    return f"(SELECT {cols}, {landing} FROM {table})"


def _req(cols: list[str]) -> list[str]:
    return [f"WHEN {c} IS NULL THEN 'Missing required column: {c}'" for c in cols]


def _reason(whens: list[str]) -> str:
    return "CASE " + " ".join(whens) + " END"


STATE_LEN = "WHEN length({c}) <> 2 THEN 'Invalid state length (must be 2)'"

REASONS = {
    "raw_customers": _reason(
        _req(["customer_id", "customer_unique_id", "customer_state"])
        + [STATE_LEN.format(c=s("customer_state"))]
    ),
    "raw_sellers": _reason(_req(["seller_id", "seller_state"]) + [STATE_LEN.format(c=s("seller_state"))]),
    "raw_products": _reason(_req(["product_id"])),
    "raw_orders": _reason(_req(["order_id", "customer_id", "order_status", "order_purchase_timestamp"])),
    "raw_order_items": _reason(
        _req(["order_id", "order_item_id", "product_id", "seller_id", "price"])
        + [f"WHEN NOT {amount_ok('price')} THEN 'Price less than 0.0 or invalid'"]
    ),
    "raw_payments": _reason(
        _req(["order_id", "payment_value"])
        + [f"WHEN NOT {amount_ok('payment_value')} THEN 'Payment value less than 0.0 or invalid'"]
    ),
}


def validated(table: str, source: str | None = None) -> str:
    src = source or scan(table)
    return f"(SELECT *, {REASONS[table]} AS quarantine_reason FROM {src})"


def accepted_rows(table: str, source: str | None = None) -> str:
    return f"(SELECT * EXCLUDE (quarantine_reason) FROM {validated(table, source)} WHERE quarantine_reason IS NULL)"


CLEAN_EXPR = {
    "raw_customers": {"customer_state": lambda c: f"upper({s(c)})", "customer_city": lambda c: title(s(c))},
    "raw_sellers": {"seller_state": lambda c: f"upper({s(c)})", "seller_city": lambda c: title(s(c))},
    "raw_products": {
        "product_category_name": lambda c: title(f"replace(coalesce({s(c)}, 'unknown'), '_', ' ')"),
    },
    "raw_orders": {
        "order_status": lambda c: f"lower({s(c)})",
        **{
            c: ts
            for c in [
                "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date",
            ]
        },
    },
    "raw_order_items": {"order_item_id": whole, "price": money, "freight_value": money},
    "raw_payments": {"payment_type": lambda c: f"lower({s(c)})", "payment_value": money},
}


def cleaned(table: str, source: str | None = None) -> str:
    rules = CLEAN_EXPR[table]
    cols = ", ".join(f"{rules[c](c) if c in rules else s(c)} AS {c}" for c in COLS[table])
    landing = "batch_id" if table == "raw_payments" else "batch_id, row_seq"
    return f"(SELECT {cols}, {landing} FROM {accepted_rows(table, source)})"


def latest(src: str, keys: str) -> str:
    return f"(SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_seq DESC) = 1)"


# ---- validation and cleaning -----------------------------------------------
RAW_ORDERS_SCAN_SQL = f"SELECT * FROM {scan('raw_orders')}"
VALIDATED_CUSTOMERS_SQL = f"SELECT * FROM {validated('raw_customers')}"
VALIDATED_SELLERS_SQL = f"SELECT * FROM {validated('raw_sellers')}"
VALIDATED_PRODUCTS_SQL = f"SELECT * FROM {validated('raw_products')}"
VALIDATED_ORDERS_SQL = f"SELECT * FROM {validated('raw_orders')}"
VALIDATED_ITEMS_SQL = f"SELECT * FROM {validated('raw_order_items')}"
VALIDATED_PAYMENTS_SQL = f"SELECT * FROM {validated('raw_payments')}"
CLEANED_CUSTOMERS_SQL = f"SELECT * FROM {cleaned('raw_customers')}"
CLEANED_SELLERS_SQL = f"SELECT * FROM {cleaned('raw_sellers')}"
CLEANED_PRODUCTS_SQL = f"SELECT * FROM {cleaned('raw_products')}"
CLEANED_ORDERS_SQL = f"SELECT * FROM {cleaned('raw_orders')}"
CLEANED_ITEMS_SQL = f"SELECT * FROM {cleaned('raw_order_items')}"
CLEANED_PAYMENTS_SQL = f"SELECT * FROM {cleaned('raw_payments')}"

# ---- dimensions ------------------------------------------------------------
_CUST = latest(cleaned("raw_customers"), "customer_id")
_SELL = latest(cleaned("raw_sellers"), "seller_id")
_PROD = latest(cleaned("raw_products"), "product_id")
_ORD = cleaned("raw_orders")

CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, customer_unique_id, {whole('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       customer_city, customer_state
FROM {_CUST}"""

SELLER_DIMENSION_SQL = f"""
SELECT seller_id, {whole('seller_zip_code_prefix')} AS seller_zip_code_prefix, seller_city, seller_state
FROM {_SELL}"""

_MEASURES = [
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]
PRODUCT_DIMENSION_SQL = (
    "SELECT product_id, product_category_name, "
    + ", ".join(f"{whole(c)} AS {c}" for c in _MEASURES)
    + f" FROM {_PROD}"
)

_DATES = f"(SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM {_ORD} WHERE order_purchase_timestamp IS NOT NULL)"
DATE_DIMENSION_SQL = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM {_DATES}"""

PURCHASE_DATES_SQL = f"SELECT d AS purchase_date FROM {_DATES}"

# ---- fact -------------------------------------------------------------------
_ORDER_IDS = f"(SELECT DISTINCT order_id FROM {_ORD})"
_ACTIVE_ITEMS = f"(SELECT * FROM {scan('raw_order_items')} i WHERE i.order_id IN (SELECT order_id FROM {_ORDER_IDS}))"
ITEMS_OF_ACCEPTED_ORDERS_SQL = f"SELECT * FROM {_ACTIVE_ITEMS}"
ITEMS_MATCHING_NO_ORDER_SQL = f"""
SELECT row_seq, order_id FROM {scan('raw_order_items')} i
WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM {_ORDER_IDS})"""

_ITEMS = latest(cleaned("raw_order_items", _ACTIVE_ITEMS), "order_id, order_item_id")
_ORDERS_LATEST = latest(_ORD, "order_id")


def fact_sql(default_date_key: int | None = None) -> str:
    dk = dkey("o.order_purchase_timestamp")
    if default_date_key is not None:
        dk = f"coalesce({dk}, {default_date_key})"
    return f"""
SELECT i.order_id || '_' || CAST(i.order_item_id AS VARCHAR) AS fact_key, i.order_id, i.order_item_id,
       o.customer_id, i.product_id, i.seller_id, {dk} AS date_key, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date, i.price, i.freight_value,
       {days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_time_days
FROM {_ITEMS} i JOIN {_ORDERS_LATEST} o ON i.order_id = o.order_id"""


ORDER_ITEM_FACT_SQL = fact_sql()
ORDER_ITEM_FACT_DEFAULT_DATE_SQL = fact_sql(19700101)
_FACT = f"({ORDER_ITEM_FACT_SQL})"

DELIVERED_FACTS_SQL = f"""
SELECT fact_key, order_id, delivery_time_days FROM {_FACT}
WHERE order_status = 'delivered' AND delivery_time_days IS NOT NULL"""

ACCEPTED_ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp FROM {_ORDERS_LATEST} o
WHERE o.order_id NOT IN (SELECT order_id FROM {_FACT})"""

_PAY_ACTIVE = f"(SELECT * FROM {scan('raw_payments')} p WHERE p.order_id IN (SELECT order_id FROM {_ORDER_IDS}))"
PAYMENTS_OF_ACCEPTED_ORDERS_SQL = f"SELECT * FROM {cleaned('raw_payments', _PAY_ACTIVE)}"

_DIM_C = f"({CUSTOMER_DIMENSION_SQL})"
_DIM_S = f"({SELLER_DIMENSION_SQL})"
_DIM_P = f"({PRODUCT_DIMENSION_SQL})"
_DIM_D = f"({DATE_DIMENSION_SQL})"

FACT_WITH_DIMENSIONS_SQL = f"""
SELECT f.fact_key, f.order_status, f.price, c.customer_state, c.customer_city, s.seller_state,
       p.product_category_name, d.year, d.month
FROM {_FACT} f JOIN {_DIM_C} c ON f.customer_id = c.customer_id
JOIN {_DIM_S} s ON f.seller_id = s.seller_id
JOIN {_DIM_P} p ON f.product_id = p.product_id
JOIN {_DIM_D} d ON f.date_key = d.date_key"""

ORPHAN_REFERENCES_SQL = f"""
SELECT fact_key, 'customer' AS reference, customer_id AS value FROM {_FACT}
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {_DIM_C})
UNION ALL
SELECT fact_key, 'product', product_id FROM {_FACT}
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM {_DIM_P})
UNION ALL
SELECT fact_key, 'seller', seller_id FROM {_FACT}
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM {_DIM_S})
UNION ALL
SELECT fact_key, 'date', CAST(date_key AS VARCHAR) FROM {_FACT}
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM {_DIM_D})"""

PAYMENTS_AGAINST_ITEMS_SQL = f"""
WITH owed AS (
  SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(12,2)) AS items_total FROM {_FACT} GROUP BY order_id),
paid AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(12,2)) AS payments_total
  FROM (SELECT DISTINCT * FROM ({PAYMENTS_OF_ACCEPTED_ORDERS_SQL})) GROUP BY order_id)
SELECT o.order_id, o.items_total, p.payments_total,
       CAST(p.payments_total - o.items_total AS DECIMAL(12,2)) AS difference,
       CASE WHEN p.payments_total IS NULL THEN 'unpaid'
            WHEN abs(p.payments_total - o.items_total) <= 0.01 THEN 'matched'
            WHEN p.payments_total < o.items_total THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM owed o LEFT JOIN paid p ON o.order_id = p.order_id"""

# ---- reports ----------------------------------------------------------------
_Q = f"""
SELECT 'customers' AS source_table, row_seq, quarantine_reason FROM {validated('raw_customers')} WHERE quarantine_reason IS NOT NULL
UNION ALL SELECT 'products', row_seq, quarantine_reason FROM {validated('raw_products')} WHERE quarantine_reason IS NOT NULL
UNION ALL SELECT 'sellers', row_seq, quarantine_reason FROM {validated('raw_sellers')} WHERE quarantine_reason IS NOT NULL
UNION ALL SELECT 'orders', row_seq, quarantine_reason FROM {validated('raw_orders')} WHERE quarantine_reason IS NOT NULL
UNION ALL SELECT 'items', row_seq, quarantine_reason FROM {validated('raw_order_items', _ACTIVE_ITEMS)} WHERE quarantine_reason IS NOT NULL"""
QUARANTINED_ROWS_SQL = _Q

REJECTED_REASON_COUNTS_SQL = f"""
SELECT source_table, quarantine_reason, CAST(count(*) AS BIGINT) AS rejected_rows
FROM ({_Q}) GROUP BY source_table, quarantine_reason"""

LATEST_RAW_ORDERS_SQL = f"""
SELECT * FROM {scan('raw_orders')} WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {s('order_id')} ORDER BY row_seq DESC) = 1"""

ORDERS_AFTER_MARK_SQL = f"""
SELECT * FROM {scan('raw_orders')} WHERE {after_mark('order_purchase_timestamp', '2023-01-01 00:00:00')}"""

_KEPT = f"(SELECT * FROM {scan('raw_orders')} WHERE {after_mark('order_purchase_timestamp', '2023-01-01 00:00:00')})"
ADVANCED_MARK_SQL = f"""
SELECT coalesce(strftime(max(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S'), '2023-01-01 00:00:00')
       AS last_processed_timestamp
FROM {cleaned('raw_orders', _KEPT)}"""

RAW_SOURCE_COUNTS_SQL = """
SELECT 'customers' AS source_table, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM raw_orders
UNION ALL SELECT 'items', CAST(count(*) AS BIGINT) FROM raw_order_items
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM raw_products
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM raw_payments
UNION ALL SELECT 'sellers', CAST(count(*) AS BIGINT) FROM raw_sellers
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM raw_reviews"""

# ---- further reports on the star ---------------------------------------------
SELLER_REVIEW_SCORES_SQL = f"""
WITH reviews AS (
  SELECT DISTINCT {s(m('review_id'))} AS review_id, {s(m('order_id'))} AS order_id, {whole(m('review_score'))} AS score
  FROM raw_reviews),
parts AS (SELECT DISTINCT order_id, seller_id FROM {_FACT} WHERE order_status = 'delivered')
SELECT seller_id, floor(CAST(sum(score) AS DOUBLE) * 100 / count(*) + 0.5) / 100 AS mean_score, count(*) AS review_count
FROM reviews JOIN parts USING (order_id) WHERE score IN (1, 2, 3, 4, 5) GROUP BY seller_id"""

ROUTE_DELIVERY_PROMISES_SQL = f"""
WITH shipments AS (
  SELECT DISTINCT f.order_id, f.seller_id, f.customer_id,
         CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM {_FACT} f JOIN {_ORDERS_LATEST} o ON f.order_id = o.order_id WHERE f.order_status = 'delivered')
SELECT s.seller_state, c.customer_state, count(*) AS shipments, count(*) FILTER (late > 0) AS late_shipments, avg(late) AS mean_days_late
FROM shipments p JOIN {_DIM_C} c ON p.customer_id = c.customer_id JOIN {_DIM_S} s ON p.seller_id = s.seller_id
WHERE late IS NOT NULL GROUP BY ALL"""

BUYER_COHORTS_SQL = f"""
WITH bought AS (
  SELECT c.customer_unique_id AS person, CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month, f.price
  FROM {_FACT} f JOIN {_DIM_C} c ON f.customer_id = c.customer_id
  WHERE f.order_status = 'delivered' AND f.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT person) AS buyers,
       sum(price) AS revenue, any_value(cohort_size) AS cohort_size
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort_month) GROUP BY ALL"""

PRODUCT_PAIRS_SQL = f"""
WITH lines AS (SELECT DISTINCT order_id, product_id FROM {_FACT}),
sold AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id"""


def _addresses(table: str, dimension: str) -> str:
    """Address of every id as of every extract, folded into stretches of equal ones."""
    return f"""
SELECT '{dimension}' AS dimension, id, min(r) AS valid_from, nullif(max(r), any_value(last_r)) AS valid_to, zip, city, state
FROM (
  SELECT *, r - row_number() OVER (PARTITION BY id, zip, city, state ORDER BY r) AS stretch, max(r) OVER () AS last_r
  FROM (
    SELECT {dimension}_id AS id, r, {whole(f'{dimension}_zip_code_prefix')} AS zip,
           {dimension}_city AS city, {dimension}_state AS state
    FROM {cleaned(table)} c JOIN (SELECT DISTINCT batch_id AS r FROM {table}) e ON c.batch_id <= e.r
    QUALIFY row_number() OVER (PARTITION BY {dimension}_id, r ORDER BY row_seq DESC) = 1))
GROUP BY id, zip, city, state, stretch"""


ADDRESS_RANGES_SQL = f"{_addresses('raw_customers', 'customer')} UNION ALL {_addresses('raw_sellers', 'seller')}"

# Job name in `jobs` -> the SQL stating its result.
SQL_BY_JOB = {
    "raw_orders_scan": RAW_ORDERS_SCAN_SQL,
    "validated_customers": VALIDATED_CUSTOMERS_SQL,
    "validated_sellers": VALIDATED_SELLERS_SQL,
    "validated_products": VALIDATED_PRODUCTS_SQL,
    "validated_orders": VALIDATED_ORDERS_SQL,
    "validated_items": VALIDATED_ITEMS_SQL,
    "validated_payments": VALIDATED_PAYMENTS_SQL,
    "cleaned_customers": CLEANED_CUSTOMERS_SQL,
    "cleaned_sellers": CLEANED_SELLERS_SQL,
    "cleaned_products": CLEANED_PRODUCTS_SQL,
    "cleaned_orders": CLEANED_ORDERS_SQL,
    "cleaned_items": CLEANED_ITEMS_SQL,
    "cleaned_payments": CLEANED_PAYMENTS_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "seller_dimension": SELLER_DIMENSION_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
    "purchase_dates": PURCHASE_DATES_SQL,
    "order_item_fact": ORDER_ITEM_FACT_SQL,
    "order_item_fact_default_date": ORDER_ITEM_FACT_DEFAULT_DATE_SQL,
    "items_of_accepted_orders": ITEMS_OF_ACCEPTED_ORDERS_SQL,
    "items_matching_no_order": ITEMS_MATCHING_NO_ORDER_SQL,
    "accepted_orders_without_items": ACCEPTED_ORDERS_WITHOUT_ITEMS_SQL,
    "payments_of_accepted_orders": PAYMENTS_OF_ACCEPTED_ORDERS_SQL,
    "delivered_facts": DELIVERED_FACTS_SQL,
    "fact_with_dimensions": FACT_WITH_DIMENSIONS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "rejected_reason_counts": REJECTED_REASON_COUNTS_SQL,
    "latest_raw_orders": LATEST_RAW_ORDERS_SQL,
    "orders_after_mark": ORDERS_AFTER_MARK_SQL,
    "advanced_mark": ADVANCED_MARK_SQL,
    "raw_source_counts": RAW_SOURCE_COUNTS_SQL,
    "payments_against_items": PAYMENTS_AGAINST_ITEMS_SQL,
    "seller_review_scores": SELLER_REVIEW_SCORES_SQL,
    "route_delivery_promises": ROUTE_DELIVERY_PROMISES_SQL,
    "buyer_cohorts": BUYER_COHORTS_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "address_ranges": ADDRESS_RANGES_SQL,
}
