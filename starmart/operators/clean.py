"""Standardisation of accepted rows, one projection per source.

Every text value loses its outer white space, then each source applies its own
rules. A step whose column is absent is skipped. Missing values stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numbers import round_money, whole_int
from starmart.functions.text import strip, title_case
from starmart.functions.times import parse_timestamp

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Column rules per source: column -> function of the trimmed column.
_UPPER = F.upper
_LOWER = F.lower


def _category(c: Column) -> Column:
    return title_case(F.translate(F.coalesce(c, F.lit("unknown")), "_", " "))


_RULES: dict[str, dict[str, object]] = {
    "customers": {"customer_state": _UPPER, "customer_city": title_case},
    "sellers": {"seller_state": _UPPER, "seller_city": title_case},
    "products": {"product_category_name": _category},
    "orders": {"order_status": _LOWER, **{c: lambda x: parse_timestamp(x, trimmed=True) for c in ORDER_TIMES}},
    "items": {
        "order_item_id": lambda x: whole_int(x, trimmed=True),
        "price": lambda x: round_money(x, trimmed=True),
        "freight_value": lambda x: round_money(x, trimmed=True),
    },
    "payments": {"payment_type": _LOWER, "payment_value": lambda x: round_money(x, trimmed=True)},
}


def clean(df: DataFrame, source: str) -> DataFrame:
    """Clean accepted rows of one source; each row is cleaned on its own."""
    rules = _RULES.get(source, {})
    # Texts are trimmed in a step of their own: rules use a value several times, and each use would trim it again.
    trimmed = df.select(*[(strip(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name) for f in df.schema.fields])
    return trimmed.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])
