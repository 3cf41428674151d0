"""Row validation before cleaning: each row gets its first failing reason.

A rule set is an ordered list of checks. The reason column is a `coalesce` of
`when` expressions, so the first failing check wins and the whole rule set is
one projection with no shuffle. Rows with a null reason are accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import is_valid_amount
from starmart.functions.text import strip

REASON = "quarantine_reason"


@dataclass(frozen=True)
class RuleSet:
    """Checks for one source, applied in this order.

    required: columns that must be present in the schema and non-missing.
    state_column/state_len: a code that must have exactly this many characters
        once outer white space is removed.
    amount_column/amount_min/amount_reason: a money value that must be a number
        of at least `amount_min` that fits decimal(10,2).
    """

    required: tuple[str, ...] = ()
    state_column: str | None = None
    state_len: int | None = None
    amount_column: str | None = None
    amount_min: float = 0.0
    amount_reason: str | None = None


# Reason texts written to the quarantine.
MISSING_VALUE_REASON = "Missing required column: {column}"
MISSING_SCHEMA_REASON = "Missing column from schema: {column}"
STATE_LENGTH_REASON = "Invalid state length (must be {n})"
PRICE_REASON = "Price less than 0.0 or invalid"
PAYMENT_REASON = "Payment value less than 0.0 or invalid"

RULES: dict[str, RuleSet] = {
    "customers": RuleSet(
        required=("customer_id", "customer_unique_id", "customer_state"),
        state_column="customer_state",
        state_len=2,
    ),
    "orders": RuleSet(required=("order_id", "customer_id", "order_status", "order_purchase_timestamp")),
    "items": RuleSet(
        required=("order_id", "order_item_id", "product_id", "seller_id", "price"),
        amount_column="price",
        amount_min=0.0,
        amount_reason=PRICE_REASON,
    ),
    "products": RuleSet(required=("product_id",)),
    "payments": RuleSet(
        required=("order_id", "payment_value"),
        amount_column="payment_value",
        amount_min=0.0,
        amount_reason=PAYMENT_REASON,
    ),
    "sellers": RuleSet(
        required=("seller_id", "seller_state"),
        state_column="seller_state",
        state_len=2,
    ),
}


def reason_column(columns: list[str], rules: RuleSet) -> Column:
    """The first failing reason for a row of a frame with these columns."""
    absent = [c for c in rules.required if c not in columns]
    if absent:
        # A required column missing from the schema rejects every row.
        return F.lit(MISSING_SCHEMA_REASON.format(column=absent[0]))
    checks = [F.when(F.col(c).isNull(), F.lit(MISSING_VALUE_REASON.format(column=c))) for c in rules.required]
    if rules.state_column and rules.state_column in columns:
        checks.append(
            F.when(
                F.length(strip(rules.state_column)) != F.lit(rules.state_len),
                F.lit(STATE_LENGTH_REASON.format(n=rules.state_len)),
            )
        )
    if rules.amount_column and rules.amount_column in columns:
        checks.append(
            F.when(~is_valid_amount(rules.amount_column, rules.amount_min), F.lit(rules.amount_reason))
        )
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def validate(df: DataFrame, source: str | RuleSet) -> DataFrame:
    """Add `quarantine_reason` (null when the row is accepted).

    A source without a rule set accepts every row.
    """
    rules = RULES.get(source, RuleSet()) if isinstance(source, str) else source
    return df.withColumn(REASON, reason_column(df.columns, rules).cast("string"))


def accepted(tagged: DataFrame) -> DataFrame:
    """Accepted rows of a validated frame, without the reason column."""
    return tagged.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(tagged: DataFrame) -> DataFrame:
    """Rejected rows of a validated frame, raw values and reason."""
    return tagged.filter(F.col(REASON).isNotNull())


def validation_counts(tagged: DataFrame) -> DataFrame:
    """One row: total, valid and invalid counts of a validated frame."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(REASON).isNull()).alias("valid_records"),
        F.count_if(F.col(REASON).isNotNull()).alias("invalid_records"),
    )
