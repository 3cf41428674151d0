"""Column functions for cleaning raw text: missing values, white space, case,
numbers, money, timestamps and the keys derived from them."""

from starmart.functions.numbers import (
    DECIMAL_NUMBER,
    cents,
    is_valid_amount,
    parse_double,
    round_money,
    whole_int,
)
from starmart.functions.text import (
    MISSING_TOKENS,
    WHITESPACE_CHARS,
    missing_to_null,
    strip,
    title_case,
)
from starmart.functions.times import (
    TIMESTAMP_FORM,
    date_key,
    delivery_days,
    format_timestamp,
    parse_timestamp,
    strictly_after,
    subsecond_digits,
)

__all__ = [
    "DECIMAL_NUMBER",
    "MISSING_TOKENS",
    "TIMESTAMP_FORM",
    "WHITESPACE_CHARS",
    "cents",
    "date_key",
    "delivery_days",
    "format_timestamp",
    "is_valid_amount",
    "missing_to_null",
    "parse_double",
    "parse_timestamp",
    "round_money",
    "strictly_after",
    "strip",
    "subsecond_digits",
    "title_case",
    "whole_int",
]
