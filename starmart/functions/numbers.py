"""Numeric parsing of raw text: decimal numbers, cents, whole integers.

Raw values are untrusted text, and ANSI mode makes a plain cast throw, so every
parse is guarded by a pattern first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column, strip

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# decimal(10,2) holds magnitudes below 10^8; in cents that is below 10^10.
_CENTS_LIMIT = 1e10
_INT_MAX = 2147483647.0


def parse_double(c: str | Column, trimmed: bool = False) -> Column:
    """Trimmed text as a 64-bit float when it is a decimal number, else null.

    The pattern keeps out `inf`, `NaN`, `1d`, `12,50` and the like, which a bare
    cast to double would accept or reject inconsistently. `trimmed` says the
    input has no outer white space already.
    """
    t = as_column(c) if trimmed else strip(as_column(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))


def cents(c: str | Column, trimmed: bool = False) -> Column:
    """The number times 100, rounded half to even (as a float)."""
    return F.rint(parse_double(c, trimmed) * F.lit(100.0))


def round_money(c: str | Column, trimmed: bool = False) -> Column:
    """Round text to cents as decimal(10,2); null when not a number or too large.

    The value is taken as a binary float, multiplied by 100 and rounded half to
    even, so 0.125 gives 0.12, 1.015 gives 1.01 and 2.675 gives 2.68.
    """
    r = cents(c, trimmed)
    return F.when(
        F.abs(r) < F.lit(_CENTS_LIMIT),
        (r.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)"),
    )


def is_valid_amount(c: str | Column, minimum: float = 0.0) -> Column:
    """True when the text is a number at least `minimum` that fits decimal(10,2).

    The minimum applies to the value as written (so -0.004 fails); the upper
    bound applies after rounding to cents. Null input gives false.
    """
    x = parse_double(c)
    r = F.rint(x * F.lit(100.0))
    return F.coalesce((x >= F.lit(minimum)) & (F.abs(r) < F.lit(_CENTS_LIMIT)), F.lit(False))


def whole_int(c: str | Column, trimmed: bool = False) -> Column:
    """Text as an int when it is a decimal number with a whole value that fits.

    "01310" gives 1310, "12345.0" gives 12345, " 3" gives 3; "12345-000",
    "2.5" and out-of-range values give null.
    """
    x = parse_double(c, trimmed)
    return F.when(
        x.between(-_INT_MAX - 1, _INT_MAX) & (x == F.floor(x)),
        x.cast("long").cast("int"),
    )
