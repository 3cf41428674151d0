"""Text column functions: missing-value tokens, outer white space, case rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (title case uses a higher-order function, which is evaluated
in the JVM without code generation but never leaves it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV reader with default settings treats as missing (the pandas
# default `na_values` list, plus the empty field). Matched exactly: case
# matters and padded tokens are ordinary values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Outer white space: every character with the Unicode White_Space property,
# plus the information separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r"
    "\u001c\u001d\u001e\u001f"
    " \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Split point before each run of letters: a letter preceded by a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the value is null or exactly one of the missing-value tokens."""
    c = as_column(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip(c: str | Column) -> Column:
    """Remove outer white space (Unicode White_Space and U+001C..U+001F)."""
    return F.btrim(as_column(c), F.lit(WHITESPACE_CHARS))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike `initcap`, a word starts after any non-letter, so
    "santa barbara d'oeste" gives "Santa Barbara D'Oeste" and
    "4o centenario" gives "4O Centenario".
    """
    pieces = F.split(as_column(c), _WORD_START)
    titled = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(titled, "")
