"""Timestamp parsing and the date and duration columns derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column, strip

# Accepted time forms: yyyy-MM-dd, optionally followed by a space or `T` and
# HH:mm:ss with an optional fraction of 1 to 9 digits.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(c: str | Column, trimmed: bool = False) -> Column:
    """Trimmed text to a `timestamp_ntz` truncated to whole seconds, else null.

    Each value is parsed on its own. Other layouts (`dd/MM/yyyy HH:mm`,
    `not-a-date`) and impossible dates (`2022-02-30`, `0000-00-00`) give null.
    `trimmed` says the input has no outer white space already.
    """
    t = as_column(c) if trimmed else strip(as_column(c))
    seconds = F.regexp_replace(F.substring(t, 1, 19), "T", " ")
    return F.when(t.rlike(TIMESTAMP_FORM), seconds.try_cast("timestamp_ntz"))


def subsecond_digits(c: str | Column) -> Column:
    """The fraction of a parsed time as 9 digits ("000000000" when none).

    Together with `parse_timestamp` this keeps full precision without relying on
    the microsecond resolution of Spark timestamps.
    """
    t = strip(as_column(c))
    frac = F.regexp_extract(t, r"\.([0-9]{1,9})$", 1)
    return F.rpad(frac, 9, "0")


def strictly_after(c: str | Column, mark: Column) -> Column:
    """True when the raw time is strictly later than a whole-second mark.

    The comparison is at full precision: 10:00:00.5 is after a mark of
    10:00:00. Unparseable and missing times are never after a mark. A null mark
    (no saved state: a full load) keeps every row, parseable or not.
    """
    ts = parse_timestamp(c)
    later = (ts > mark) | ((ts == mark) & (subsecond_digits(c) > F.lit("000000000")))
    return mark.isNull() | (ts.isNotNull() & F.coalesce(later, F.lit(False)))


def date_key(ts: str | Column) -> Column:
    """The date of a timestamp as a yyyymmdd integer, null for null."""
    ts = as_column(ts)
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def delivery_days(start: str | Column, end: str | Column) -> Column:
    """(end - start) in days to 2 places, half away from zero; negatives kept."""
    secs = F.timestamp_diff("SECOND", as_column(start), as_column(end))
    days = F.round(secs.cast("decimal(18,0)") / F.lit(86400).cast("decimal(18,0)"), 2)
    return days.cast("decimal(10,2)")


def format_timestamp(ts: str | Column) -> Column:
    """Render a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.date_format(as_column(ts), TIMESTAMP_TEXT)
