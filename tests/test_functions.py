"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    missing_to_null,
    parse_timestamp,
    round_money,
    strictly_after,
    strip,
    title_case,
    whole_int,
)
from starmart.functions.numbers import is_valid_amount
from starmart.functions.times import date_key, delivery_days


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = one_col(spark, ["NA", "na", " NA", "", " ", "null", "None", "x", None], missing_to_null)
    assert got == [None, "na", " NA", None, " ", None, None, "x", None]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    got = one_col(spark, ["  sp \t", " a b　", "\x1fx\x1c", "   ", None], strip)
    assert got == ["sp", "a b", "x", "", None]


def test_title_case_starts_a_word_after_any_non_letter(spark):
    got = one_col(
        spark,
        ["santa barbara d'oeste", "mogi-guacu", "4o centenario", "são josé", "SÃO JOSÉ", "", None],
        title_case,
    )
    assert got == ["Santa Barbara D'Oeste", "Mogi-Guacu", "4O Centenario", "São José", "São José", "", None]


def test_money_rounds_half_to_even_on_the_binary_value(spark):
    got = one_col(spark, ["0.125", "1.015", "2.675", " 12.5 ", "1e2", "abc", "12,50", "inf", "99999999.995"], round_money)
    assert got == [
        Decimal("0.12"),
        Decimal("1.01"),
        Decimal("2.68"),
        Decimal("12.50"),
        Decimal("100.00"),
        None,
        None,
        None,
        None,
    ]


def test_amount_validity(spark):
    got = one_col(spark, ["0", "-0.004", "abc", "12,50", "inf", "1e2", "-1.00", None, "99999999.99"], is_valid_amount)
    assert got == [True, False, False, False, False, True, False, False, True]


def test_whole_int(spark):
    got = one_col(spark, ["01310", "12345.0", "12345-000", " 3", "2.5", "99999999999", None], whole_int)
    assert got == [1310, 12345, None, 3, None, None, None]


def test_timestamps_parse_per_value_and_drop_fractions(spark):
    got = one_col(
        spark,
        [
            "2021-01-02 03:04:05",
            "2021-01-02T03:04:05.123456789",
            "2021-01-02",
            "02/01/2021 03:04",
            "not-a-date",
            "0000-00-00 00:00:00",
            "2022-02-30 10:00:00",
            None,
        ],
        parse_timestamp,
    )
    assert got == [
        dt.datetime(2021, 1, 2, 3, 4, 5),
        dt.datetime(2021, 1, 2, 3, 4, 5),
        dt.datetime(2021, 1, 2),
        None,
        None,
        None,
        None,
        None,
    ]


def test_strictly_after_compares_at_full_precision(spark):
    mark = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    got = one_col(
        spark,
        ["2023-01-01 00:00:00", "2023-01-01 00:00:00.000001", "2022-12-31 23:59:59.9", "2023-01-01", "bad", None],
        lambda c: strictly_after(c, mark),
    )
    assert got == [False, True, False, False, False, False]
    no_mark = F.lit(None).cast("timestamp_ntz")
    assert one_col(spark, ["bad", None, "2020-01-01"], lambda c: strictly_after(c, no_mark)) == [True, True, True]


def test_date_key_and_delivery_days(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2026, 6, 24, 10), dt.datetime(2026, 6, 26, 12)),
            (dt.datetime(2026, 6, 24, 10), dt.datetime(2026, 6, 23, 10)),
            (dt.datetime(2026, 6, 24, 10), None),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(date_key("a").alias("k"), delivery_days("a", "b").alias("d")).collect()
    assert [r.k for r in rows] == [20260624] * 3
    assert [r.d for r in rows] == [Decimal("2.08"), Decimal("-1.00"), None]


@pytest.mark.parametrize("secs,want", [(432, "0.01"), (431, "0.00"), (-432, "-0.01"), (86400 * 3 + 1, "3.00")])
def test_delivery_days_round_half_away_from_zero(spark, secs, want):
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=secs))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(delivery_days("a", "b")).first()[0] == Decimal(want)
