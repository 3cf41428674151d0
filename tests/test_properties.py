"""Properties checked against plain Python on generated values, and partition independence."""

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from starmart.functions import round_money, strip, title_case
from starmart.plans import jobs

ALPHABET = "abcdeoxyzABCXYZáéãõçÁÉ0123456789 -'./"
WHITE = " \t  　"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    assert _run(spark, values, title_case) == [v.title() for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet=WHITE, max_size=3), st.text(alphabet=ALPHABET, max_size=10),
                          st.text(alphabet=WHITE, max_size=3)), min_size=1, max_size=40))
def test_strip_matches_python(spark, parts):
    values = [a + b + c for a, b, c in parts]
    assert _run(spark, values, strip) == [v.strip() for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_money_matches_python_half_even_on_the_float(spark, xs):
    values = [repr(x) for x in xs]
    want = [Decimal(round(float(v) * 100)) / 100 for v in values]
    got = _run(spark, values, round_money)
    assert [Decimal(g) for g in got] == [w.quantize(Decimal("0.01")) for w in want]


def test_results_do_not_depend_on_partition_count(spark, root):
    source = f"{root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(
                (
                    sorted(spark_rows(jobs.order_item_fact(spark, source))),
                    sorted(spark_rows(jobs.delivery_time_by_state(spark, source))),
                    sorted(spark_rows(jobs.customer_dimension(spark, source))),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]
    assert not any(math.isnan(r[1]) for r in outs[0][1] if r[1] is not None)
