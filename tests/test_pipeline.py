"""Run sequences of the load: full load, rerun, restart after a stop, failure, mark state."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from starmart.operators.facts import FACT_SCHEMA
from starmart.plans import pipeline
from starmart.plans.pipeline import LoadFailed, RunStopped, STEPS, read_audit, read_star, refresh_dimensions, run_load
from starmart.plans.star import RawSources, StarBuild
from starmart.plans.warehouse import TableStore
from starmart.plans.watermark import load_watermark, save_watermark

DIMS = ("dim_customer", "dim_product", "dim_seller", "dim_date")


def star_rows(store):
    return {name: sorted(spark_rows(df)) for name, df in read_star(store).items()}


@pytest.fixture(scope="module")
def full(spark, root):
    import tempfile

    source = f"{root}/sf0.001"
    store = TableStore(spark, tempfile.mkdtemp(prefix="full-"), new=True)
    result = run_load(RawSources(spark, source), store)
    return source, store, result, star_rows(store)


def test_full_load_writes_the_star_built_in_one_plan(spark, full):
    source, store, result, star = full
    build = StarBuild(RawSources(spark, source))
    assert_same_rows(star["fact_orders"], spark_rows(build.fact()))
    assert_same_rows(star["dim_customer"], spark_rows(build.dim_customer))
    assert_same_rows(star["dim_date"], spark_rows(build.dim_date))
    latest = build.cleaned("orders").agg(F.max("order_purchase_timestamp")).first()[0]
    assert load_watermark(store) == latest.strftime("%Y-%m-%d %H:%M:%S") == result.mark
    audit = read_audit(store).collect()
    assert len(audit) == 5 and {r.source_table for r in audit} == {"customers", "products", "sellers", "orders", "items"}
    for r in audit:
        assert r.total_records == r.valid_records + r.invalid_records


def test_rerun_changes_nothing_and_audits_no_orders(spark, full, workdir):
    source, _, _, _ = full
    store = TableStore(spark, workdir, new=True)
    first = run_load(RawSources(spark, source), store)
    before = star_rows(store)
    second = run_load(RawSources(spark, source), store)
    assert star_rows(store) == before
    assert load_watermark(store) == first.mark
    assert second.counts["orders"] == (0, 0, 0) and second.counts["items"] == (0, 0, 0)
    for s in ("customers", "products", "sellers"):
        assert second.counts[s] == first.counts[s]
    assert read_audit(store).count() == 10


@pytest.mark.parametrize("step", STEPS)
def test_restart_after_a_stop_ends_like_an_uninterrupted_run(spark, full, step):
    import tempfile

    source, _, result, star = full
    store = TableStore(spark, tempfile.mkdtemp(prefix="stop-"), new=True)
    with pytest.raises(RunStopped):
        run_load(RawSources(spark, source), store, stop_before=step)
    assert read_audit(store).count() == 0
    if step in ("dimensions", "dates", "fact", "fact_commit"):
        assert load_watermark(store) is None
    reopened = TableStore(spark, store.root)
    run_load(RawSources(spark, source), reopened)
    assert star_rows(reopened) == star
    assert load_watermark(reopened) == result.mark
    assert read_audit(reopened).count() == 5


def test_null_freight_fails_the_run_before_the_fact(spark, full, workdir):
    source, _, _, _ = full
    store = TableStore(spark, workdir, new=True)
    raw = RawSources(spark, source)
    original = raw.read

    def read(name):
        df = original(name)
        # made up for the test: one item line loses its freight value
        if name == "items":
            df = df.withColumn(
                "freight_value",
                F.when(F.col("row_seq") == df.agg(F.min("row_seq")).first()[0], F.lit(None)).otherwise(
                    F.col("freight_value")
                ),
            )
        return df

    raw.read = read
    with pytest.raises(LoadFailed):
        run_load(raw, store)
    assert read_star(store)["fact_orders"].count() == 0
    assert load_watermark(store) is None
    assert read_audit(store).count() == 0


def test_watermark_state_round_trip_and_corruption(spark, workdir):
    store = TableStore(spark, workdir, new=True)
    assert load_watermark(store) is None
    save_watermark(store, None)
    assert load_watermark(store) is None
    save_watermark(store, "2020-01-02 03:04:05")
    assert load_watermark(TableStore(spark, workdir)) == "2020-01-02 03:04:05"
    # made up for the test: a newer state file with garbage in place of the mark
    with open(f"{workdir}/watermark/99999999999999999999-x.json", "w") as fh:
        fh.write("{not json")
    assert load_watermark(TableStore(spark, workdir)) is None
    with open(f"{workdir}/watermark/99999999999999999999-y.json", "w") as fh:
        fh.write('{"last_processed_timestamp": ""}')
    assert load_watermark(TableStore(spark, workdir)) is None


def test_two_loads_split_by_time_equal_one(spark, full, workdir):
    source, _, _, star = full
    store = TableStore(spark, workdir, new=True)
    save_watermark(store, "1900-01-01 00:00:00")
    run_load(RawSources(spark, source, max_batch=6), store)
    run_load(RawSources(spark, source), store)
    got = star_rows(store)
    for name in ("dim_customer", "dim_product", "dim_seller"):
        assert got[name] == star[name]


def test_load_without_persisting_sources_is_the_same(spark, full, workdir):
    source, _, result, star = full
    store = TableStore(spark, workdir, new=True)
    again = run_load(RawSources(spark, source), store, persist_sources=False)
    assert star_rows(store) == star
    assert again.counts == result.counts and again.mark == result.mark


def test_refresh_over_an_earlier_refresh_equals_one_refresh(spark, full, workdir):
    import tempfile

    source, _, _, _ = full
    layered = TableStore(spark, workdir, new=True)
    refresh_dimensions(RawSources(spark, source, max_batch=5), layered)
    refresh_dimensions(RawSources(spark, source), layered)
    single = TableStore(spark, tempfile.mkdtemp(prefix="single-"), new=True)
    refresh_dimensions(RawSources(spark, source), single)
    for table in ("dim_customer", "dim_product", "dim_seller"):
        assert sorted(spark_rows(pipeline.read_dimension(layered, table))) == sorted(spark_rows(pipeline.read_dimension(single, table)))


def test_failed_merge_leaves_the_target_unchanged(spark, workdir):
    from starmart.operators.upsert import keyed_upsert

    store = TableStore(spark, workdir, new=True)
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    store.publish("t", target)
    delta = spark.createDataFrame([("b", 0), ("c", 3)], "k string, v int")
    # made up for the test: a delta whose evaluation fails half-way through the write
    broken = delta.withColumn("v", F.expr("if(k = 'c', cast(raise_error('boom') as int), v)"))
    with pytest.raises(Exception):
        store.publish("t", keyed_upsert(store.read("t"), broken, ["k"]))
    assert sorted(spark_rows(TableStore(spark, workdir).read("t"))) == [("a", 1), ("b", 2)]


def test_constraint_gate_blocks_a_star_with_violations(spark, full, workdir):
    from starmart.plans.pipeline import publish_checked

    source, _, _, _ = full
    tables = StarBuild(RawSources(spark, source)).tables()
    store = TableStore(spark, workdir, new=True)
    report, published = publish_checked(store, tables)
    assert published and report.agg(F.sum("violations")).first()[0] == 0
    assert store.read("fact_orders").count() == tables["fact_orders"].count()
    # made up for the test: the same fact twice, so every fact_key is duplicated
    doubled = dict(tables, fact_orders=tables["fact_orders"].unionByName(tables["fact_orders"]))
    blocked = TableStore(spark, workdir + "-blocked", new=True)
    report, published = publish_checked(blocked, doubled)
    assert not published
    bad = {r.constraint for r in report.filter("violations > 0").collect()}
    assert bad == {"unique:fact_key"}
    assert blocked.read("fact_orders").count() == 0


def test_unknown_or_missing_sources_raise(spark, root, workdir):
    from starmart.sources.raw import read_source

    with pytest.raises(ValueError):
        read_source(spark, f"{root}/sf0.001", "invoices")
    with pytest.raises(FileNotFoundError):
        read_source(spark, workdir, "orders")


def files_below(folder):
    return {str(p) for p in Path(folder).rglob("*.parquet")}


def test_unchanged_refresh_writes_no_dimension_files(spark, full, workdir):
    source, _, _, star = full
    store = TableStore(spark, workdir, new=True)
    refresh_dimensions(RawSources(spark, source, max_batch=11), store)
    tables = {t: files_below(f"{workdir}/{t}") for t in DIMS[:3]}
    refresh_dimensions(RawSources(spark, source, max_batch=11), store)
    refresh_dimensions(RawSources(spark, source, max_batch=4), store)  # older records change nothing either
    assert {t: files_below(f"{workdir}/{t}") for t in DIMS[:3]} == tables
    refresh_dimensions(RawSources(spark, source), store)
    for table in DIMS[:3]:
        own = store.folders(table)
        assert len(own) <= 2 and store.read(table, own[1:]).count() < store.read(table, own[:1]).count()
        assert sorted(spark_rows(read_star(store)[table])) == star[table]


def test_a_load_upserts_only_extracts_that_a_dimension_does_not_hold(spark, full, workdir, monkeypatch):
    source, _, _, star = full
    rows, upsert = [], pipeline.stage_dimension_upsert
    monkeypatch.setattr(pipeline, "stage_dimension_upsert", lambda store, table, delta, *a, **k: (rows.append(delta.count()), upsert(store, table, delta, *a, **k))[1])
    store = TableStore(spark, workdir, new=True)
    for last in (10, 11, 12, 12):
        refresh_dimensions(RawSources(spark, source, max_batch=last), store, sources=("customers",))
    new = StarBuild(RawSources(spark, source, min_batch=12)).dim_customer.count()
    assert len(rows) == 3 and rows[2] == new < rows[0] / 4
    assert sorted(spark_rows(read_star(store)["dim_customer"])) == star["dim_customer"]
    store.point({"dim_customer": store.folders("dim_customer")[:1]})  # changed by something else
    refresh_dimensions(RawSources(spark, source), store, sources=("customers",))
    assert sorted(spark_rows(read_star(store)["dim_customer"])) == star["dim_customer"]


def test_the_newest_record_is_found_by_the_columns_asked_for(spark, full, workdir):
    source, _, _, _ = full
    store = TableStore(spark, workdir, new=True)
    for last in (6, 12):
        refresh_dimensions(RawSources(spark, source, max_batch=last), store, sources=("sellers",))
    found = pipeline.read_dimension(store, "dim_seller", columns=("seller_id", "row_seq"))
    assert len(store.folders("dim_seller")) == 2 and "seller_city" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(spark_rows(found)) == sorted(spark_rows(pipeline.read_dimension(store, "dim_seller").select("seller_id", "row_seq")))


def test_many_upserts_of_a_dimension_are_merged(spark, workdir, monkeypatch):
    """Sellers made up for the test."""
    monkeypatch.setattr(pipeline, "MOST_FOLDERS", 2)
    store = TableStore(spark, workdir, new=True)
    pipeline.init_star(store)
    for n in range(1, 7):
        rows = [("a", 1, f"town {n}", "XX", n), (f"s{n}", None, None, "XX", 100 + n), ("old", n, "first", "XX", 50 - n)]
        delta = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string, row_seq long")
        store.point({"dim_seller": pipeline.stage_dimension_upsert(store, "dim_seller", delta)})
        assert len(store.folders("dim_seller")) <= 2
    got = {r.seller_id: (r.seller_zip_code_prefix, r.seller_city) for r in read_star(store)["dim_seller"].collect()}
    assert got == {"a": (1, "town 6"), "old": (1, "first"), **{f"s{n}": (None, None) for n in range(1, 7)}}


def fact_row(order, day, status="delivered"):
    return (f"{order}_1", order, 1, "c", "p", "s", None, status, dt.datetime.fromisoformat(day), None, Decimal("1.00"), Decimal("0.50"), None)


def test_an_upsert_opens_only_the_months_it_touches(spark, workdir):
    """Facts made up for the test: three months, then one order moves from the first to the third."""
    store = TableStore(spark, workdir, new=True)
    pipeline.init_star(store)
    months = ("2023-01-05", "2023-02-05", "2023-03-05")
    pipeline.upsert_fact(store, spark.createDataFrame([fact_row(f"{o}{m[5:7]}", m) for m in months for o in "ab"], FACT_SCHEMA))
    before = store.folders("fact_orders")
    opened, read = [], store.read
    store.read = lambda name, folders=None: (opened.extend((name, f) for f in (store.folders(name) if folders is None else folders)), read(name, folders))[1]
    pipeline.upsert_fact(store, spark.createDataFrame([fact_row("new", "2023-03-09")], FACT_SCHEMA))
    assert {f[-7:] for name, f in opened if name == "fact_orders" and "=" in f} == {"2023-03"}
    assert store.folders("fact_orders")[:2] == before[:2]
    opened.clear()
    pipeline.upsert_fact(store, spark.createDataFrame([fact_row("a01", "2023-03-10", "shipped")], FACT_SCHEMA))
    assert {f[-7:] for name, f in opened if name == "fact_orders" and "=" in f} == {"2023-01", "2023-03"}
    got = sorted((r.order_id, str(r.order_purchase_timestamp)[:10]) for r in read("fact_orders").collect())
    assert got == [("a01", "2023-03-10"), ("a02", months[1]), ("a03", months[2]), ("b01", months[0]), ("b02", months[1]), ("b03", months[2]), ("new", "2023-03-09")]


def test_an_interrupted_replacement_of_the_pointer_is_completed(spark, workdir):
    store = TableStore(spark, workdir, new=True)
    store.publish("t", spark.range(3))
    Path(f"{workdir}/current.json").rename(f"{workdir}/current.json.next")  # as a stop between delete and rename leaves it
    assert TableStore(spark, workdir).read("t").count() == 3


def test_upsert_into_a_star_published_in_one_piece_keeps_all_rows(spark, root, workdir):
    from starmart.plans.pipeline import publish_checked, upsert_fact
    from starmart.plans.star import StarBuild

    raw = RawSources(spark, f"{root}/sf0.001")
    store = TableStore(spark, workdir)
    _, published = publish_checked(store, StarBuild(raw).tables())
    assert published
    rows = store.read("fact_orders").count()
    upsert_fact(store, store.read("fact_orders").limit(1))
    assert store.read("fact_orders").count() == rows
    run_load(raw, store)
    assert store.read("fact_orders").count() == rows


def test_null_keys_replace_each_other(spark):
    from starmart.operators.upsert import keyed_upsert

    old = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    new = spark.createDataFrame([(None, 3)], "k string, v int")
    assert sorted(r.v for r in keyed_upsert(old, new, ["k"]).collect()) == [2, 3]
