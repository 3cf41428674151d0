"""The one-plan history of the incremental runs agrees with running them."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from starmart.plans.incremental import IncrementalHistory, replay_extracts
from starmart.plans.pipeline import CHANGES, RunStopped, read_quarantine, read_star, run_load
from starmart.plans.star import RawSources
from starmart.plans.warehouse import TableStore


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(spark, root, request):
    import tempfile

    source = f"{root}/{request.param}"
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"), new=True)
    results = replay_extracts(spark, source, store)
    return source, store, results, IncrementalHistory.of(spark, source)


def test_mark_history(replay):
    _, _, results, history = replay
    got = {r.run: r.last_processed_timestamp for r in history.watermark_history().collect()}
    assert got == {i + 1: r.mark for i, r in enumerate(results)}
    marks = [m for m in got.values() if m is not None]
    assert marks == sorted(marks)


def test_audit_log(replay):
    _, _, results, history = replay
    want = [(i + 1, s, *c) for i, r in enumerate(results) for s, c in r.counts.items()]
    assert_same_rows(spark_rows(history.audit_log()), want)


def test_quarantine_log(replay):
    _, store, results, history = replay
    run_of = {r.run_id: i + 1 for i, r in enumerate(results)}
    want = []
    for s in ("customers", "products", "sellers", "orders", "items"):
        q = read_quarantine(store, s)
        if q is not None:
            want += [(run_of[r.run], s, r.row_seq, r.quarantine_reason) for r in q.collect()]
    assert_same_rows(spark_rows(history.quarantine_log()), want)


def test_final_fact_and_dates(replay):
    _, store, _, history = replay
    star = read_star(store)
    assert_same_rows(spark_rows(history.final_fact()), spark_rows(star["fact_orders"]))
    assert_same_rows(spark_rows(history.final_dim_date()), spark_rows(star["dim_date"]))


def test_scan_counts_match_the_audit(replay):
    _, _, results, history = replay
    got = {(r.run, r.source_table): (r.rows_read, r.rows_kept) for r in history.scan_counts().collect()}
    for i, r in enumerate(results):
        assert got[(i + 1, "orders")][1] == r.counts["orders"][0]
        assert got[(i + 1, "items")][1] == r.counts["items"][0]
        if r.counts["orders"][1] == 0:
            assert got[(i + 1, "items")] == (0, 0)


def test_late_rows_never_reach_the_fact(replay):
    _, store, _, history = replay
    late = history.late_orders()
    assert late.filter(F.col("batch_id") == 1).count() == 0
    assert late.filter(F.col("order_purchase_timestamp") > F.col("mark_at_arrival").cast("timestamp_ntz")).count() == 0


def test_change_feed_tells_every_change_of_the_star_once(spark, root, workdir):
    """Compared with the whole star after each run; the third run is stopped once before it publishes."""
    store, source = TableStore(spark, workdir, new=True), f"{root}/sf0.001"
    want, before = [], {}
    for run in range(1, 5):
        if run == 3:
            with pytest.raises(RunStopped):
                run_load(RawSources(spark, source, max_batch=run), store, stop_before="fact_commit", change_feed=True)
        run_load(RawSources(spark, source, max_batch=run), store, change_feed=True)
        after = {(name, str(r[0])): tuple(r) for name, df in read_star(store).items() for r in df.collect()}
        want += [(run, *k, "update" if k in before else "insert") for k, row in after.items() if before.get(k) != row]
        before = after
    assert sorted(tuple(r) for r in store.read(CHANGES).collect()) == sorted(want)
    assert {w[3] for w in want} == {"insert", "update"}
