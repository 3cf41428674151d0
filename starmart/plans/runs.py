"""Jobs that run the load against a table store and report what it wrote.

Each job takes a SparkSession and the raw-table directory, runs the load into
a fresh folder under the cluster's shared folder (`spark.checkpoint.dir`), and
returns what it wrote, read back from the store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import kpis
from starmart.operators.dimensions import DIMENSION_OF_SOURCE, LINEAGE, dim_columns, dim_schema
from starmart.operators.upsert import keyed_upsert
from starmart.operators.validate import REASON, RULES, RuleSet
from starmart.plans.incremental import IncrementalHistory, extract_count, replay_extracts, rows_gained
from starmart.plans.pipeline import (
    AUDIT_SOURCES,
    CHANGES,
    RunStopped,
    publish_checked,
    read_audit,
    read_dimension,
    read_quarantine,
    read_star,
    refresh_dimensions,
    run_load,
)
from starmart.plans.sketches import active_buyers, update_sketches
from starmart.plans.star import RawSources, StarBuild
from starmart.plans.warehouse import TableStore
from starmart.plans.watermark import save_watermark, watermark_frame
from starmart.session import new_workspace

# Mark in force for the single incremental run report.
EXAMPLE_MARK = "2023-01-01 00:00:00"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, purpose), new=True)


# A stricter load: categories, cities and approval times required, no item under 10.
STRICT_RULES = {
    **RULES,
    "customers": replace(RULES["customers"], required=(*RULES["customers"].required, "customer_city")),
    "products": RuleSet(required=("product_id", "product_category_name")),
    "orders": RuleSet(required=(*RULES["orders"].required, "order_approved_at")),
    "items": replace(RULES["items"], amount_min=10.0, amount_reason="Price less than 10.0 or invalid"),
}


def _full_load(spark: SparkSession, source_dir: str, purpose: str, fmt: str = "parquet", rules=RULES) -> TableStore:
    store = _store(spark, purpose)
    run_load(RawSources(spark, source_dir, fmt=fmt), store, rules=rules)
    return store


# ---- the full load and what it wrote ---------------------------------------
def full_load_fact(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run a first (full) load; return the fact table as written."""
    return read_star(_full_load(spark, source_dir, "full-load", fmt))["fact_orders"]


def full_load_quarantine(spark: SparkSession, source_dir: str, rules=RULES) -> DataFrame:
    """Rows a full load quarantined: source_table, row_seq, reason."""
    store = _full_load(spark, source_dir, "quarantine", rules=rules)
    parts = []
    for s in AUDIT_SOURCES:
        q = read_quarantine(store, s)
        if q is not None:
            parts.append(q.select(F.lit(s).alias("source_table"), "row_seq", REASON))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strict_load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that a full load under `STRICT_RULES` quarantined."""
    return full_load_quarantine(spark, source_dir, STRICT_RULES)


def full_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five audit rows a full load appends."""
    return read_audit(_full_load(spark, source_dir, "audit"))


def full_load_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watermark as loaded back after a full load."""
    return watermark_frame(_full_load(spark, source_dir, "watermark"))


def rerun_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of a second run on unchanged input after a full load."""
    store = _full_load(spark, source_dir, "rerun")
    second = run_load(RawSources(spark, source_dir), store)
    return (
        read_audit(store)
        .filter(F.col("run_timestamp") == F.lit(second.run_timestamp).cast("timestamp_ntz"))
        .select("source_table", "total_records", "valid_records", "invalid_records")
    )


def restarted_load_fact(spark: SparkSession, source_dir: str, stop_before: str = "fact_commit") -> DataFrame:
    """A full load stopped before a step, then started again; the fact after."""
    store = _store(spark, "restart")
    try:
        run_load(RawSources(spark, source_dir), store, stop_before=stop_before)
    except RunStopped:
        pass
    run_load(RawSources(spark, source_dir), store)
    return read_star(store)["fact_orders"]


def incremental_run_fact(spark: SparkSession, source_dir: str, mark: str = EXAMPLE_MARK) -> DataFrame:
    """One run behind a saved mark; the fact rows it writes."""
    store = _store(spark, "incremental")
    save_watermark(store, mark)
    run_load(RawSources(spark, source_dir), store)
    return read_star(store)["fact_orders"]


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four KPIs on the star of a full load, previewing each."""
    star = read_star(_full_load(spark, source_dir, "kpi"))
    return kpis.run_kpi_suite(spark, kpis.standard_kpis(star))


def rolling_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate buyers per state in the twelve months up to each month, from sketches kept beside the fact of a full load."""
    store = _full_load(spark, source_dir, "active-buyers")
    update_sketches(store)
    return active_buyers(store, months=12)


# ---- dimensions through the store ------------------------------------------
def _dimension_from_store(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    store = _store(spark, f"dim-{source}")
    refresh_dimensions(RawSources(spark, source_dir), store, sources=(source,))
    table, _ = DIMENSION_OF_SOURCE[source]
    return read_dimension(store, table).select(*dim_columns(table))


def stored_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh dim_customer into a table store and return it as written."""
    return _dimension_from_store(spark, source_dir, "customers")


def stored_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh dim_product into a table store and return it as written."""
    return _dimension_from_store(spark, source_dir, "products")


def stored_seller_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh dim_seller into a table store and return it as written."""
    return _dimension_from_store(spark, source_dir, "sellers")


def stored_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_date upserted from every accepted order's purchase date."""
    store = _store(spark, "dim-date")
    store.create_if_absent({"dim_date": dim_schema("dim_date")})
    merged = keyed_upsert(store.read("dim_date"), StarBuild(RawSources(spark, source_dir)).dim_date, ["date_key"])
    store.publish("dim_date", merged)
    return store.read("dim_date")


def dimension_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the three dimensions; report the raw record behind each row."""
    store = _store(spark, "refresh")
    refresh_dimensions(RawSources(spark, source_dir), store)
    parts = []
    for source in ("customers", "products", "sellers"):
        table, key = DIMENSION_OF_SOURCE[source]
        parts.append(
            read_dimension(store, table).select(
                F.lit(source.rstrip("s")).alias("dimension"), F.col(key).alias("id"), F.col(LINEAGE).alias("row_seq")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upserted_customers(spark: SparkSession, source_dir: str, split_batch: int = 6) -> DataFrame:
    """dim_customer of extracts 1..split_batch, upserted with the later extracts.

    The target and the delta are each built as the dimension of their own rows;
    the merged table is published only once it is fully written.
    """
    store = _store(spark, "upsert")
    target = StarBuild(RawSources(spark, source_dir, max_batch=split_batch)).dimension("customers")
    delta = StarBuild(RawSources(spark, source_dir, min_batch=split_batch + 1)).dimension("customers")
    store.publish("dim_customer", target)
    merged = keyed_upsert(store.read("dim_customer"), delta, ["customer_id"])
    store.publish("dim_customer", merged)
    return store.read("dim_customer")


# ---- the twelve quarterly runs ---------------------------------------------
def replayed_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load once per extract in order; the fact after the last run."""
    store = _store(spark, "replay")
    replay_extracts(spark, source_dir, store)
    return read_star(store)["fact_orders"]


def replayed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load once per extract; the star rows that each run added or changed."""
    store = _store(spark, "change-feed")
    replay_extracts(spark, source_dir, store, change_feed=True)
    return store.read(CHANGES)


def mark_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved watermark after each run over the extracts, from the one-plan history."""
    return IncrementalHistory.of(spark, source_dir).watermark_history()


def late_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows already passed by the mark when they landed, so never loaded incrementally."""
    return IncrementalHistory.of(spark, source_dir).late_orders()


def run_scan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: order and item rows read against rows kept by the mark and the order match."""
    return IncrementalHistory.of(spark, source_dir).scan_counts()


def run_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and source: rows read after filters, accepted and rejected."""
    return IncrementalHistory.of(spark, source_dir).audit_log()


def run_quarantine_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: every rejected row, dimension rows again in every run that re-reads them."""
    return IncrementalHistory.of(spark, source_dir).quarantine_log()


def revenue_by_month_after_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month on the star the incremental runs leave behind."""
    h = IncrementalHistory.of(spark, source_dir)
    return kpis.revenue_by_month(h.final_fact(), h.final_dim_date())


def late_rows_regained(spark: SparkSession, source_dir: str, lookback_days: int = 180) -> DataFrame:
    """Fact rows that the runs would gain or correct by re-reading orders from before the mark."""
    runs = extract_count(spark, source_dir, ("orders", "items"))
    plain = IncrementalHistory(spark, source_dir, runs)
    looking_back = IncrementalHistory(spark, source_dir, runs, dt.timedelta(days=lookback_days))
    return rows_gained(looking_back.final_fact(), plain.final_fact())


def checked_star_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint report of a full-load star, which is published only if clean.

    One row per constraint: not-null counts and duplicated keys of the five
    star tables, computed on the staged tables before they are committed.
    """
    store = _store(spark, "checked")
    report, _ = publish_checked(store, StarBuild(RawSources(spark, source_dir)).tables())
    return report
