"""The load job: raw extracts to the star, with quarantine, watermark and audit.

One run reads the sources, validates and cleans them, adds what has changed in
the three dimensions, then loads the orders purchased after the saved watermark
with their items into the date dimension and the fact, saves the new mark and
appends one audit row per source. All tables are staged and their constraints
checked before any is published, and all are published in one step. The mark is
saved only after that, so a run stopped anywhere can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.clean import clean
from starmart.operators.dedup import latest_by_key
from starmart.operators.dimensions import DIM_COLUMNS, DIMENSION_OF_SOURCE, LINEAGE, dim_columns, dim_schema, project_dimension
from starmart.operators.facts import FACT_SCHEMA
from starmart.operators.quality import constraint_check, null_counts, violations_total
from starmart.operators.upsert import keyed_upsert, without_keys
from starmart.functions.times import parse_timestamp
from starmart.operators.validate import REASON, RULES, RuleSet, accepted
from starmart.plans.star import DIMENSION_SOURCES, RawSources, StarBuild
from starmart.plans.warehouse import TableStore, part_of
from starmart.plans.watermark import load_watermark, save_watermark

log = logging.getLogger(__name__)

# Star tables as stored. Dimensions carry the landing order of their source row,
# and a hash of their values by which a refresh tells what has changed.
ROW_HASH = "row_hash"
STAR_TABLES = {
    **{t: f"{dim_schema(t, lineage=True)}, {ROW_HASH} bigint" for t, _ in DIMENSION_OF_SOURCE.values()},
    "dim_date": dim_schema("dim_date"),
    "fact_orders": FACT_SCHEMA,
}
AUDIT_TABLE = "audit"
AUDIT_SCHEMA = (
    "run_timestamp timestamp_ntz, source_table string, total_records bigint, "
    "valid_records bigint, invalid_records bigint"
)
AUDIT_SOURCES = ("customers", "products", "sellers", "orders", "items")

# Points at which a run can be stopped, in the order it reaches them.
STEPS = ("dimensions", "dates", "fact", "fact_commit", "watermark", "audit")


class RunStopped(RuntimeError):
    """Raised when a run is stopped on request before a step."""


class LoadFailed(RuntimeError):
    """Raised when staged tables break a constraint; nothing is published."""


def stage_with_report(store: TableStore, table: str, df: DataFrame, by: str | None = None, name: str | None = None) -> tuple[list[str], DataFrame, int]:
    """Stage rows of a star table (below `name` if given); return the folders, their constraint report and the number of rows.

    Nulls and rows are counted while they are written; only the columns that must
    be unique are read again.
    """
    seen = Observation()
    folders = store.stage(name or table, df.observe(seen, F.count(F.lit(1)).alias("rows"), *null_counts(table)), by)
    written = store.read(table, [f"../{name or table}/{f}" for f in folders])
    counts = seen.get if folders else defaultdict(int)  # without rows to rebalance Spark leaves out the counting
    return folders, constraint_check({table: written}, {table: counts}), counts["rows"]


def stage_checked(store: TableStore, table: str, df: DataFrame, by: str | None = None, name: str | None = None) -> list[str]:
    """Stage rows of a star table; raise `LoadFailed` if they break a constraint. No rows, no folder."""
    folders, report, rows = stage_with_report(store, table, df, by, name)
    if not rows:
        store.discard(name or table, folders)
        return []
    broken = report.filter(F.col("violations") > 0).collect()
    if broken:
        found = ", ".join(f"{r.table_name} {r.constraint}: {r.violations}" for r in broken)
        raise LoadFailed(f"constraints broken, nothing published: {found}")
    return folders


@dataclass
class RunResult:
    run_id: str
    run_timestamp: dt.datetime
    previous_mark: str | None
    mark: str | None
    counts: dict[str, tuple[int, int, int]] = field(default_factory=dict)


def init_star(store: TableStore) -> None:
    """Create the five star tables, empty, where they do not exist yet."""
    store.create_if_absent({**STAR_TABLES, ORDERS_BY_MONTH: "order_hash bigint", **dict.fromkeys(EXTRACTS_OF.values(), EXTRACTS_SCHEMA)})


# ---- dimensions ------------------------------------------------------------
# A dimension is the folders that upserts have added, newest record per key. Beyond
# this many folders the next upsert writes them anew as one.
MOST_FOLDERS = 16


def read_dimension(store: TableStore, table: str, folders: list[str] | None = None, columns: Sequence[str | F.Column] = ("*",)) -> DataFrame:
    """The current rows of a customer, product or seller dimension, with their landing order and hash.

    Both are null for rows that were published without them; any record then counts as newer.
    Only `columns`, which must include the key, are moved to find the newest record.
    """
    folders = store.folders(table) if folders is None else folders
    rows = store.read(table, folders)
    if len(folders) < 2:
        return rows.select(*columns)
    # Folder names begin with their time, so of two records equal in landing order the later upsert counts.
    newest = F.struct(F.col(LINEAGE), F.regexp_extract(F.col("_metadata.file_path"), "/(v[^/]+)/[^/]+$", 1)).alias("newest")
    key = DIM_COLUMNS[table][0][0]
    return latest_by_key(rows.select(*columns, newest), [key], "newest").drop("newest")


def values_hash(columns: Sequence[str]) -> F.Column:
    """A hash of a row's values; Spark's skips nulls, so which columns are null is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def with_hash(delta: DataFrame, table: str) -> DataFrame:
    return delta.withColumn(ROW_HASH, values_hash(dim_columns(table)))


# The extracts that a dimension holds, each with what `extract_hashes` finds, and the folders which the
# dimension had then: once it is changed in another way, its extracts are upserted again.
EXTRACTS_OF = {t: f"extracts_of_{t}" for t, _ in DIMENSION_OF_SOURCE.values()}
EXTRACTS_SCHEMA = "batch_id int, rows bigint, mixed bigint, added bigint, first_order bigint, folders string"


def extract_hashes(rows: DataFrame) -> dict[int | None, tuple]:
    """For each extract the number of its rows, their hashes mixed and added up, and their lowest landing order."""
    hashed = rows.select("batch_id", LINEAGE, values_hash(rows.columns).alias("hash"))
    sums = F.count(F.lit(1)), F.bit_xor("hash"), F.sum(F.shiftright("hash", 31)), F.min(LINEAGE)
    return {r[0]: tuple(r)[1:] for r in hashed.groupBy("batch_id").agg(*sums).collect()}


def stage_dimension_upsert(store: TableStore, table: str, delta: DataFrame, ordered: bool = True, first_order: int | None = None) -> list[str]:
    """Stage an upsert of a dimension; return the folders that then make up the table.

    Only new records are written: those whose key is not there yet, or is there
    with other values or an older landing order. That is found by key, landing
    order and hash alone. Without any, nothing is written. Nothing is ever deleted,
    and an older record never replaces a newer one. Not `ordered` says that the
    landing orders of two deliveries cannot be compared; the later delivery then wins.
    `first_order` is the delta's lowest landing order, if known: when all that is there
    is older, every record is new and nothing is looked up.
    """
    delta, folders = with_hash(delta, table), store.folders(table)
    if not folders:
        return stage_checked(store, table, delta)
    if ordered and first_order is not None and first_order > (store.read(table).agg(F.max(LINEAGE)).first()[0] or 0):
        return merged_if_many(store, table, folders + stage_checked(store, table, delta))
    key = DIM_COLUMNS[table][0][0]
    old = read_dimension(store, table, columns=(key, LINEAGE, ROW_HASH))
    known = old.select(F.col(key).alias("known key"), F.col(LINEAGE).alias("known order"), F.col(ROW_HASH).alias("known hash"))
    same = F.col("known hash") == F.col(ROW_HASH)
    if ordered:
        same = (F.col("known order") > F.col(LINEAGE)) | (same & (F.col("known order") == F.col(LINEAGE)))
    new = delta.join(known, F.col(key).eqNullSafe(F.col("known key")) & same, "left_anti")
    if not ordered:
        new = new.withColumn(LINEAGE, F.col(LINEAGE) + F.lit((old.agg(F.max(LINEAGE)).first()[0] or 0) + 1))
    return merged_if_many(store, table, folders + stage_checked(store, table, new))


def merged_if_many(store: TableStore, table: str, folders: list[str]) -> list[str]:
    return folders if len(folders) <= MOST_FOLDERS else store.stage(table, read_dimension(store, table, folders))


# ---- the fact --------------------------------------------------------------
# The fact is kept as one folder per purchase month ("none" without a purchase
# time), so an incremental run rewrites only the months it touches. A second table
# lists the orders of each month by hash, to find an order that changes its month.
FACT_PARTITION = "purchase_month"
ORDERS_BY_MONTH = "orders_by_month"


def purchase_month(ts: str = "order_purchase_timestamp") -> F.Column:
    return F.coalesce(F.date_format(F.col(ts), "yyyy-MM"), F.lit("none"))


def _month_of_file() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"), f"{FACT_PARTITION}=([^/]+)/", 1)


def _stage_orders_by_month(store: TableStore, folders: list[str]) -> list[str]:
    rows = store.read("fact_orders", folders).select(F.xxhash64("order_id").alias("order_hash"), _month_of_file().alias(FACT_PARTITION))
    return store.stage(ORDERS_BY_MONTH, rows.distinct(), FACT_PARTITION)


def stage_fact_upsert(store: TableStore, delta: DataFrame) -> dict[str, list[str]]:
    """Stage an upsert of fact rows by fact_key; return the folders of the tables it changes.

    Only the purchase months involved are read and rewritten: the delta's months
    and those that hold one of its orders until now, since an order sent again can
    have another purchase time. Those are found by 8-byte hashes of the order ids,
    a tenth of the keys' size; no fact file of another month is opened. Only the list
    of months, bounded by the calendar, comes back to the driver. Since rows are replaced by key, a delta that
    keeps the constraints leaves a fact that does.
    """
    folders = store.folders("fact_orders")
    if not folders:  # the delta is the whole new table, written once
        new = stage_checked(store, "fact_orders", delta.withColumn(FACT_PARTITION, purchase_month()), FACT_PARTITION)
        return {"fact_orders": new, ORDERS_BY_MONTH: _stage_orders_by_month(store, new) if new else []}
    added = stage_checked(store, "fact_orders", delta, name="fact_delta")
    if not added:
        return {}
    staged = store.read("fact_orders", [f"../fact_delta/{f}" for f in added]).withColumn(FACT_PARTITION, purchase_month())
    by_month = all(part_of(f) for f in folders)
    months = {r[0] for r in staged.select(FACT_PARTITION).distinct().collect()}
    others = [f for f in store.folders(ORDERS_BY_MONTH) if part_of(f) not in months]
    if by_month and others:
        known = store.read(ORDERS_BY_MONTH, others).select("order_hash", _month_of_file().alias(FACT_PARTITION))
        orders = staged.select(F.xxhash64("order_id").alias("order_hash"))
        months |= {r[0] for r in known.join(orders, "order_hash", "left_semi").select(FACT_PARTITION).distinct().collect()}

    def untouched(table: str) -> list[str]:
        return [f for f in store.folders(table) if by_month and part_of(f) not in months]

    kept = untouched("fact_orders")
    old = store.read("fact_orders", [f for f in folders if f not in kept]).withColumn(FACT_PARTITION, purchase_month())
    new = store.stage("fact_orders", without_keys(old, staged, ["fact_key"]).unionByName(staged), FACT_PARTITION)
    store.discard("fact_delta", added)
    return {"fact_orders": kept + new, ORDERS_BY_MONTH: untouched(ORDERS_BY_MONTH) + _stage_orders_by_month(store, new)}


# ---- what a run has changed ------------------------------------------------
# One folder per run: table_name, row_key (the key as text) and change, insert or update.
CHANGES = "change_feed"
CHANGES_SCHEMA = "run int, table_name string, row_key string, change string"


def stage_changes(store: TableStore, staged: Mapping[str, list[str]]) -> dict[str, list[str]]:
    """Stage the star rows that publishing `staged` would add or change; return the feed's folders with them.

    Only folders that come or go are compared: new records of dimensions with the
    rows they replace, and rewritten months of the fact with what they held. A row
    written again with the same values is no change.
    """
    store.create_if_absent({CHANGES: CHANGES_SCHEMA})
    parts = []
    for table in STAR_TABLES:
        before, after = store.folders(table), staged.get(table, store.folders(table))
        come, go = [f for f in after if f not in before], [f for f in before if f not in after]
        if not come:
            continue
        upserted = table in DIM_COLUMNS and table != "dim_date"
        key, *values = dim_columns(table) if table in DIM_COLUMNS else store.read(table, come).columns

        def hashed(folders: list[str], name: str) -> DataFrame:
            columns = key, values_hash(values).alias(name)
            rows = read_dimension(store, table, folders, columns) if upserted else store.read(table, folders).select(*columns)
            return rows.where(F.col(key).isNotNull()).withColumnRenamed(key, "key")

        old, new = hashed(before if upserted else go, "was"), hashed(come, "is")
        changed = new.join(old, "key", "left").where("was is null or was <> is")
        parts.append(changed.select(F.lit(table).alias("table_name"), F.col("key").cast("string").alias("row_key"), F.expr("if(was is null, 'insert', 'update')").alias("change")))
    feed = store.folders(CHANGES)
    changes = reduce(DataFrame.unionByName, parts) if parts else store.read(CHANGES, []).drop("run")
    return {CHANGES: feed + store.stage(CHANGES, changes.select(F.lit(len(feed) + 1).alias("run"), "*"))}


def upsert_fact(store: TableStore, delta: DataFrame) -> None:
    """Upsert fact rows by fact_key (see `stage_fact_upsert`) and publish them."""
    store.point(stage_fact_upsert(store, delta))


def read_star(store: TableStore) -> dict[str, DataFrame]:
    """The published star tables with their star columns only."""
    out = {}
    for name in STAR_TABLES:
        df = read_dimension(store, name) if name in DIM_COLUMNS and name != "dim_date" else store.read(name)
        out[name] = df.select(*dim_columns(name)) if name in DIM_COLUMNS else df
    return out


def read_audit(store: TableStore) -> DataFrame:
    df = store.read_log(AUDIT_TABLE)
    return df if df is not None else store.spark.createDataFrame([], AUDIT_SCHEMA)


def read_quarantine(store: TableStore, source: str) -> DataFrame | None:
    """One source's quarantine: raw columns, reason, and the run folder."""
    return store.read_log(f"quarantine/{source}")


class _Run:
    def __init__(
        self,
        raw: RawSources,
        store: TableStore,
        run_timestamp: dt.datetime | None,
        stop_before,
        persist_sources: bool = False,
        rules: Mapping[str, RuleSet] = RULES,
        change_feed: bool = False,
    ):
        self.change_feed = change_feed
        self.raw = raw
        self.rules = rules
        self.persist_sources = persist_sources
        self.store = store
        self.spark = store.spark
        self.run_ts = (run_timestamp or dt.datetime.now()).replace(microsecond=0)
        self.run_id = f"{self.run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.stop_before = stop_before
        self.counts: dict[str, tuple[int, int, int]] = {}
        self.latest_purchase: dt.datetime | None = None
        self.persisted: list[DataFrame] = []

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()

    def step(self, name: str) -> None:
        if self.stop_before == name:
            raise RunStopped(f"run {self.run_id} stopped before {name}")

    def quarantine_and_count(self, build: StarBuild, source: str) -> None:
        """Write one source's rejected rows and count the source in the same job.

        The validated rows are kept (memory, then disk) for the cleaning that follows
        if the run was asked to, and so are orders and items behind a mark, which are
        few. The counts are observed before the reject filter, so the quarantine write
        is the only pass over the source at this step.
        For orders the latest accepted purchase time is observed as well.
        """
        keep = self.persist_sources or (build.mark is not None and source in ("orders", "items"))
        tagged = build.counted_items() if source == "items" and not keep else build.tagged(source)
        if keep:
            tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
            self.persisted.append(tagged)
            build._cache[source] = tagged
        ok = F.col(REASON).isNull()
        metrics = [
            F.count(F.lit(1)).alias("total"),
            F.count_if(ok).alias("valid"),
            F.count_if(~ok).alias("invalid"),
        ]
        if source == "orders":
            metrics.append(F.max(F.when(ok, parse_timestamp("order_purchase_timestamp"))).alias("latest"))
        obs = Observation(f"{source}-{self.run_id}")
        observed = tagged.observe(obs, *metrics)
        self.store.append_run(f"quarantine/{source}", self.run_id, observed.filter(~ok))
        # Nothing is observed when the optimizer proves the input empty.
        m = obs.get or tagged.agg(*metrics).first().asDict()
        self.counts[source] = (int(m["total"]), int(m["valid"]), int(m["invalid"]))
        if source == "orders":
            self.latest_purchase = m.get("latest")

    def stage_dimension(self, build: StarBuild, source: str) -> dict[str, list[str]]:
        """Quarantine one dimension source and stage what it changes.

        The source is read whole, but only extracts that the dimension does not hold as
        they are now are upserted. That is known from the second load on.
        """
        self.quarantine_and_count(build, source)
        table, _ = DIMENSION_OF_SOURCE[source]
        rows, folders, ordered = accepted(build.tagged(source)), self.store.folders(table), self.raw.fmt != "csv"
        if not (folders and ordered and "batch_id" in rows.columns):
            return {table: stage_dimension_upsert(self.store, table, build.dimension(source, lineage=True), ordered)}
        held = {r[0]: tuple(r)[1:-1] for r in self.store.read(EXTRACTS_OF[table]).collect() if r.folders == " ".join(folders)}
        found = extract_hashes(rows)
        changed = {e: h for e, h in found.items() if held.get(e) != h}
        if not changed:
            return {}
        of_changed = F.col("batch_id").isin([e for e in changed if e is not None])
        rows = rows.where(of_changed | F.col("batch_id").isNull() if None in changed else of_changed)
        delta = project_dimension(clean(rows, source), table, lineage=True)
        firsts = [h[-1] for h in changed.values()]
        folders = stage_dimension_upsert(self.store, table, delta, first_order=None if None in firsts else min(firsts))
        now = self.spark.createDataFrame([(e, *h, " ".join(sorted(folders))) for e, h in (held | found).items()], EXTRACTS_SCHEMA)
        return {table: folders, EXTRACTS_OF[table]: self.store.stage(EXTRACTS_OF[table], now.coalesce(1))}

    def stage_dimensions(self, build: StarBuild, with_orders: bool = False, sources=DIMENSION_SOURCES) -> dict[str, list[str]]:
        """Quarantine, clean and stage the dimensions; return the folders to publish together.

        The three sources (and, with `with_orders`, the order quarantine) are
        independent Spark jobs, submitted concurrently so small sources do not
        leave the cluster idle.
        """
        with ThreadPoolExecutor(max_workers=4) as pool:
            staged = [pool.submit(self.stage_dimension, build, s) for s in sources]
            if with_orders:
                pool.submit(self.quarantine_and_count, build, "orders").result()
            return {table: folders for f in staged for table, folders in f.result().items()}

    def run(self) -> RunResult:
        try:
            return self._run()
        finally:
            self.release()

    def _run(self) -> RunResult:
        init_star(self.store)
        mark = load_watermark(self.store)
        build = StarBuild(self.raw, mark, self.rules)

        self.step("dimensions")
        staged = self.stage_dimensions(build, with_orders=True)

        new_mark = mark
        if self.counts["orders"][1] > 0:
            # Items first (the fact reads them); then the date dimension and the
            # fact are staged concurrently.
            build.accepted_orders = self.counts["orders"][1]
            self.quarantine_and_count(build, "items")
            self.step("dates")
            dates = keyed_upsert(self.store.read("dim_date"), build.dim_date, ["date_key"])
            self.step("fact")
            with ThreadPoolExecutor(max_workers=2) as pool:
                dates_staged = pool.submit(stage_checked, self.store, "dim_date", dates)
                fact_staged = pool.submit(stage_fact_upsert, self.store, build.fact())
                staged |= {"dim_date": dates_staged.result(), **fact_staged.result()}
            if self.latest_purchase is not None:
                new_mark = self.latest_purchase.strftime("%Y-%m-%d %H:%M:%S")
                if mark is not None and new_mark < mark:
                    new_mark = mark
        else:
            self.counts["items"] = (0, 0, 0)
        if self.change_feed:
            staged |= stage_changes(self.store, staged)
        self.step("fact_commit")
        self.store.point(staged)

        self.step("watermark")
        if new_mark != mark:
            save_watermark(self.store, new_mark)

        self.step("audit")
        rows = [(self.run_ts, s, *self.counts[s]) for s in AUDIT_SOURCES]
        self.store.append(AUDIT_TABLE, self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1))
        return RunResult(self.run_id, self.run_ts, mark, new_mark, dict(self.counts))


def run_load(
    raw: RawSources,
    store: TableStore,
    run_timestamp: dt.datetime | None = None,
    stop_before: str | None = None,
    persist_sources: bool = False,
    rules: Mapping[str, RuleSet] = RULES,
    change_feed: bool = False,
) -> RunResult:
    """Run the load once against a table store.

    The first run (no saved mark) is a full load. Later runs re-read and upsert
    the dimensions in full and load only orders purchased strictly after the
    saved mark. `stop_before` stops the run before one of `STEPS`, leaving
    whatever state a stop at that point leaves. `rules` replaces the built-in
    validation rules per source. Tables that break a constraint fail the load
    (`LoadFailed`) before anything but the quarantine is written. With `change_feed`
    the run's inserts and updates are published with it, in the table of that name.

    Each validated source feeds two to four writes (quarantine, dimension or
    semi join, dates, fact), which read and validate the columns they need again.
    `persist_sources` keeps the validated source on the executors instead; use it
    only for inputs that fit on their disks.
    """
    if stop_before is not None and stop_before not in STEPS:
        raise ValueError(f"unknown step {stop_before!r}; one of {STEPS}")
    return _Run(raw, store, run_timestamp, stop_before, persist_sources, rules, change_feed).run()



def refresh_dimensions(
    raw: RawSources, store: TableStore, sources=DIMENSION_SOURCES
) -> dict[str, tuple[int, int, int]]:
    """Re-read, validate, quarantine, clean and upsert dimension sources.

    By default customers, products and sellers. Nothing is deleted: keys are
    added or their rows replaced whole by a newer record. Returns the audit
    counts of the sources.
    """
    init_star(store)
    r = _Run(raw, store, None, None)
    try:
        store.point(r.stage_dimensions(StarBuild(raw, None), sources=sources))
    finally:
        r.release()
    return r.counts


def publish_checked(store: TableStore, tables: dict[str, DataFrame]) -> tuple[DataFrame, bool]:
    """Stage star tables, check their constraints, and publish them only if clean.

    Nulls are counted while the tables are written and uniqueness on the staged
    files, so the check sees exactly what would be published. The report is
    returned with whether the tables were published, all in one step or not at all.
    """
    init_star(store)
    staged = {name: stage_with_report(store, name, df) for name, df in tables.items()}
    report = reduce(DataFrame.unionByName, [r for _, r, _ in staged.values()])
    report = store.spark.createDataFrame(report.collect(), report.schema)
    if violations_total(report) > 0:
        return report, False
    store.point({name: folders for name, (folders, _, _) in staged.items()})
    return report, True
