"""Incremental loads over successive extracts, run for real or analysed in one plan.

`replay_extracts` runs the load once per extract (run r sees rows with
batch_id <= r), reading and writing the watermark between runs, exactly as a
scheduler would.

`IncrementalHistory` answers questions about the same sequence of runs without
running them: which rows each run keeps, what it audits and quarantines, how
the mark moves and what the fact holds at the end. It relies on one property
of the job: the mark after run r is the latest accepted purchase time (to the
second) of any order row with batch_id <= r, because every accepted row newer
than the previous mark is kept by the run that first sees it. So the marks are
a grouped maximum, one value per extract. And because marks never fall, the
runs that keep an order row are consecutive: they start with its extract and
end where the mark passes its purchase time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip
from starmart.functions.times import format_timestamp, parse_timestamp, strictly_after, subsecond_digits
from starmart.operators.clean import clean
from starmart.operators.dedup import latest_by_key
from starmart.operators.dimensions import dim_date_from_dates
from starmart.operators.facts import build_fact
from starmart.operators.validate import REASON, validate
from starmart.plans.pipeline import RunResult, run_load
from starmart.plans.star import DIMENSION_SOURCES, RawSources
from starmart.plans.warehouse import TableStore
from starmart.sources.raw import STAR_SOURCES, read_source


def extract_count(spark: SparkSession, source_dir: str, sources=STAR_SOURCES) -> int:
    """Number of extracts: the largest batch_id of the sources."""
    batches = [read_source(spark, source_dir, s).select("batch_id") for s in sources]
    row = reduce(DataFrame.unionByName, batches).agg(F.max("batch_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def replay_extracts(
    spark: SparkSession, source_dir: str, store: TableStore, runs: int | None = None, change_feed: bool = False
) -> list[RunResult]:
    """Run the load once per extract, 1..runs, against one table store."""
    runs = extract_count(spark, source_dir) if runs is None else runs
    return [run_load(RawSources(spark, source_dir, max_batch=r), store, change_feed=change_feed) for r in range(1, runs + 1)]


@dataclass
class IncrementalHistory:
    """What runs 1..runs of the incremental load do, as DataFrames.

    With `lookback`, a run re-reads orders purchased up to that long before the
    saved mark instead of only those after it.
    """

    spark: SparkSession
    source_dir: str
    runs: int
    lookback: dt.timedelta = dt.timedelta(0)

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, runs: int | None = None) -> IncrementalHistory:
        return cls(spark, source_dir, extract_count(spark, source_dir) if runs is None else runs)

    def _raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def _each_run_from(self, first: str) -> F.Column:
        return F.explode(F.sequence(F.col(first).cast("int"), F.lit(self.runs)))

    @cached_property
    def tagged_orders(self) -> DataFrame:
        return validate(self._raw("orders"), "orders").withColumn(
            "__ts", parse_timestamp("order_purchase_timestamp")
        )

    # ---- marks --------------------------------------------------------------
    @cached_property
    def _marks(self) -> list[tuple[int, dt.datetime | None, dt.datetime | None]]:
        """Run, mark in force during it, mark after it. One row per extract reaches the driver."""
        latest = dict(
            self.tagged_orders.filter(F.col(REASON).isNull() & F.col("__ts").isNotNull())
            .groupBy("batch_id")
            .agg(F.max("__ts"))
            .collect()
        )
        marks = []
        mark = None
        for run in range(1, self.runs + 1):
            after = max((m for m in (mark, latest.get(run)) if m is not None), default=None)
            marks.append((run, mark, after))
            mark = after
        return marks

    @property
    def marks(self) -> DataFrame:
        """run, mark_before (in force during the run) and mark_after, as timestamps."""
        return self.spark.createDataFrame(self._marks, "run int, mark_before timestamp_ntz, mark_after timestamp_ntz")

    # ---- rows and the runs that keep them -----------------------------------
    @cached_property
    def kept_orders(self) -> DataFrame:
        """Raw order rows kept by any run, with the last run that keeps them."""
        bounds = [None if before is None else str(before - self.lookback) for _, before, _ in self._marks]
        in_force = F.array(*[F.lit(b) for b in bounds]).cast("array<timestamp_ntz>")
        has_fraction = subsecond_digits("order_purchase_timestamp") > F.lit("000000000")

        def passes(mark: F.Column) -> F.Column:
            later = (F.col("__ts") > mark) | ((F.col("__ts") == mark) & F.col("__fraction"))
            return mark.isNull() | F.coalesce(later, F.lit(False))

        # The runs whose mark a row passes are the first ones, so their number is the last of them.
        return (
            self.tagged_orders.withColumn("__fraction", has_fraction)
            .withColumn("last_run", F.size(F.filter(in_force, passes)))
            .filter(F.col("batch_id") <= F.col("last_run"))
            .drop("__fraction")
        )

    @cached_property
    def order_runs(self) -> DataFrame:
        """Every (raw order row, run) in which the run keeps the row.

        A run's own mark passes every order it accepts, so without a lookback
        nearly every row has one run.
        """
        return self.kept_orders.withColumn("run", F.explode(F.sequence(F.col("batch_id").cast("int"), "last_run")))

    @cached_property
    def accepted_order_runs(self) -> DataFrame:
        """(order_id, run) for every order accepted by a run, order ids trimmed."""
        return (
            self.order_runs.filter(F.col(REASON).isNull())
            .select(strip("order_id").alias("order_id"), "run")
            .distinct()
        )

    @cached_property
    def item_runs(self) -> DataFrame:
        """Every (raw item row, run) in which the item matches an accepted order."""
        items = validate(self._raw("items"), "items")
        return items.join(self.accepted_order_runs, "order_id").filter(F.col("batch_id") <= F.col("run"))

    # ---- reports ------------------------------------------------------------
    def watermark_history(self) -> DataFrame:
        return self.marks.select("run", format_timestamp("mark_after").alias("last_processed_timestamp"))

    def late_orders(self) -> DataFrame:
        """Order rows whose purchase time was already passed by the mark on arrival."""
        marks = F.broadcast(self.marks.select(F.col("run").alias("batch_id"), "mark_before"))
        arrived = self.tagged_orders.join(marks, "batch_id")
        late = arrived.filter(
            F.col("__ts").isNotNull()
            & F.col("mark_before").isNotNull()
            & ~strictly_after("order_purchase_timestamp", F.col("mark_before"))
        )
        return late.select(
            "row_seq",
            "order_id",
            F.col("__ts").alias("order_purchase_timestamp"),
            "batch_id",
            format_timestamp("mark_before").alias("mark_at_arrival"),
        )

    def _runs_with_orders(self) -> DataFrame:
        return self.accepted_order_runs.select("run").distinct()

    def scan_counts(self) -> DataFrame:
        """Per run: rows read against rows kept, for orders and items."""
        runs = self.spark.range(1, self.runs + 1).select(F.col("id").cast("int").alias("run"))

        def read_per_run(name: str) -> DataFrame:
            per_batch = self._raw(name).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
            return (
                per_batch.select(self._each_run_from("batch_id").alias("run"), "n")
                .groupBy("run")
                .agg(F.sum("n").alias("rows_read"))
            )

        orders_kept = self.order_runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows_kept"))
        items_kept = self.item_runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows_kept"))
        active = self._runs_with_orders().withColumn("__active", F.lit(True))
        orders = runs.join(read_per_run("orders"), "run", "left").join(orders_kept, "run", "left")
        items = (
            runs.join(read_per_run("items"), "run", "left")
            .join(items_kept, "run", "left")
            .join(active, "run", "left")
            .withColumn("rows_read", F.when(F.col("__active"), F.col("rows_read")))
        )

        def shape(df: DataFrame, name: str) -> DataFrame:
            return df.select(
                "run",
                F.lit(name).alias("source_table"),
                F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
            )

        return shape(orders, "orders").unionByName(shape(items, "items"))

    def _counted(self, df: DataFrame, name: str, by: str = "run") -> DataFrame:
        return df.groupBy(by).agg(
            F.lit(name).alias("source_table"),
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col(REASON).isNull()).alias("valid_records"),
            F.count_if(F.col(REASON).isNotNull()).alias("invalid_records"),
        )

    def _counted_dimension(self, source: str) -> DataFrame:
        """Every run reads all extracts so far: counts per extract, added up per run."""
        per_extract = self._counted(validate(self._raw(source), source), source, by="batch_id")
        counts = ("total_records", "valid_records", "invalid_records")
        return (
            per_extract.withColumn("run", self._each_run_from("batch_id"))
            .groupBy("run", "source_table")
            .agg(*[F.sum(c).alias(c) for c in counts])
        )

    def audit_log(self) -> DataFrame:
        """Per run and source: rows read after filters, accepted and rejected."""
        parts = [self._counted_dimension(s) for s in DIMENSION_SOURCES]
        parts.append(self._counted(self.order_runs, "orders"))
        parts.append(self._counted(self.item_runs, "items"))
        counted = parts[0]
        for p in parts[1:]:
            counted = counted.unionByName(p)
        grid = self.spark.range(1, self.runs + 1).select(
            F.col("id").cast("int").alias("run"),
            F.explode(F.array(*[F.lit(s) for s in STAR_SOURCES])).alias("source_table"),
        )
        return grid.join(counted, ["run", "source_table"], "left").select(
            "run",
            "source_table",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("total_records", "valid_records", "invalid_records")
            ],
        )

    def quarantine_log(self) -> DataFrame:
        """Per run, every rejected row: dimensions again in every run that reads them."""
        parts = [
            validate(self._raw(s), s).filter(F.col(REASON).isNotNull()).select(
                self._each_run_from("batch_id").alias("run"), F.lit(s).alias("source_table"), "row_seq", REASON
            )
            for s in DIMENSION_SOURCES
        ]
        parts.append(
            self.order_runs.filter(F.col(REASON).isNotNull()).select(
                "run", F.lit("orders").alias("source_table"), "row_seq", REASON
            )
        )
        parts.append(
            self.item_runs.filter(F.col(REASON).isNotNull()).select(
                "run", F.lit("items").alias("source_table"), "row_seq", REASON
            )
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---- the star after the last run ---------------------------------------
    def final_fact(self) -> DataFrame:
        """The fact after the last run.

        Each order's fact rows were last written by the last run that accepted
        it; that run saw every earlier item of the order, so its rows replace
        all earlier ones. The fact is therefore built from, per order, the
        order and item rows of that last run.
        """
        accepted_rows = self.kept_orders.filter(F.col(REASON).isNull()).withColumn(
            "__order", F.struct("last_run", "row_seq")
        )
        orders = latest_by_key(accepted_rows, [strip("order_id")], order_col="__order")
        last = orders.select(strip("order_id").alias("order_id"), "last_run")
        items = (
            validate(self._raw("items"), "items")
            .filter(F.col(REASON).isNull())
            .join(last, "order_id")
            .filter(F.col("batch_id") <= F.col("last_run"))
            .drop("last_run", REASON)
        )
        orders = orders.drop("__order", "__ts", "last_run", REASON)
        return build_fact(clean(orders, "orders"), clean(items, "items"))

    def final_dim_date(self) -> DataFrame:
        accepted = self.kept_orders.filter(F.col(REASON).isNull() & F.col("__ts").isNotNull())
        return dim_date_from_dates(accepted.select(F.to_date("__ts").alias("date")))


def rows_gained(fact: DataFrame, base: DataFrame) -> DataFrame:
    """Rows of `fact` that `base` lacks (`new`) or holds with other values (`updated`)."""
    values = F.struct(*[c for c in fact.columns if c != "fact_key"])
    before = base.select("fact_key", values.alias("__before"), F.lit(True).alias("__known"))
    return (
        fact.withColumn("__now", values)
        .join(before, "fact_key", "left")
        .filter(F.col("__known").isNull() | ~F.col("__now").eqNullSafe(F.col("__before")))
        .select(*fact.columns, F.when(F.col("__known"), "updated").otherwise("new").alias("gain"))
    )
