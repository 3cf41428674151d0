"""The retail star as one lazy plan over the raw sources.

`StarBuild` wires sources, validation, cleaning and the builders together for
one run: everything is a DataFrame until a caller writes or collects it, so
Catalyst sees whole plans and prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip
from starmart.functions.times import strictly_after
from starmart.operators.clean import clean
from starmart.operators.dimensions import (
    DIMENSION_OF_SOURCE,
    dim_date_from_dates,
    project_dimension,
)
from starmart.operators.facts import active_items, build_fact, possible_items
from starmart.operators.validate import REASON, RULES, RuleSet, accepted, validate
from starmart.sources.raw import read_source

DIMENSION_SOURCES = ("customers", "products", "sellers")


@dataclass
class RawSources:
    """Raw landing tables under one directory, optionally as of one extract.

    `max_batch` gives the sources as they stood at extract r: rows with
    batch_id <= r. `min_batch` keeps only extracts from that one on.
    """

    spark: SparkSession
    source_dir: str
    fmt: str = "parquet"
    max_batch: int | None = None
    min_batch: int | None = None

    def read(self, name: str) -> DataFrame:
        return read_source(
            self.spark, self.source_dir, name, fmt=self.fmt, max_batch=self.max_batch, min_batch=self.min_batch
        )


def mark_literal(mark: str | None) -> Column:
    """A saved watermark (yyyy-MM-dd HH:mm:ss) as a timestamp_ntz literal."""
    if mark is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(mark).cast("timestamp_ntz")


def watermark_filter(raw_orders: DataFrame, mark: str | None) -> DataFrame:
    """Order rows purchased strictly after the mark, at full precision.

    Runs before validation on the raw text. With no mark every row is kept;
    with a mark, unparseable and missing times are dropped.
    """
    if mark is None:
        return raw_orders
    return raw_orders.filter(strictly_after("order_purchase_timestamp", mark_literal(mark)))


def new_mark(cleaned_orders: DataFrame) -> DataFrame:
    """One row: the latest purchase time (whole seconds), null when none."""
    return cleaned_orders.agg(F.max("order_purchase_timestamp").alias("mark"))


@dataclass
class StarBuild:
    """One run's star as lazy DataFrames.

    mark: the saved watermark in force (None for a full load).
    rules: validation rules per source; a source without any accepts every row.
    accepted_orders: how many order rows the run accepts, once they are counted.
    """

    raw: RawSources
    mark: str | None = None
    rules: Mapping[str, RuleSet] = field(default_factory=lambda: RULES)
    accepted_orders: int | None = None
    _cache: dict = field(default_factory=dict)

    def source(self, name: str) -> DataFrame:
        return self.raw.read(name)

    # ---- per-source validation and cleaning -------------------------------
    def _validate(self, df: DataFrame, name: str) -> DataFrame:
        return validate(df, self.rules.get(name, RuleSet()))

    def tagged(self, name: str) -> DataFrame:
        """Rows read by this run after its filters, with their reason."""
        if name not in self._cache:
            if name == "orders":
                df = watermark_filter(self.source("orders"), self.mark)
            elif name == "items":
                df = self.active_items
            elif name == "payments":
                df = active_items(self.source("payments"), self.cleaned("orders"))
            else:
                df = self.source(name)
            self._cache[name] = self._validate(df, name)
        return self._cache[name]

    def cleaned(self, name: str) -> DataFrame:
        return clean(accepted(self.tagged(name)), name)

    def rejected(self, name: str) -> DataFrame:
        return self.tagged(name).filter(F.col(REASON).isNotNull())

    @cached_property
    def active_items(self) -> DataFrame:
        items, orders = self.source("items"), self.cleaned("orders")
        if self.mark is not None and self.accepted_orders:
            items = possible_items(items, orders, self.accepted_orders)
        return active_items(items, orders)

    def counted_items(self) -> DataFrame:
        """`tagged("items")` without the values of accepted rows, so that only their order ids are shuffled for the match."""
        tagged = self._validate(self.source("items"), "items")
        kept = [F.col(c) if c in ("order_id", REASON) else F.when(F.col(REASON).isNotNull(), F.col(c)).alias(c) for c in tagged.columns]
        return active_items(tagged.select(*kept), self.cleaned("orders"))

    # ---- star tables -------------------------------------------------------
    def dimension(self, source: str, lineage: bool = False) -> DataFrame:
        table, _ = DIMENSION_OF_SOURCE[source]
        return project_dimension(self.cleaned(source), table, lineage=lineage)

    @property
    def dim_customer(self) -> DataFrame:
        return self.dimension("customers")

    @property
    def dim_product(self) -> DataFrame:
        return self.dimension("products")

    @property
    def dim_seller(self) -> DataFrame:
        return self.dimension("sellers")

    @property
    def dim_date(self) -> DataFrame:
        return dim_date_from_dates(self.cleaned("orders").select(F.to_date("order_purchase_timestamp").alias("date")))

    def fact_items(self) -> DataFrame:
        """Cleaned, accepted items that can belong to an accepted order.

        Behind a mark few items match, and persisted ones need no other pass: then
        the items matched to this run's orders are used. Otherwise the match is left to
        the fact's join with the orders: an item matches only when its raw
        order id equals a trimmed accepted id, which requires that the raw id
        carries no outer white space, so padded ids are dropped here and the
        semi join (a second pass over the orders) is not needed.
        """
        if self.mark is not None or ("items" in self._cache and self._cache["items"].is_cached):
            return self.cleaned("items")
        items = self.source("items")
        unpadded = items.filter(F.col("order_id") == strip("order_id"))
        return clean(accepted(self._validate(unpadded, "items")), "items")

    def fact(self, default_date_key: int | None = None) -> DataFrame:
        return build_fact(self.cleaned("orders"), self.fact_items(), default_date_key=default_date_key)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
            "dim_date": self.dim_date,
            "fact_orders": self.fact(),
        }

    # ---- run reports -------------------------------------------------------
    def quarantine(self, sources=("customers", "products", "sellers", "orders", "items")) -> DataFrame:
        """source_table, row_seq and reason of every rejected row of this run."""
        parts = [
            self.rejected(s).select(F.lit(s).alias("source_table"), F.col("row_seq"), F.col(REASON))
            for s in sources
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def audit_counts(self, sources=("customers", "products", "sellers", "orders", "items")) -> DataFrame:
        """Per source: rows read after filters, accepted and rejected."""
        parts = [
            self.tagged(s).agg(
                F.lit(s).alias("source_table"),
                F.count(F.lit(1)).alias("total_records"),
                F.count_if(F.col(REASON).isNull()).alias("valid_records"),
                F.count_if(F.col(REASON).isNotNull()).alias("invalid_records"),
            )
            for s in sources
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


__all__ = [
    "DIMENSION_SOURCES",
    "RawSources",
    "StarBuild",
    "mark_literal",
    "new_mark",
    "watermark_filter",
]
