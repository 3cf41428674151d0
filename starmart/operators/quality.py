"""Data-quality reports on the star: constraints, orphan references, rejects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that may not be null, per star table (keys included).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id", "customer_unique_id"),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_date": (
        "date_key",
        "date",
        "year",
        "month",
        "day",
        "quarter",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
    "fact_orders": ("fact_key", "order_id", "order_item_id", "price", "freight_value"),
}

# Columns whose non-null values must be unique, per star table.
UNIQUE: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_date": ("date_key", "date"),
    "fact_orders": ("fact_key",),
}

# Fact references to dimensions: (reference name, fact column, dimension, key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("customer", "customer_id", "dim_customer", "customer_id"),
    ("product", "product_id", "dim_product", "product_id"),
    ("seller", "seller_id", "dim_seller", "seller_id"),
    ("date", "date_key", "dim_date", "date_key"),
)


def null_counts(table: str) -> list[Column]:
    """An aggregate for each column of a star table that may not be null, named like the column."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL.get(table, ())]


def _constraint_rows(table: str, df: DataFrame, nulls: Mapping[str, int] | None) -> list[DataFrame]:
    parts = []
    columns = NOT_NULL.get(table, ())
    if nulls is not None:
        rows = [(table, f"not_null:{c}", int(nulls[c])) for c in columns]
        parts.append(df.sparkSession.createDataFrame(rows, "table_name string, constraint string, violations bigint"))
    elif columns:
        stack = ", ".join(f"'not_null:{c}', `{c}`" for c in columns)
        parts.append(
            df.agg(*null_counts(table)).selectExpr(f"stack({len(columns)}, {stack}) as (`constraint`, violations)").select(
                F.lit(table).alias("table_name"), "constraint", F.col("violations").cast("bigint")
            )
        )
    for c in UNIQUE.get(table, ()):
        dupes = (
            df.filter(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("violations"))
        )
        parts.append(
            dupes.select(
                F.lit(table).alias("table_name"),
                F.lit(f"unique:{c}").alias("constraint"),
                F.col("violations").cast("bigint"),
            )
        )
    return parts


def constraint_check(tables: Mapping[str, DataFrame], nulls: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """One row per constraint: table_name, constraint, violations.

    Not-null counts come from one aggregate per table, or are given in `nulls`
    where a write has observed them (see `null_counts`); each uniqueness check is
    a grouped count of one column whose partial aggregation runs before the shuffle.
    """
    parts = [p for table, df in tables.items() for p in _constraint_rows(table, df, nulls and nulls[table])]
    return reduce(DataFrame.unionByName, parts)


def violations_total(report: DataFrame) -> int:
    """Sum of violations in a constraint report (one small aggregate)."""
    row = report.agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("v")).first()
    return int(row["v"]) if row is not None else 0


def foreign_key_orphans(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null reference matches no dimension row.

    Each reference is looked up once, however many fact rows hold it: their distinct
    values, reduced before the shuffle, are joined with the dimensions' keys. Only
    values without a match, few in a sound star, are then looked for in the fact.
    Null references are not orphans.
    """
    references = F.array(
        *[F.struct(F.lit(name).alias("reference"), F.col(c).cast("string").alias("value")) for name, c, _, _ in REFERENCES]
    )
    refs = fact.select("fact_key", F.inline(references)).filter(F.col("value").isNotNull())
    keys = [
        dims[dim].select(F.lit(name).alias("reference"), F.col(key).cast("string").alias("value"))
        for name, _, dim, key in REFERENCES
    ]
    known = reduce(DataFrame.unionByName, keys)
    unknown = refs.select("reference", "value").distinct().join(known, ["reference", "value"], "left_anti")
    return refs.join(unknown, ["reference", "value"]).select("fact_key", "reference", "value")


def reason_counts(quarantine: DataFrame, by: Sequence[str] = ("source_table", "quarantine_reason")) -> DataFrame:
    """Rows lost per source and reason."""
    return quarantine.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
