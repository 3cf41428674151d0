"""Dimension builders: project cleaned source rows onto the star's dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import whole_int
from starmart.operators.dedup import latest_by_key

# Star dimension columns with their types, key first.
DIM_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_customer": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "dim_product": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "int"),
        ("product_length_cm", "int"),
        ("product_height_cm", "int"),
        ("product_width_cm", "int"),
    ),
    "dim_seller": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "dim_date": (
        ("date_key", "int"),
        ("date", "date"),
        ("year", "int"),
        ("month", "int"),
        ("day", "int"),
        ("quarter", "int"),
        ("day_of_week", "int"),
        ("day_name", "string"),
        ("is_weekend", "int"),
    ),
}

# Which cleaned source feeds which dimension, and the dimension key.
DIMENSION_OF_SOURCE = {
    "customers": ("dim_customer", "customer_id"),
    "products": ("dim_product", "product_id"),
    "sellers": ("dim_seller", "seller_id"),
}

# Dimension tables keep the landing order of the raw row they came from, so an
# upsert can refuse to replace a row with an older one and a reader can trace a
# row back to its source record. Readers of the star select the listed columns.
LINEAGE = "row_seq"


def dim_columns(table: str) -> list[str]:
    return [c for c, _ in DIM_COLUMNS[table]]


def dim_schema(table: str, lineage: bool = False) -> str:
    cols = [f"{c} {t}" for c, t in DIM_COLUMNS[table]]
    if lineage:
        cols.append(f"{LINEAGE} bigint")
    return ", ".join(cols)


def _typed(df: DataFrame, table: str) -> list[Column]:
    out = []
    for c, t in DIM_COLUMNS[table]:
        if c not in df.columns:
            out.append(F.lit(None).cast(t).alias(c))
        elif t == "int":
            out.append(whole_int(F.col(c)).alias(c))
        else:
            out.append(F.col(c).cast(t).alias(c))
    return out


def project_dimension(cleaned: DataFrame, table: str, lineage: bool = False) -> DataFrame:
    """Latest cleaned row per key, projected and typed for a dimension table.

    Integer columns (zip prefixes, product measures) are read as whole numbers:
    "01310" gives 1310, "12.0" gives 12, "12345-000" gives null. Absent source
    columns become typed nulls.
    """
    key = DIM_COLUMNS[table][0][0]
    latest = latest_by_key(cleaned, [key])
    cols = _typed(latest, table)
    if lineage:
        cols.append(F.col(LINEAGE).cast("bigint").alias(LINEAGE))
    return latest.select(*cols)


def dim_date_from_dates(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """A sparse date dimension: one row per distinct non-null date.

    day_of_week runs from 1 (Monday) to 7 (Sunday); day_name is the full English
    name; is_weekend is 1 on Saturday and Sunday.
    """
    d = F.col("date")
    distinct = dates.select(F.col(date_col).cast("date").alias("date")).filter(d.isNotNull()).distinct()
    dow = F.weekday(d) + 1
    return distinct.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow >= 6, 1).otherwise(0).cast("int").alias("is_weekend"),
    )


def purchase_dates(cleaned_orders: DataFrame) -> DataFrame:
    """Distinct non-null purchase dates of cleaned orders (`purchase_date`)."""
    return (
        cleaned_orders.select(F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .filter(F.col("purchase_date").isNotNull())
        .distinct()
    )
