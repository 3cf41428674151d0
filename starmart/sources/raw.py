"""Raw landing sources: the catalog of marketplace extracts and their readers.

Every business column is read as text and bound by name. Standard missing-value
tokens become null; every other value is kept byte for byte, untrimmed, so that
validation sees what the file held and quarantine can keep the raw row.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import missing_to_null

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """One raw extract: its table name, business columns and landing order."""

    name: str
    table: str
    columns: tuple[str, ...]
    has_row_seq: bool = True

    @property
    def landing_columns(self) -> tuple[str, ...]:
        return ("batch_id", "row_seq") if self.has_row_seq else ("batch_id",)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + self.landing_columns


SOURCES: dict[str, Source] = {
    s.name: s
    for s in (
        Source(
            "customers",
            "raw_customers",
            (
                "customer_id",
                "customer_unique_id",
                "customer_zip_code_prefix",
                "customer_city",
                "customer_state",
            ),
        ),
        Source(
            "sellers",
            "raw_sellers",
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        ),
        Source(
            "products",
            "raw_products",
            (
                "product_id",
                "product_category_name",
                "product_name_length",
                "product_description_length",
                "product_photos_qty",
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
        ),
        Source(
            "orders",
            "raw_orders",
            (
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
        ),
        Source(
            "items",
            "raw_order_items",
            (
                "order_id",
                "order_item_id",
                "product_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
        ),
        Source(
            "payments",
            "raw_payments",
            (
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
            has_row_seq=False,
        ),
        Source(
            "reviews",
            "raw_reviews",
            (
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
                "review_creation_date",
                "review_answer_timestamp",
            ),
            has_row_seq=False,
        ),
    )
}

# The five sources a star load reads, in processing order.
STAR_SOURCES = ("customers", "products", "sellers", "orders", "items")


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{SOURCES[name].table}.{fmt}"


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in every string column."""
    cols = [
        missing_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


# CSV as delivered: a header line, quotes doubled inside quotes, line breaks kept in
# quoted values, every value as text with its white space. A file whose header
# differs from the first file's is refused instead of read by position.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "inferSchema": "false", "enforceSchema": "false"}

# Files are ranked in steps of 8 TiB, so that a rank and a place in its file make one number.
_MOST_FILE_BYTES = 1 << 43
# Rows that one task can read are numbered below 2^33 by Spark.
_ROWS_PER_TASK = 1 << 33


def landing_order(df: DataFrame, files: list[str]) -> DataFrame:
    """Add `row_seq`: rows of later files, by name, and rows further down in a file come later.

    A file may be read by several tasks, each from another byte on. A row's place is
    that byte plus its number in the task. Since a row takes a byte at least, it
    stays below the place of the next task's rows. The numbers order the rows of one
    read; they are not comparable with those of another delivery.
    """
    # Spark writes one and the same file as `file:///a` in listings and `file:/a` in rows.
    scheme = r"^[^:/]+:/+"
    place = F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % F.lit(_ROWS_PER_TASK)
    placed = df.withColumn("__place", place).withColumn(
        "__file", F.regexp_replace(F.col("_metadata.file_path"), scheme, "")
    )
    names = [re.sub(scheme, "", f) for f in sorted(files, key=unquote)]
    ranks = df.sparkSession.createDataFrame(list(enumerate(names)), "__rank long, __file string")
    return (
        placed.join(F.broadcast(ranks), "__file", "left")  # a row per file: the source itself is not shuffled
        .withColumn("row_seq", F.col("__rank") * F.lit(_MOST_FILE_BYTES) + F.col("__place"))
        .drop("__file", "__rank", "__place")
    )


def csv_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Options to read a delivered CSV source: by several tasks per file if no value holds a line break.

    A quoted value that goes on in the next line leaves a line with an odd number of
    quotes. Looking for one takes a quick pass over the lines, which is spared
    where all files together are too small to be split.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark._jsc.sc().hadoopConfiguration()).getContentSummary(folder).getLength()
    if size <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        return CSV_OPTIONS
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return {**CSV_OPTIONS, "multiLine": str(broken).lower()}


def read_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    max_batch: int | None = None,
    min_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read one raw source with missing-value tokens as nulls.

    Columns are bound by name: the catalog columns that exist come first in
    catalog order, and columns the catalog does not know are dropped. An absent
    catalog column stays absent, so validation can reject the source for it.
    `max_batch` reads the source as it stood at that extract (batch_id <= n);
    `min_batch` reads only the extracts from that one on (batch_id >= n).
    CSV files are read with a header and every column as text; where they carry
    no `row_seq`, the order of files and rows stands in for it. Other CSV options
    can be given by name. An unknown
    source name raises ValueError; a missing file raises FileNotFoundError.
    """
    if name not in SOURCES:
        raise ValueError(f"unknown source {name!r}; one of {sorted(SOURCES)}")
    src = SOURCES[name]
    path = source_path(source_dir, name, fmt)
    if not source_exists(spark, source_dir, name, fmt):
        raise FileNotFoundError(path)
    if fmt == "csv":
        df = spark.read.options(**({**CSV_OPTIONS, **options} if options else csv_options(spark, path))).csv(path)
        if src.has_row_seq and "row_seq" not in df.columns:
            df = landing_order(df, df.inputFiles())
        for c in src.landing_columns:
            if c in df.columns:
                df = df.withColumn(c, F.col(c).cast("int" if c == "batch_id" else "long"))
    else:
        df = spark.read.parquet(path)
    present = [c for c in src.all_columns if c in df.columns]
    df = normalize_missing(df.select(*present))
    if max_batch is not None:
        df = df.filter(F.col("batch_id") <= F.lit(max_batch))
    if min_batch is not None:
        df = df.filter(F.col("batch_id") >= F.lit(min_batch))
    return df


def source_exists(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name, fmt))
    return path.getFileSystem(spark._jsc.sc().hadoopConfiguration()).exists(path)


def source_scan(spark: SparkSession, source_dir: str, name: str = "orders") -> DataFrame:
    """A raw source as text with missing values as null, every row kept."""
    return read_source(spark, source_dir, name)


ALL_SOURCES = ("customers", "orders", "items", "products", "payments", "sellers", "reviews")


def _present_sources(spark: SparkSession, source_dir: str, fmt: str) -> list[str]:
    """The sources found under a folder; a warning names each missing one."""
    found = []
    for name in ALL_SOURCES:
        if source_exists(spark, source_dir, name, fmt):
            found.append(name)
        else:
            log.warning("raw source %s not found under %s; skipped", name, source_dir)
    return found


def source_profile(spark: SparkSession, source_dir: str, fmt: str = "csv") -> DataFrame:
    """Rows, missing values and distinct values of every business column of the sources present.

    Values are counted per column before they are brought together, so a
    frequent value costs one row per task.
    """
    parts = []
    for name in _present_sources(spark, source_dir, fmt):
        df = read_source(spark, source_dir, name, fmt)
        columns = [c for c in SOURCES[name].columns if c in df.columns]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        counted = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        # A source without rows still has its columns.
        listed = spark.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, n long")
        parts.append(
            counted.unionByName(listed)
            .groupBy(F.lit(name).alias("source_table"), "column_name")
            .agg(
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing_count"),
                F.count("value").alias("distinct_count"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "source_table string, column_name string, row_count long, missing_count long, distinct_count long"
        )
    return reduce(DataFrame.unionByName, parts)


def seven_source_scan(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Row counts of all seven raw sources; a missing source is skipped with a warning.

    All counts come from one Spark job: each source contributes a one-row
    aggregate, and the aggregates are unioned.
    """
    parts = []
    for name in _present_sources(spark, source_dir, fmt):
        path = source_path(source_dir, name, fmt)
        df = spark.read.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source_table"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "source_table string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)
