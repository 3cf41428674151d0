"""Raw documents to training data: five filters and edits, each a written table that the next stage reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import staged, table
from starmart.llm.decontaminate import without_passages
from starmart.llm.language_id import identify_language, learn_languages
from starmart.llm.line_dedup import drop_common_lines
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.sentence_pieces import encode_pieces


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; the rest, without letters or like none of them, goes."""
    found = identify_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), learn_languages(docs))
    return found.where("accepted").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_common_lines(docs, min_documents=10).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_passages(docs, table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return encode_pieces(docs).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("known languages", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; every stage's result is written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
