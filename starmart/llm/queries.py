"""Ready-made queries: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import held_out, table
from starmart.llm.decontaminate import benchmark_passages
from starmart.llm.language_id import identify_language, learn_languages
from starmart.llm.line_dedup import drop_common_lines
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_tokens
from starmart.llm.quality_crf import learn_quality, score_quality
from starmart.llm.sentence_pieces import encode_pieces
from starmart.llm.term_divergence import source_divergence
from starmart.llm.url_filter import judge_urls
from starmart.llm.vector_search import top_inner_products

#: Rules for page URLs: action, host, path.
URL_RULES = """
    SELECT * FROM VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules (action, host, path)
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from models learned on four fifths of the labelled documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 0))
    models = learn_languages(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), models).drop("text")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more documents share them, and the digest of what is left."""
    docs = drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text"), percent=85).drop("text")


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its number of edits."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    docs = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), verify=True)
    return docs.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "round_trip")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 2048."""
    return pack_tokens(table(spark, folder, "documents"), length=2048)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 0))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    field = learn_quality(docs.where("not held_out").join(labels, "doc_id"))
    return score_quality(docs, field).drop("text")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the 200 terms that mark each source most."""
    return source_divergence(table(spark, folder, "documents"), min_documents=3, top_terms=200)
