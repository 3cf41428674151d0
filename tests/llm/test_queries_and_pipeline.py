"""The ready-made queries and the corpus pipeline on a small folder of tables. All rows are made up for the tests."""

import math
import random
import re
import zlib

import pytest

import corpus_pipeline
from starmart.llm import queries

LETTERS = {"a": "ka ro mi ta ne lo si".split(), "b": "öl sch ung ber zwo fir".split()}


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    rows = [(i, _text(rng, "ab"[i % 2]) + "\nAll rights reserved" * (i % 4 == 0), "ab"[i % 2], "web") for i in range(80)]
    passage = _text(rng, "a", 20)
    rows += [(100 + i, rows[1][1] + f" more{i}", "b", "web") for i in range(5)]  # near copies of document 1
    rows += [(200, _text(rng, "a") + " " + passage + " " + _text(rng, "a"), "a", "web"), (201, None, "a", "web"), (202, "", None, None), (203, "12 34", "a", "web")]
    where = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as long) AS n_chars")
    docs.write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    spark.createDataFrame([(i, i // 2 % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    urls = ["http://www.Example.com/en/x", "https://example.com/en/?q", "http://a.net/fr/", "http://net/de/", "no address", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{where}/pages.parquet")
    return where


def _remainder(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_each_learned_query_holds_out_a_fifth_of_the_documents(spark, folder):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    quality = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(languages) == len(quality) == 89
    assert all(r.held_out == (_remainder(i) == 0) for found in (languages, quality) for i, r in found.items())
    assert all(languages[i].lang_pred == "ab"[i % 2] for i in range(80))
    assert {languages[i].lang_pred for i in (201, 202, 203)} == {"und"}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality.values())


def test_page_rules(spark, folder):
    found = {r.page_id: (r.rule, r.verdict) for r in queries.page_verdicts(spark, folder).collect()}
    assert [found[i] for i in range(4)] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"), (None, "allow")]
    assert {found[4], found[5]} == {(None, "allow")}


def test_pipeline_keeps_clean_documents_once(spark, folder):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "text", "lang", "source", "n_chars"]
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    languages, lines, copies, passages = left
    assert {*range(80), *range(100, 105), 200} == languages.keys() == lines.keys()
    assert not any("reserved" in text for text in lines.values())
    assert copies.keys() == {*range(80), 200} and passages.keys() == {*range(80)}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == passages.keys() and all(r.pieces for r in pieces)
