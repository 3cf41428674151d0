"""Token ids, URL rules and vector search against libraries and plain Python. All rows are made up for the tests."""

import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken

from starmart.llm.packing import PATTERN, best_fit, default_ranks, load_ranks, pack_tokens
from starmart.llm.sentence_pieces import decode_pieces, default_model, encode_pieces
from starmart.llm.url_filter import judge_urls
from starmart.llm.vector_search import top_inner_products

TEXTS = ["Hello  world", " a\nb", "", None, "a   ", "émoji \U0001f600 x\t.", "<s> a</s>", "a\0b", "\u3000a", "a b   c\n\n d\t\te \n f", "x\t\ty  \tz", "don't stop\n  now ",
         "日本語のテキスト。 Привет, мир!", "    def f(x):\n        return x\r\n", "internationalization " * 900, "ab" * 4000, "é \né\u2003 \u00a0q", " \n ", "\n", "1 2  3!\n!!  q"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    more = ["".join(rng.choices("ab é\n  .,1", k=rng.randint(1, 200))) for _ in range(200)]
    return spark.createDataFrame(list(enumerate(TEXTS + more)), "doc_id long, text string")


def test_pieces_are_those_of_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in decode_pieces(encode_pieces(docs, verify=True)).collect():
        assert r.pieces == (None if r.text is None else library.encode(r.text)), r.text
        assert r.decoded == r.text and r.round_trip


def test_long_runs_of_spaces_become_the_pieces_of_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = [" " * 100_000 + "x", "a" + " " * 33_333, "  b" * 500]
    found = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), verify=True).collect()
    assert all(r.pieces == library.encode(r.text) and r.round_trip for r in found) and len(found) == 3


def test_packed_sequences_give_every_text_back(docs):
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=load_ranks(default_ranks()), special_tokens={})
    found = {}
    for r in pack_tokens(docs, length=64).collect():
        assert len(r.input_ids) == len(r.position_ids) == 64 and r.segment_ends[0] == 0
        for a, b, key, offset in zip(r.segment_ends[:-1], r.segment_ends[1:], r["keys"], r.offsets, strict=True):
            assert r.position_ids[a:b] == list(range(b - a))
            found.setdefault(key, {})[offset] = r.input_ids[a:b]
        assert set(r.input_ids[r.segment_ends[-1]:]) <= {50256}
    for r in docs.collect():
        parts = found[r.doc_id]
        assert [i for o in sorted(parts) for i in parts[o]] == [*encoding.encode_ordinary(r.text or ""), 50256]


def test_best_fit_takes_the_tightest_room():
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 101, 500)
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(room) if free >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(100 - length)
    made = best_fit(lengths, 100)
    assert sorted(i for s in made for i in s) == list(range(500))
    assert sorted(100 - lengths[s].sum() for s in made) == sorted(room)


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "ex.com", "/en/"), ("allow", "www.ex.com", "/en/"), ("block", "net", "/e"), ("block", "all.org", ""), ("allow", "net", "/en/x/yz")]
    urls = ["http://ex.com/en/1", "HTTP://WWW.Ex.com/en/?q", "https://a.b.ex.com/en", "x://ex.com", "x://ex.com?/en/", None, "", "no scheme.com/en/", "a://b.net/english", "a://b.net/en/x/yzz",
            "a://b.net/en/x/y", "a://all.org", "a://sub.all.org/#x", "a://notall.org/", "a://://x", "a://" + "s." * 300 + "com/" + "d/" * 3000, "a://.com/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, verdict string")
    found = judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string")).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), len(h), a == "block", h + p, a) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits) if fits else (0, 0, 0, None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[3], best[4]), r.url


def test_best_inner_products(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (300, 8)).round(1))]
    rows[7] = (7, rows[50][1])
    odd = [(900, None), (901, [0.1, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [0.1] * 8), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect())
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert found == expected
    again = vectors.where("vec_id % 50 = 0")
    assert sorted(tuple(r) for r in top_inner_products(vectors, again.union(again), k=5).collect()) == expected
    few = vectors.where("vec_id < 3")
    assert top_inner_products(few, few.where("vec_id = 0")).count() == 2
