"""Fingerprints, hard negatives and source divergences against plain Python. All rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as negatives
from starmart.llm.fingerprints import fingerprint_versions, first_difference, likeness, merkle_tree
from starmart.llm.term_divergence import source_divergence

LONG = "One sentence of the text. And another! " * 40 + "\nA second paragraph here.\n\nA new section. With two sentences.\n"
TEXTS = [None, "", "a", "a ", "\n", "\n\n", "\n\n\n", " " * 5000, "x" * 5000, "a\n\nb", "a\nb", "ab", "a. b", "a.b", LONG, LONG + ".", "." + LONG, "日本語。 漢字\n", "\U0001f600" * 900, "a\r\n\r\nb"]


def test_equal_texts_and_only_these_have_equal_fingerprints(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string")
    found = defaultdict(set)
    for r in rows.select("text", merkle_tree(F.col("text"))["digest"].alias("digest")).collect():
        found[r.digest].add(r.text or "")
    assert all(len(t) == 1 for t in found.values()) and len(found) == len(set(TEXTS) - {None})


def test_sentences_give_the_whole_text(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", merkle_tree(F.col("text")).alias("tree"))
    for r in rows.collect():
        sentences = [s for section in r.tree.sections for p in section.paragraphs for s in p.sentences]
        at = 0
        for s in sentences:
            n, digest = s.split(":")
            assert hashlib.sha256((r.text or "")[at:at + int(n)].encode()).hexdigest() == digest
            at += int(n)
        assert at == len(r.text or "")


def test_likeness_and_place_of_an_edit(spark):
    half = "".join(f"This is sentence {i}. " for i in range(100))
    rows = [
        ("same", half, half, None, None),
        ("half", half, half[:len(half) // 2] + "x" * (len(half) // 2), 0.5, (1, 1, 51)),
        ("none", "abc", "xyz", 0.0, (1, 1, 1)),
        ("section", "a\n\nb\nc\n\nd", "a\n\nb\nX\n\nd", None, (2, 2, 1)),
        ("longer", "a\n", "a\nb", None, (1, 2, 1)),
        ("empty", "", "b", 0.0, (1, 1, 1)),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "name string, a string, b string")
    trees = df.select("name", merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    found = {r.name: r for r in trees.select("name", likeness(F.col("a"), F.col("b")).alias("near"), first_difference(F.col("a"), F.col("b")).alias("at")).collect()}
    assert found["same"].near == 1.0
    for name, _, _, near, at in rows:
        assert near is None or abs(found[name].near - near) < 0.02, name
        assert found[name].at == at, name


def test_versions_keep_other_columns(spark):
    df = spark.createDataFrame([(1, "a", "b", None, "x", 7), (2, None, None, None, "y", 8)], "doc_id long, text string, edited string, following string, digest string, n_chars int")
    out = {r.doc_id: r for r in fingerprint_versions(df).collect()}
    assert out[1].digest == "x" and out[1].n_chars == 1 and out[1].near_edited == 0.0
    assert out[2].n_chars == 0 and out[2].near_edited == out[2].near_next == 1.0 and out[2].fingerprint == out[2].edited_fingerprint
    assert fingerprint_versions(df.limit(0)).count() == 0


def expected_negatives(rows, anchors, k=5):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if a not in anchors:
            continue
        def score(u, v=v):
            return sum(x * y for x, y in zip(u, v, strict=False))
        others = sorted((-score(u), i, other) for i, other, u in usable if i != a)
        for s, p, _ in [o for o in others if o[2] == label][:k]:
            fit = [o for o in others if o[2] != label and 80 * -s <= 100 * -o[0] <= 100 * -s][:k]
            out += [(a, p, n, i, -s, -t) for n, (t, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 37])
def test_hard_negatives_are_those_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) * 0.4).tolist(), i % 3) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(60)]  # one vector again and again
    rows += [(500, None, 1), (501, [1.0] * 8, None), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (504, [], 1), (505, [0.0] * 8, 2), (506, [1.0], 2), (507, [float("inf")] * 8, 0), (508, [-1e4] * 8, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x")).withColumn("rank", F.lit(1))
    out = negatives.hard_negatives(vectors, vectors.where("vec_id % 4 = 0"))
    assert sorted(tuple(r) for r in out.collect()) == expected_negatives(rows, {r[0] for r in rows if r[0] % 4 == 0})


def test_hard_negatives_of_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, none).count() == 0


def expected_divergence(rows, min_documents, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_documents]

        def p(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: p(counts[lang, s]) for s in sources}
        whole = p(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergences_are_those_of_brute_force(spark):
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "éa", "ÉA", "日本", "x\U0001f600y", "zeta", *[f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]]
    rows = [(" ,.1\n\0-@".join(rng.choices(vocabulary, k=rng.randint(0, 60))), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "c", "d", "é", None])) for _ in range(300)]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("solo", "it", "a"), ("rare rarer", "pt", "a"), ("rare", "pt", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumns({"term": F.lit(1), "n": F.lit(2), "item": F.lit(3)})
    found = sorted(tuple(r) for r in source_divergence(docs, 3, 20).collect())
    assert found == expected_divergence(rows, 3, 20)
    assert source_divergence(docs.limit(0)).count() == 0
