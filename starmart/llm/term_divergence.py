"""How the sources of each language differ in their words: divergences between sources, and the terms that mark a source.

For each language the counts of a term over the sources form a row; most counts
are 0. Rows are put into a frequent-pattern tree, the nonzero counts in order of
their source, with the number of terms that have such a row. What a pair of
sources adds to their divergence beyond "both counts are 0" is computed once for
each node and ancestor, for all terms below that share the path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import one_array, parts, staged, words

# What each byte of a text becomes: A-Z in lower case, other ASCII than letters a space.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[*range(65), *range(91, 97), *range(123, 128)]] = 32

PART_BYTES = 12_000_000


def _letters_only(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(LETTERS[data]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (lang, source, text): occurrences and documents of each term by language and source; term '' for each of these."""
    for batch in parts(batches, 2, PART_BYTES):
        if not batch.num_rows:
            continue
        lang, source = (one_array(batch.column(i)).dictionary_encode() for i in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        terms, numbers, starts = words(_letters_only(batch.column(2)))
        size = max(1, len(terms))
        document = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        seen, times = np.unique(document * size + numbers, return_counts=True)
        key = group[seen // size] * size + seen % size
        order = np.argsort(key, kind="stable")
        key, times = key[order], times[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        n = np.add.reduceat(times, first) if len(first) else times
        documents = np.diff(np.append(first, len(key)))
        groups = np.unique(group)
        of = np.concatenate([groups, key[first] // size])
        term = pa.concat_arrays([pa.array([""] * len(groups), terms.type), terms.take(pa.array(key[first] % size))])
        zeros = np.zeros(len(groups), np.int64)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(of // len(source.dictionary))), source.dictionary.take(pa.array(of % len(source.dictionary))),
             term.cast(pa.string()), pa.array(np.concatenate([zeros, n])), pa.array(np.concatenate([zeros, documents]))],
            ["lang", "source", "term", "n", "documents"],
        )


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _sum_by_key(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return key[order][first], np.add.reduceat(value[order], first) if len(first) else value


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of sorted rows (lang, path, terms), and what its pairs of node and ancestor add for their sources.

    A path holds (source, p, p of count 0). Sorted rows that share the beginning of
    their path are neighbours, so the nodes of a level are runs of rows.
    """
    for batch in batches:
        lang = one_array(batch.column("lang")).dictionary_encode()
        path, terms = one_array(batch.column("path")), batch.column("terms").to_numpy()
        offsets = path.offsets.to_numpy().astype(np.int64)
        offsets, items = offsets - offsets[0], path.flatten()
        source = items.field("source").dictionary_encode()
        number, p, zero = source.indices.to_numpy().astype(np.int64), items.field("p").to_numpy(), items.field("zero").to_numpy()
        tongue, depth, sources = lang.indices.to_numpy().astype(np.int64), np.diff(offsets), len(source.dictionary)
        begins = np.diff(tongue, prepend=-1) != 0
        keys, values = [], []
        for level in range(int(depth.max(initial=0))):
            rows = np.flatnonzero(depth > level)
            at, before = offsets[rows] + level, np.maximum(rows - 1, 0)
            short = depth[before] <= level
            left = np.where(short, at, offsets[before] + level)
            begins[rows] |= short | (number[at] != number[left]) | (p[at] != p[left])
            nodes = np.flatnonzero(begins[rows])
            below = np.add.reduceat(terms[rows], nodes)
            first, a = rows[nodes], at[nodes]
            for above in range(level):
                b = offsets[first] + above
                for x, y in ((a, b), (b, a)):
                    more = _difference(p[x], p[y]) - _difference(p[x], zero[y]) - _difference(zero[x], p[y]) + _difference(zero[x], zero[y])
                    key, value = _sum_by_key([(tongue[first] * sources + number[x]) * sources + number[y]], [below * more])
                    keys.append(key)
                    values.append(value)
        if keys:
            key, value = _sum_by_key(keys, values)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(key // sources**2)), source.dictionary.take(pa.array(key // sources % sources)),
                 source.dictionary.take(pa.array(key % sources)), pa.array(value)],
                ["lang", "source", "item", "value"],
            )


def _p(count: str, total: str) -> F.Column:
    """Parts per billion of `total`, every kept term counted once more; at least 1. Null for a language without kept terms."""
    return F.expr(f"1 + (1000000000BD * ({count} + 1)) div nullif({total} + vocabulary, 0)")


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Divergence of each source from each other one of its language, and the terms that it uses more than the language does.

    Terms are runs of letters (A-Z in lower case) and characters beyond ASCII; a
    language keeps those in at least `min_documents` of its documents. With p and q
    the terms' smoothed frequencies in parts per billion, a term adds
    floor((p - q)^2 / q). Rows of `part` "pair": `item` is the other source, `value`
    the sum over all kept terms. Rows of "term": `item` is a term with p above the
    language's q, the `top_terms` of highest value. `rank` counts from 1 by value,
    then by item. Null texts, languages and sources count as ''. A source without
    terms has rows of zero counts; an empty table gives no rows. Other columns play no part.

    Values fit a long, since the frequencies of a source sum to about 10^9. A
    term's row holds one entry for each source of its language at most, and the
    result one for each pair of these.
    """
    asked = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"), F.col(text).alias("text"))
    counted = asked.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"), F.sum("documents").over(everywhere).alias("documents"),
        (F.min("source").over(everywhere) == F.col("source")).alias("first"),
    )
    counts = staged(counts.where((F.col("term") == "") | (F.col("documents") >= min_documents)).drop("documents"), "term-counts")

    kept = counts.where("term <> ''")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("vocabulary"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").na.fill(0, ["lang_total", "vocabulary"])
    groups = staged(groups.withColumn("zero", _p("0", "total")), "term-groups")
    scored = kept.join(groups, ["lang", "source"]).withColumn("p", _p("n", "total"))

    rows = scored.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "zero"))).alias("path"))
    rows = staged(rows.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")), "term-rows")
    # Rows that begin alike meet in one task, next to each other.
    sorted_rows = rows.repartition("lang", F.slice("path", 1, 4)).sortWithinPartitions("lang", "path")
    both = sorted_rows.mapInArrow(_pair_corrections, "lang string, source string, item string, value long")

    others = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("q"))
    neither = groups.join(others, "lang").where("source <> item")
    neither = neither.select("lang", "source", "item", F.expr("coalesce(vocabulary * ((zero - q) * (zero - q) div q), 0)").alias("value"))
    single = scored.groupBy("lang", "source", "p", "zero").agg(F.count(F.lit(1)).alias("terms")).join(others, "lang").where("source <> item")
    single = single.select("lang", F.explode(F.array(
        F.struct("source", "item", F.expr("terms * ((p - q) * (p - q) div q - (zero - q) * (zero - q) div q)").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.expr("terms * ((q - p) * (q - p) div p - (q - zero) * (q - zero) div zero)").alias("value")),
    )).alias("row")).select("lang", "row.*")
    pairs = neither.unionByName(single).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = scored.withColumn("q", _p("lang_n", "lang_total")).where("p > q")
    marks = marks.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    return pairs.select(columns).unionByName(marks.withColumn("part", F.lit("term")).select(columns))
