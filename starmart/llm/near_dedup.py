"""Near-duplicate documents by MinHash with tensored tables.

Sixteen small collections of three minhashes each are computed once; every pair
of collections forms the key of one of 120 tables, so 48 minhashes do the work of
720. Two texts whose shingle sets overlap by 0.8 miss each other in all tables
with a probability of 2 in 10,000, at 0.85 of 1 in 100,000. Rows that meet in a table become candidates
of one central text (the hub) and are compared on their full shingle sets: first in
blocks of bounded size that all hold the hub, then those that no link ties to the hub
with all others. So the work on a large group of near copies grows with its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import parts, staged, words

SHINGLE = 5
COLLECTIONS, HASHES = 16, 3
#: About as many texts of a group are compared in one block.
BLOCK = 512
_ODD = np.random.default_rng(7).integers(1 << 40, 1 << 63, (2, COLLECTIONS * HASHES), dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, one text after another, and where each text begins."""
    vocabulary, numbers, starts = words(texts)
    hashes = np.append(pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False), np.uint64(0))
    of_word = np.append(hashes[numbers], np.zeros(SHINGLE, np.uint64))
    n = np.diff(starts)
    count = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(bounds[-1]) + np.repeat(starts[:-1] - bounds[:-1], count)
    end = np.repeat(starts[1:], count)
    made = np.zeros(bounds[-1], np.uint64)
    for k in range(SHINGLE):
        made = made * np.uint64(0x9E3779B97F4A7C15) + np.where(first + k < end, of_word[first + k], np.uint64(0))
    made = _mix(made)
    keep = np.ones(len(made), bool)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        made[a:b].sort()
    keep[1:] = made[1:] != made[:-1]
    keep[bounds[:-1][count > 0]] = True
    return made[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (text, t1, t2): the number of shingles, a digest of the set, and the hash of each minhash collection."""
    for batch in parts(batches, 0):
        sets, starts = shingle_sets(batch.column(0))
        size = np.diff(starts)
        full = np.flatnonzero(size)
        digest = np.zeros((len(size), 2), np.uint64)
        halves = np.zeros((len(size), COLLECTIONS), np.uint64)
        at = 0
        while at < len(full):  # a few texts at a time, so that their hashes stay in the cache
            to = max(at + 1, int(np.searchsorted(starts[full], starts[full[at]] + 32_768)))
            rows = full[at:to]
            part, begin = sets[starts[rows[0]]:starts[rows[-1] + 1]], starts[rows] - starts[rows[0]]
            for i in range(2):
                digest[rows, i] = np.add.reduceat(_mix(part + np.uint64(i + 1)), begin)
            for i in range(COLLECTIONS):
                key = np.full(len(rows), i + 1, np.uint64)
                for j in range(i * HASHES, (i + 1) * HASHES):
                    key = _mix(key + np.minimum.reduceat((part ^ _ODD[0, j]) * _ODD[1, j], begin))
                halves[rows, i] = key
            at = to
        flat = pa.array(halves.view(np.int64).ravel())
        empty = size == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), pa.array(size.astype(np.int64)),
             pa.array([None if e else d.tobytes() for d, e in zip(digest, empty, strict=True)], pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * COLLECTIONS), flat)],
            ["t1", "t2", "n_shingles", "node", "halves"],
        )


def _overlaps(percent: int, texts: pa.Array, of: np.ndarray) -> np.ndarray:
    """Whether the shingle sets of the texts `of` (rows) and of all texts (columns) overlap by `percent` of their union."""
    sets, starts = shingle_sets(texts)
    n, size = len(texts), np.diff(starts)
    _, which, times = np.unique(sets, return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    row = np.repeat(np.arange(n), size)[shared[which]]
    column = column[which[shared[which]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(of), n), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        held = np.zeros((n, 2048), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        both += held[of] @ held.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (size[of][:, None] + size[None, :] - both)


def _trees(linked: np.ndarray) -> list[np.ndarray]:
    """The connected nodes of a symmetric matrix of links, group by group."""
    groups, open_ = [], np.ones(len(linked), bool)
    for i in range(len(linked)):
        if open_[i]:
            open_[i], front = False, np.array([i])
            group = [front]
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & open_)
                open_[front] = False
                group.append(front)
            groups.append(np.concatenate(group))
    return groups


def _edges(hub: bytes, pairs: list[tuple[bytes, bytes | None]]) -> pa.Table:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.table({"hub": pa.array([hub] * len(a), pa.binary()), "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _links_in_block(percent: int, members: pa.Table) -> pa.Table:
    """Edges that connect the linked texts of a block; with a null end, those that have no link to the hub there."""
    hub, nodes = members["hub"][0].as_py(), members["node"].to_pylist()
    pairs: list[tuple[bytes, bytes | None]] = []
    for group in _trees(_overlaps(percent, members["text"], np.arange(len(nodes)))):
        names = [nodes[i] for i in group]
        pairs += [(names[0], name) for name in names[1:]]
        if hub not in names:
            pairs += [(name, None) for name in names]
    return _edges(hub, pairs)


def _links_of_rest(percent: int, members: pa.Table) -> pa.Table:
    """Edges between the texts marked `rest` and all others; those that are not marked count as the hub, which they are connected with."""
    hub, nodes = members["hub"][0].as_py(), members["node"].to_pylist()
    once = np.array(sorted({node: i for i, node in enumerate(nodes)}.values()))
    members = members.take(pa.array(once))
    nodes, rest = [nodes[i] for i in once], members["rest"].to_numpy()
    of = np.flatnonzero(rest)
    found = _overlaps(percent, members["text"], of)
    linked = np.zeros((len(of) + 1, len(of) + 1), bool)
    linked[:-1, :-1] = found[:, of]
    linked[-1, :-1] = linked[:-1, -1] = found[:, ~rest].any(1)
    names = [*(nodes[i] for i in of), hub]
    return _edges(hub, [(names[group[0]], names[i]) for group in _trees(linked) for i in group[1:]])


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b), each node that has one and the smallest node it is connected with: (node, root).

    Every round points all neighbours of a node at the smallest of them, first the
    larger neighbours and then the others, until nothing changes. Rounds are
    written tables; a node with very many edges is only ever grouped by minimum
    and joined.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = staged(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = staged(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def _linked_members(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect the members (hub, node) of every hub just as links between all pairs of them would."""
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.hash("node"), F.col("blocks"))
    dealt = members.join(blocks, "hub").withColumn("block", F.explode(F.when(F.col("hub") == F.col("node"), every).otherwise(F.array(own))))
    schema = "hub binary, a binary, b binary"
    first = staged(dealt.join(texts, "node").groupBy("hub", "block").applyInArrow(lambda block: _links_in_block(percent, block), schema), "links-in-blocks")

    rest = first.where("b is null").select("hub", F.col("a").alias("node"), F.lit(True).alias("rest"))
    parts_of_rest = rest.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    wide = members.join(blocks.where("blocks > 1").join(parts_of_rest, "hub"), "hub").join(rest, ["hub", "node"], "left")
    wide = wide.select("hub", "node", F.coalesce("rest", F.lit(False)).alias("rest"), "blocks", "parts", own.alias("block"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = wide.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("hub", "node", "rest", "block", "part").union(
        wide.where("rest").withColumn("part", part).withColumn("block", F.explode(every)).select("hub", "node", "rest", "block", "part")
    )
    second = met.join(texts, "node").groupBy("hub", "block", "part").applyInArrow(lambda block: _links_of_rest(percent, block), schema)
    return first.where("b is not null").union(second).select("a", "b")


def _text_hashes(text: str) -> dict[str, F.Column]:
    return {"t1": F.xxhash64(text), "t2": F.xxhash64(F.lit(1), text)}


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text", root: str | None = None) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every row.

    Words are split at ASCII white space with A-Z in lower case; a text of fewer
    than five words is one shingle. Texts are linked if their shingle sets overlap
    by `percent` hundredths of their union. `component_id` is the smallest `key`
    reachable over links; `kept` marks the row that has it. Null and empty texts
    have no shingle, are linked with nothing and are kept. Rows that repeat the
    smallest key are all kept; a row without a key is kept if no row linked with it has one.
    `root` names one more column, which tells groups apart whatever their keys are; it
    is null for rows without a shingle.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{key}`").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumns(_text_hashes("text"))
    sketches = staged(
        rows.select("text", "t1", "t2").mapInArrow(_sketches, "t1 long, t2 long, n_shingles long, node binary, halves array<long>")
        .dropDuplicates(["t1", "t2"]),
        "sketches",
    )
    classes = sketches.where("node is not null").groupBy("node").agg(F.any_value("halves").alias("halves"))
    halves = classes.select("node", F.explode("halves").alias("half"))
    repeated = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    live = staged(halves.join(repeated, "half").groupBy("node").agg(F.sort_array(F.collect_list("half")).alias("halves"), F.sum("n").alias("weight")), "live-halves")
    pairs = F.flatten(F.transform("halves", lambda x, i: F.transform(F.slice("halves", i + 2, F.size("halves")), lambda y: F.xxhash64(x, y))))
    keys = live.where(F.size("halves") > 1).select("node", "weight", F.explode(pairs).alias("table_key"))
    buckets = keys.groupBy("table_key").agg(F.count("*").alias("n"), F.max_by("node", F.struct("weight", "node")).alias("hub")).where("n > 1")
    members = staged(keys.join(buckets, "table_key").select("hub", "node").distinct(), "candidates")

    wanted = sketches.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min(F.struct("t1", "t2")).alias("t")).select("node", "t.t1", "t.t2")
    texts = staged(rows.select("t1", "t2", "text").join(wanted, ["t1", "t2"]).groupBy("node").agg(F.any_value("text").alias("text")), "candidate-texts")
    edges = _linked_members(members, texts, percent)

    roots = connected_components(edges)
    by_text = sketches.join(roots, "node", "left").select("t1", "t2", "n_shingles", F.coalesce("root", "node").alias("root"))
    found = rows.join(by_text, ["t1", "t2"])
    smallest = staged(found.where("root is not null").groupBy("root").agg(F.min("key").alias("component_id")), "smallest-keys")
    result = found.join(smallest, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("component_id"))
    new = {"n_shingles": F.col("n_shingles"), "component_id": component, "kept": F.col("key").eqNullSafe(component)}
    if root:
        new[root] = F.col("root")
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return result.select(*old, *[column.alias(name) for name, column in new.items()])


def drop_near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of each group of near duplicates, and all rows without a shingle.

    The row has the group's smallest `key`. Keys may be null or repeated: among rows
    with the same one the text decides, and equal texts are as good as each other.
    """
    has_words = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    found = near_duplicates(docs.where(has_words), percent, key, text, root="near duplicate root").where("kept")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    one = found.groupBy("near duplicate root").agg(F.min_by(row, F.xxhash64(F.col(text))).alias("row"))
    return one.select("row.*").union(docs.where(~has_words))
