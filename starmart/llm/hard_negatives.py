"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors that point the same way form a cluster. For each cluster the candidates
are sorted once, by an upper bound on their score with any member: the length of
the candidate times the cosine of its angle to the cluster's axis, less the
widest angle of a member. Every member walks down that list and stops as soon as
the bound proves that no later row can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import one_array, staged

# Rows of a block of candidates, anchors that meet it in one task, and anchors that walk together.
BLOCK_ROWS, BLOCK_ANCHORS, WALKERS = 8_192, 8_192, 256
# The clusters' axes are fitted on this many anchors at most; every anchor is then put into a cluster.
AXES, FIT_ANCHORS = 64, 2_048
LOWEST, HIGHEST = -(2**62), 2**62


def quantised(vectors: DataFrame, scale: int, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) with floor(scale * component), of the rows whose values are all there and finite."""
    part = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    return rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.transform(part, lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    vectors = one_array(vectors)
    offsets = vectors.offsets.to_numpy().astype(np.int64)
    lengths = np.diff(offsets)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _directions(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means: `count` directions around which the rows gather."""
    rows = _directions(rows.astype(float))
    axes = rows[:: max(1, len(rows) // count)][:count]
    for _ in range(8):
        nearest = (rows @ axes.T).argmax(1)
        sums = np.zeros_like(axes)
        np.add.at(sums, nearest, rows)
        axes = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _directions(sums), axes)
    return axes


class SharedList:
    """The candidates of a block in the order in which all members of one cluster of anchors walk them."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        exact = np.linalg.norm(rows, axis=1).max(initial=0) * np.linalg.norm(anchors, axis=1).max(initial=0) < 2**52
        self.kind = np.float64 if exact else np.int64  # sums of products are exact in either
        length, axis = np.linalg.norm(rows, axis=1), _directions(_directions(anchors).sum(0, keepdims=True))[0]
        # A millionth of a radian more than the widest angle covers rounding; so does the last term of the bound.
        widest = np.arccos(np.clip(_directions(anchors) @ axis, -1, 1)).max() + 1e-6
        angle = np.arccos(np.clip(_directions(rows) @ axis, -1, 1))
        bound = length * np.cos(np.maximum(angle - widest, 0)) + 1e-12 * length
        self.order = np.argsort(-bound, kind="stable")
        self.bound, self.rows = bound[self.order], rows[self.order].astype(self.kind)

    def best(self, anchors: np.ndarray, fits: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Anchor, range, row numbers and scores of the k best rows within each of an anchor's ranges of scores, and of their ties.

        `fits` says which rows an anchor may take; `least` and `most` have a column for each range.
        """
        length = np.linalg.norm(anchors, axis=1)
        anchors, fits, n = anchors.astype(self.kind), fits[:, self.order], len(self.rows)
        scores = np.full((len(anchors), n), LOWEST, np.int64)
        top = np.full((*least.shape, k), LOWEST, np.int64)
        walking, a, step = np.arange(len(anchors)), 0, 256
        while a < n and len(walking):
            b = min(n, a + step)
            found = np.where(fits[walking, a:b], (anchors[walking] @ self.rows[a:b].T).astype(np.int64), LOWEST)
            scores[walking, a:b] = found
            for j in range(least.shape[1]):
                inside = np.where((found >= least[walking, j, None]) & (found <= most[walking, j, None]), found, LOWEST)
                top[walking, j] = np.partition(np.concatenate([top[walking, j], inside], 1), -k, 1)[:, -k:]
            if b < n:
                needed = np.maximum(top[walking].min(2), least[walking])
                walking = walking[(length[walking, None] * self.bound[b] + 1e-6 >= needed).any(1)]
            a, step = b, step * 2
        for i in range(len(anchors)):
            for j in range(least.shape[1]):
                at = np.flatnonzero((scores[i] >= max(top[i, j].min(), least[i, j], LOWEST + 1)) & (scores[i] <= most[i, j]))
                if len(at):
                    yield i, j, self.order[at], scores[i, at]


def _best_in_ranges(index: DataFrame, blocks: int, anchors: DataFrame, parts: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows, of the anchor's label or of others, in each of an anchor's `ranges` (least, most) of scores."""
    def to_all(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = index.withColumn("part", to_all(parts))
    wanted = anchors.withColumn("block", to_all(blocks))
    names = ["anchor_id", "range", "id", "score"]

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], [], []]
        if own.num_rows and asked.num_rows:
            width = max(_matrix(own["vector"]).shape[1], _matrix(asked["vector"]).shape[1])
            matrix, queries = _matrix(own["vector"], width), _matrix(asked["vector"], width)
            ids, own_ids = own["id"].to_numpy(), asked["id"].to_numpy()
            _, labels = np.unique(np.array(own["label"].to_pylist() + asked["label"].to_pylist(), object).astype(str), return_inverse=True)
            labels, own_labels = labels[:len(ids)], labels[len(ids):]
            ranges = one_array(asked["ranges"])
            least, most = (_matrix(pa.ListArray.from_arrays(ranges.offsets, ranges.flatten().field(i))) for i in (0, 1))
            least[np.arange(least.shape[1]) >= ranges.value_lengths().to_numpy()[:, None]] = HIGHEST  # no such range
            clusters = asked["cluster"].to_numpy()
            for cluster in np.unique(clusters):
                members = np.flatnonzero(clusters == cluster)
                shared = SharedList(matrix, queries[members])
                for m in np.split(members, range(WALKERS, len(members), WALKERS)):
                    fits = ((labels == own_labels[m, None]) == same_label) & (ids != own_ids[m, None])
                    for i, j, at, score in shared.best(queries[m], fits, least[m], most[m], k):
                        best = np.lexsort((ids[at], -score))[:k]
                        for column, values in zip(found, (np.full(len(best), own_ids[m[i]]), np.full(len(best), j), ids[at][best], score[best]), strict=True):
                            column.append(values)
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *f]), pa.int64()) for n, f in zip(names, found, strict=True)})

    hits = rows.groupBy("block", "part").cogroup(wanted.groupBy("block", "part")).applyInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def clustered(anchors: DataFrame) -> tuple[DataFrame, int]:
    """The anchors with their `cluster` and the `part` in which they are searched, and the number of parts.

    Parts hold about `BLOCK_ANCHORS` anchors of neighbouring clusters; a large cluster is spread over several.
    """
    sample = anchors.orderBy(F.xxhash64("id"), "id").select("vector").limit(FIT_ANCHORS).toArrow()
    if not sample.num_rows:
        return anchors.withColumns({"cluster": F.lit(0).cast("long"), "part": F.lit(0)}), 1
    fitted = _matrix(sample["vector"])
    axes = fit_axes(fitted, min(AXES, 1 + len(fitted) // 16))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), axes.shape[1])[:, :axes.shape[1]]
            yield batch.append_column("cluster", pa.array((rows @ axes.T).argmax(1), pa.int64()))

    found = staged(anchors.mapInArrow(nearest, f"{', '.join(f'`{n}` {t}' for n, t in anchors.dtypes)}, cluster long"), "anchors")
    sizes = dict(found.groupBy("cluster").count().collect())
    before = np.concatenate([[0], np.cumsum([sizes.get(c, 0) for c in range(len(axes))])])
    start = F.get(F.array(*[F.lit(int(n)) for n in before]), F.col("cluster"))
    size = F.get(F.array(*[F.lit(max(1, int(n))) for n in np.diff(before)]), F.col("cluster"))
    place = start + F.pmod(F.xxhash64("id"), size)
    return found.withColumn("part", F.floor(place / BLOCK_ANCHORS).cast("int")), int(before[-1] - 1) // BLOCK_ANCHORS + 1


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score nearly as high.

    A score is the inner product of floor(scale * component); higher scores come
    first, equal ones by smaller key. An anchor's positives are its first rows of
    the same label. Its negatives for one of them are the first rows of other
    labels whose score is `least_percent` to `most_percent` of the positive's.
    Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Rows with a null key, label or vector, or with a null or non-finite component,
    take no part; shorter vectors are filled up with zeros. A row with the anchor's
    key is no candidate of it; repeated candidates count each. Of anchors with the
    same key the one with the smallest label, then vector is used. Scores must fit in 62 bits.
    """
    index = staged(quantised(vectors, scale, key, vector, label).withColumn("number", F.monotonically_increasing_id()), "candidates")
    blocks = index.count() // BLOCK_ROWS + 1
    index = index.select(F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector")
    asked = quantised(anchors, scale, key, vector, label).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asked, parts = clustered(asked)

    def ranges(least: F.Column, most: F.Column) -> F.Column:
        return F.struct(least.cast("long").alias("least"), most.cast("long").alias("most"))

    every = asked.withColumn("ranges", F.array(ranges(F.lit(LOWEST + 1), F.lit(HIGHEST - 1))))
    near = staged(_best_in_ranges(index, blocks, every, parts, True, positives), "positives")
    score = F.col("score").cast("decimal(20,0)")
    limits = near.withColumn("limits", ranges(F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)))
    limits = limits.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "limits")))["limits"].alias("ranges"))
    hard = _best_in_ranges(index, blocks, asked.join(limits, "id"), parts, False, negatives)
    near = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
