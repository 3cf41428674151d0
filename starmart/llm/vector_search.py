"""Exact top-k search by inner product with a bit-sliced index.

A block of vectors is stored as bitmaps: one for each bit of each component. A
query adds the bitmaps, shifted by its own bits, with carry-save adders; this
gives the bits of all scores of the block at once. The best k rows are then
selected from the most significant bit downward, and rows that tie at the
boundary are resolved by their exact score and id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import staged

#: Every block of rows meets every block of queries. Large blocks keep the copies few; both take a few megabytes.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 16_384


class BitSlices:
    """The index of one block: `rows` is an integer matrix with a row for each vector."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.least = rows.min(0)
        shifted = (rows - self.least).astype(np.uint64)
        self.bits = max(1, int(shifted.max()).bit_length())
        self.words = -(-len(rows) // 64)
        bits = np.zeros((rows.shape[1], self.bits, self.words * 64), np.uint8)
        for j in range(self.bits):
            bits[:, j, :len(rows)] = ((shifted >> np.uint64(j)) & np.uint64(1)).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(self.words * 64) < len(rows), bitorder="little").view(np.uint64)

    def sum_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the bits of all scores, plus a constant, the least significant first.

        A negative weight counts what a component lacks to its largest value.
        """
        weight = np.abs(query).astype(np.uint64)
        slices = self.slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
        waiting: dict[int, list[np.ndarray]] = {}
        for i in range(int(weight.max()).bit_length()):
            own = slices[(weight >> np.uint64(i)) & np.uint64(1) == 1]
            for j in range(self.bits):
                waiting.setdefault(i + j, []).append(own[:, j])
        out, level = [], 0
        while waiting:
            stack = np.concatenate(waiting.pop(level, [np.zeros((1, self.words), np.uint64)]))
            while len(stack) > 1:
                n = len(stack) // 3
                if n:
                    a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
                    half = a ^ b
                    total, carry, stack = half ^ c, (a & b) | (half & c), stack[3 * n:]
                else:
                    total, carry, stack = stack[:1] ^ stack[1:], stack[:1] & stack[1:], stack[:0]
                waiting.setdefault(level + 1, []).append(carry)
                stack = np.concatenate([total, stack])
            out.append(stack[0] if len(stack) else np.zeros(self.words, np.uint64))
            level += 1
        return out

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Row numbers that hold the k best scores; rows that tie at the boundary are all there."""
        sure, open_ = np.zeros(self.words, np.uint64), self.all.copy()
        if without is not None:
            open_[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        for bitmap in reversed(self.sum_slices(query)):
            better = open_ & bitmap
            n = int(np.bitwise_count(sure | better).sum())
            if n > k:
                open_ = better
            else:
                sure, open_ = sure | better, open_ & ~bitmap
                if n == k:
                    open_[:] = 0
                    break
        return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8), bitorder="little"))


def _quantised(scale: int):
    """Of (id, vector): the same rows with floor(scale * component) as packed 64-bit integers; unusable vectors are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all():
                    ids.append(i)
                    packed.append(np.floor(scale * values).astype(np.int64).tobytes())
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "vector"])

    return run


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), np.int64).reshape(-1, width)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of `vectors` with the highest integer inner product for each row of `queries`.

    Components count as floor(scale * x). A row with the query's own key is no
    answer. Returns (query_id, rank from 1, `key`, score); equal scores go to the
    smaller key. A query row that is repeated is asked once. Rows without a key, and null or empty vectors or such with null or
    non-finite components, take no part; a shorter vector is filled up with zeros.
    Scores must fit in 64 bits. Vectors are indexed in blocks of bounded size, and
    every block meets the queries in blocks too.
    """
    schema = "id long, vector binary"
    index = staged(vectors.select(F.col(key).cast("long"), vector).mapInArrow(_quantised(scale), schema), "vectors")
    asked = staged(queries.select(F.col(key).cast("long"), vector).mapInArrow(_quantised(scale), schema).distinct(), "vector-queries")
    blocks = index.count() // BLOCK_ROWS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1
    rows = index.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector")
    sought = asked.select(F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("part"), "id", "vector")
    rows = rows.select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part"), "id", "vector")
    sought = sought.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "part", "id", "vector")

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and wanted.num_rows:
            own = own.sort_by("id")
            ids = own["id"].to_numpy()
            width = max(len(v) // 8 for v in own["vector"].to_pylist() + wanted["vector"].to_pylist())
            slices = BitSlices(_matrix(own["vector"].to_pylist(), width))
            for number, query in zip(wanted["id"].to_pylist(), _matrix(wanted["vector"].to_pylist(), width), strict=True):
                a, b = np.searchsorted(ids, [number, number + 1])
                more = max(0, b - a - 1)  # a repeated key is not the query's answer either
                best = slices.top(query, k + more, int(a) if b > a else None)
                best = best[ids[best] != number]
                score = slices.rows[best] @ query
                order = np.lexsort((ids[best], -score))[:k]
                found += zip([number] * len(order), ids[best][order].tolist(), score[order].tolist(), strict=True)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "id", "score"))})

    best = rows.groupBy("block", "part").cogroup(sought.groupBy("block", "part")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
