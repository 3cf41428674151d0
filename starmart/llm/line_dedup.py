"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

A run is a table of line hashes with the number of documents that hold each,
sorted by hash. Runs are levelled: when a level has `fanout` runs they are merged
into one run of the next level. A new batch is joined against the hashes that are
common already, which need no more counting, and its other hashes become a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import staged, with_batch_columns

_SPACE = " \t\n\x0b\x0c\r"
_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
_HASH = ["h1", "h2"]


def line_key(line: str) -> str:
    """What makes two lines equal: the line without outer ASCII white space, A-Z in lower case."""
    return line.strip(_SPACE).translate(_UPPER_TO_LOWER)


class LineRuns:
    """Sorted runs of line hashes over all batches added so far; every run is a table in the shared folder."""

    def __init__(self, min_documents: int, fanout: int = 4):
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _run(self, counts: DataFrame, known: DataFrame | None = None) -> DataFrame:
        merged = counts.groupBy(*_HASH).agg(F.sum("n").alias("n"))
        if known is not None:
            merged = merged.join(known, _HASH, "left_anti")
        return staged(merged.sortWithinPartitions(*_HASH), "line-run")

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def common(self) -> DataFrame | None:
        """Hashes of lines found in at least `min_documents` documents."""
        runs = self._all()
        if not runs:
            return None
        return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(F.sum("n").alias("n")).where(F.col("n") >= self.min_documents).select(*_HASH)

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (h1, h2, n); hashes that an earlier run shows to be common are left out."""
        known = [run.where(F.col("n") >= self.min_documents).select(*_HASH) for run in self._all()]
        self.levels[0].append(self._run(batch, reduce(DataFrame.unionByName, known) if known else None))
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._run(reduce(DataFrame.unionByName, level)))
            level.clear()


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (text, t1, t2, batch): the text's hash, line number, line hash and whether the line is the text's first of its key."""
    for batch in batches:
        rows: list[np.ndarray] = []
        t1, t2, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        for i, text in enumerate(batch.column(0).to_pylist()):
            seen: dict[str, int] = {}
            keys = [line_key(line) for line in text.split("\n")]
            where = [k for k, key in enumerate(keys) if key]
            if not where:
                continue
            first = []
            for k in where:
                first.append(keys[k] not in seen)
                seen.setdefault(keys[k], len(seen))
            digests = np.frombuffer(b"".join(hashlib.blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16).digest() for key in seen), np.int64).reshape(-1, 2)
            at = digests[[seen[keys[k]] for k in where]]
            n = len(where)
            rows.append(np.column_stack([np.full(n, t1[i]), np.full(n, t2[i]), np.array(where), at, np.array(first, np.int64), np.full(n, part[i])]))
        if rows:
            made = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(made[:, i].astype(np.int64)) for i in range(7)], ["t1", "t2", "line", "h1", "h2", "n", "part"])


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text", batches: int = 4) -> DataFrame:
    """Drop every line whose key is in at least `min_documents` documents, in all of them.

    Returns the rows of `docs` with `text` shortened, plus `n_lines` (before) and
    `n_dropped`. A null text counts as one empty line and stays null; lines with
    an empty key always stay; a text that loses all its lines becomes empty.
    Rows are told apart by text alone, so ids may be null or repeated.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    packed = packed.withColumns({"t1": F.xxhash64("body"), "t2": F.xxhash64(F.lit(1), "body")})
    part = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(batches)).cast("long")
    lines = staged(
        packed.select("body", "t1", "t2", part.alias("part")).mapInArrow(_hashed_lines, "t1 long, t2 long, line long, h1 long, h2 long, n long, part long"),
        "document-lines", ("part",),
    )
    runs = LineRuns(min_documents)
    for i in range(batches):
        runs.add(lines.where(F.col("part") == i).select(*_HASH, "n"))
    dropped = (
        lines.join(staged(runs.common(), "common-lines"), _HASH, "left_semi")
        .groupBy("t1", "t2").agg(F.collect_set("line").alias("dropped"))
    )
    joined = packed.join(dropped, ["t1", "t2"], "left").select("row.*", F.col("dropped").alias("lines dropped"))

    def shorten(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        kept, n_lines, n_dropped = [], [], []
        for body, gone in zip(texts, batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            n_lines.append((body or "").count("\n") + 1)
            n_dropped.append(len(gone or ()))
            if gone:
                gone = set(gone)
                body = "\n".join(line for i, line in enumerate(body.split("\n")) if i not in gone)
            kept.append(body)
        return {text: pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}

    return with_batch_columns(joined, f"`{text}` string, n_lines long, n_dropped long", shorten).drop("lines dropped")
