"""Helpers shared by the operators: Arrow batches, words of a batch, staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import new_workspace


def staged(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a frame below the cluster's shared folder and read it back.

    This cuts the lineage: what was written survives the loss of executors.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: str, remainder: int) -> F.Column:
    """True for rows whose crc32 of the id as text leaves this remainder modulo 5 (null ids: of the empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 5 == remainder


def parts(batches: Iterator[pa.RecordBatch], texts: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in even parts whose column `texts` has at most about `most_bytes`, unless one text is longer."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        even = max(1, -(-int(size.sum()) // -(-max(1, int(size.sum())) // most_bytes)))
        group = (np.cumsum(size) - 1) // even
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def with_batch_columns(
    df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], text: str | None = None, most_bytes: int = 4_000_000
) -> DataFrame:
    """`df` with the columns of `schema` computed batch by batch; columns of the same name are replaced.

    With `text`, batches are cut into parts of about `most_bytes` of that column.
    """
    new = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    out = T.StructType([df.schema[i] for i in kept] + new.fields)
    at = None if text is None else df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, at, most_bytes) if at is not None else batches:
            if batch.num_rows:
                made = compute(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in kept] + [made[f.name] for f in new], [f.name for f in out]
                )

    return df.mapInArrow(run, out)


def one_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a batch, the texts as word numbers, and where each text begins.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Text i is `numbers[starts[i]:starts[i + 1]]`. A null text has no word.
    """
    texts = pc.fill_null(one_array(texts), "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    bounds = split.offsets.to_numpy().astype(np.int64)
    encoded = one_array(split.flatten()).dictionary_encode()
    numbers = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        keep = filled[numbers]
        ends = np.concatenate([[0], np.cumsum(keep)])
        renumber = np.cumsum(filled) - 1
        return encoded.dictionary.filter(pa.array(filled)), renumber[numbers[keep]], ends[bounds - bounds[0]]
    return encoded.dictionary, numbers, bounds - bounds[0]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each slice `values[starts[i]:starts[i + 1]]` along the first axis; an empty slice gives 0."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out
