"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own shape, its neighbours' shapes and the label of
the line before decide. Forward and backward sums give each line's probability of
being good; their mean, weighted by line length, is the document's, and a logistic
curve fitted on labelled documents turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import one_array, parts, sums, with_batch_columns, words

#: Kinds of bytes whose share in a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-", b"|", b"*&%$#@^~=+<>{}[]\\/_", b" \t"]
_SHAPES = len(KINDS) + 4


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, each line's weight, and where each text's lines begin. A null text is one empty line."""
    split = pc.split_pattern(pc.fill_null(one_array(texts), ""), "\n")
    starts = split.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    lines = one_array(split.flatten())
    binary = lines.cast(pa.large_binary())
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    length = np.diff(bounds)
    shape = np.zeros((len(lines), _SHAPES), np.float32)
    for k, kind in enumerate(KINDS):
        shape[:, k] = sums(np.isin(np.arange(256), list(kind))[data].astype(np.int8), bounds) / np.maximum(length, 1)
    _, numbers, first = words(lines)
    again = np.zeros(len(numbers), np.int64)
    again[1:] = numbers[1:] == numbers[:-1]
    again[first[:-1][np.diff(first) > 0]] = 0
    n = np.diff(first)
    shape[:, -4] = sums(again, first) / np.maximum(n, 1)
    shape[:, -3] = np.log1p(length) / 5
    shape[:, -2] = length / np.maximum(n, 1) / 10
    shape[:, -1] = length == 0
    shape[:, -2] = np.minimum(shape[:, -2], 5)
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    before[starts[:-1]], after[starts[1:] - 1] = 0, 0
    return np.hstack([shape, before, after, np.ones((len(shape), 1), np.float32)]), np.maximum(length, 1).astype(np.float64), starts


def _good(emission: np.ndarray, stay: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of having the label (bad, good) of the line before; all chains advance together."""
    n = np.diff(starts)
    order = np.argsort(-n, kind="stable")
    begin, n = starts[:-1][order], n[order]
    active = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), "left")
    scores = np.stack([np.zeros(len(emission)), emission], 1)
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(active)):
        at = begin[:active[t]] + t
        last = forward[at - 1]
        forward[at] += np.logaddexp(last + stay, last[:, ::-1])
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        ahead = backward[at] + scores[at]
        backward[at - 1] = np.logaddexp(ahead + stay, ahead[:, ::-1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    same = np.zeros_like(scores)
    same[1:] = np.exp(np.minimum(forward[:-1] + stay + scores[1:] + backward[1:] - total[1:, None], 0))
    same[starts[:-1]] = 0
    return np.exp(both[:, 1] - total), same


@dataclass
class LineField:
    """Weights of the line features for good, how strongly (bad, good) labels persist, and the document's logistic curve."""

    weights: np.ndarray
    stay: np.ndarray
    curve: tuple[float, float]

    def documents(self, features: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        good, _ = _good(features @ self.weights, self.stay, starts)
        return sums(good * weight, starts) / sums(weight, starts)

    def score(self, features: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * self.documents(features, weight, starts))))


def fit_field(features: np.ndarray, weight: np.ndarray, starts: np.ndarray, quality: np.ndarray, steps: int = 200) -> LineField:
    """Maximum likelihood with a small penalty; every line has the label of its document."""
    label = np.repeat(quality, np.diff(starts)).astype(np.float64)
    linked = np.ones(len(label))
    linked[starts[:-1]] = 0
    truly_same = np.array([(linked * (label == 0)).sum(), (linked * (label == 1)).sum()])
    size = features.shape[1]
    x, mean, square = np.zeros(size + 2), np.zeros(size + 2), np.zeros(size + 2)
    for step in range(1, steps + 1):
        good, same = _good(features @ x[:size], x[size:], starts)
        gradient = np.concatenate([features.T @ (label - good), truly_same - same.sum(0)]) / len(label) - 1e-4 * x
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    field = LineField(x[:size], x[size:], (0.0, 1.0))
    raw = np.stack([np.ones(len(quality)), field.documents(features, weight, starts)], 1)
    curve = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-raw @ curve))
        curve += np.linalg.solve((raw * (p * (1 - p))[:, None]).T @ raw + 1e-2 * np.eye(2), raw.T @ (quality - p) - 1e-2 * curve)
    return LineField(field.weights, field.stay, (float(curve[0]), float(curve[1])))


def learn_quality(docs: DataFrame, text: str = "text", quality: str = "quality", sample_documents: int = 6000, most_lines: int = 2000) -> LineField | None:
    """Fit on a sample of the labelled rows, chosen by the hash of their text; None if none has a label.

    The sample holds about `sample_documents` whole texts; texts of more than
    `most_lines` lines are not sampled.
    """
    # Texts are told by conditions on them alone, so that Spark applies these before it joins labels to texts.
    lines = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^\n]", "")) + 1
    labelled = docs.where(F.col(quality).isNotNull() & (lines <= most_lines))
    share = min(1.0, sample_documents / max(1, labelled.count()))
    labelled = labelled.select(F.col(text).alias("text"), F.col(quality).cast("int").alias("quality"))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**62)) <= int(share * 2**62)).limit(2 * sample_documents)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            features, weight, starts = line_features(batch.column(0))
            rows = [(features[a:b].tobytes(), weight[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(column, pa.binary()) for column in zip(*rows, strict=True))], ["quality", "features", "weight"])

    found = sample.mapInArrow(describe, "quality int, features binary, weight binary").toArrow()
    if not found.num_rows:
        return None
    features = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, 3 * _SHAPES + 1)
    weights = found["weight"].to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(w) // 8 for w in weights])])
    return fit_field(features, np.frombuffer(b"".join(weights)), starts, found["quality"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, field: LineField | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add `score` (0 to 1, higher for better texts) and `predicted` (1 from `threshold` on) to every row.

    Null and empty texts are one empty line. Without a fitted field every score is 0.5.
    """

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text))
        found = field.score(*line_features(texts)) if field else np.full(batch.num_rows, 0.5)
        return {"score": pa.array(found, pa.float64()), "predicted": pa.array((found >= threshold).astype(np.int32))}

    return with_batch_columns(docs, "score double, predicted int", score, text)
