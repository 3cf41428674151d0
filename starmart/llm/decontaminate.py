"""Benchmark passages in documents, found with a few edits.

A test item may occur with up to k edits. Cut into k + 1 pieces, at least one piece
then occurs unchanged. All pieces are searched in one pass over each text; where
one is found, the whole item is compared with the text around it by Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Test items are sent to the executors in blocks of about this many bytes.
BLOCK_BYTES = 4_000_000
#: An item under both is no evidence; text without spaces, such as Chinese, is one word at any length.
LEAST_WORDS, LEAST_CHARACTERS = 5, 20


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits between the pattern and any part of the text, and where the first such part ends."""
    m, top = len(pattern), 1 << (len(pattern) - 1)
    full = (1 << m) - 1
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    up, down, score = full, 0, m
    least, end = m, 0
    for i, c in enumerate(text, 1):
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        grows, falls = down | (full & ~(horizontal | up)), up & horizontal
        score += bool(grows & top) - bool(falls & top)
        grows, falls = (grows << 1) & full, (falls << 1) & full
        up, down = falls | (full & ~(vertical | grows)), grows & vertical
        if score < least:
            least, end = score, i
    return least, end


class Passages:
    """Test items with their pieces in one search automaton."""

    def __init__(self, items: list[tuple[object, str]], edits: float):
        self.items = [(key, text, int(len(text) * edits)) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, k) in enumerate(self.items):
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((number, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int]]:
        """The item's key, its fewest edits and the end of that place in the normalised text, for each item found."""
        begins: dict[int, set[int]] = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for number, offset in places:
                begins[number].add(end + 1 - offset)
        for number, found in begins.items():
            key, item, k = self.items[number]
            best, low, high = None, None, None
            for begin in [*sorted(found), None]:
                if low is not None and (begin is None or begin > high + 2 * k + 1):
                    left = max(0, low - k)
                    if text.startswith(item, low):
                        edits, end = 0, low + len(item) - left
                    else:
                        edits, end = best_match(item, text[left:high + len(item) + k])
                    if edits <= k and (best is None or edits < best[0]):
                        best = (edits, left + end)
                    low = None
                if begin is not None:
                    low, high = begin if low is None else low, begin
            if best:
                yield key, *best


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row (`key`, `item_key`, `edits`, `ends_at`) for each document and test item it holds.

    Case and white space are ignored. An item may differ by `edits` times its
    length. Items of under five words and under 20 characters are no evidence and are
    not searched; null texts hold nothing. Rows with a repeated key are reported one by one.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item_key}` {benchmark.schema[item_key].dataType.simpleString()}, edits int, ends_at long"
    names = [key, item_key, "edits", "ends_at"]
    out = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        listed = [(r["item"], t) for r in own if len((t := normalise(r["text"])).split()) >= LEAST_WORDS or len(t) >= LEAST_CHARACTERS]

        def search(batches: Iterator[pa.RecordBatch], listed=listed) -> Iterator[pa.RecordBatch]:
            passages = Passages(listed, edits) if listed else None
            for batch in batches:
                found = [(i, *hit) for i, body in enumerate(batch.column(1).to_pylist()) for hit in passages.find(normalise(body))] if passages else []
                if found:
                    places, ids, distance, ends = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(ids), pa.array(distance, pa.int32()), pa.array(ends, pa.int64())], names)

        made = rows.mapInArrow(search, schema)
        out = made if out is None else out.unionByName(made)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, text: str = "text") -> DataFrame:
    """The rows of `docs` that hold no test item; rows with a null text stay."""
    digest = F.struct(F.xxhash64(F.col(text)), F.xxhash64(F.lit(1), F.col(text)))
    held = benchmark_passages(docs.select(digest.alias("digest"), text), benchmark, edits, "digest", text=text).select("digest").distinct()
    return docs.join(held, digest == held["digest"], "left_anti")
