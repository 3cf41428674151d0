"""Token ids packed into training sequences of fixed length.

Texts become byte-level BPE ids, each text followed by an end mark. Texts longer
than a sequence are split without loss. Within a shard of bounded size, parts are
packed longest first into the sequence with the least room that suffices; a
segment tree over the free room finds it.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from starmart.llm.batches import one_array, parts

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are packed together.
SHARD_BYTES = 4_000_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


_SPACES = frozenset(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
#: First bytes of characters that are surely no white space; C2 and E1 to E3 also begin wider spaces.
_SURE = frozenset(range(256)) - _SPACES - frozenset(range(0x80, 0xC0)) - {0xC2, 0xE1, 0xE2, 0xE3}


class FreeRoom:
    """A segment tree over room sizes: finds the least size, not below a wish, that some open sequence has."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def least(self, wish: int) -> int | None:
        at = wish + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at == 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Numbers of the parts in each sequence, by best fit in decreasing order of length; no part may exceed `capacity`."""
    room, sequences, open_ = FreeRoom(capacity), [], defaultdict(list)
    for part in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[part])
        free = room.least(length) if length < capacity else None
        if free is None:
            sequences.append([])
            number, free = len(sequences) - 1, capacity
        else:
            number = open_[free].pop()
            room.change(free, -1)
        sequences[number].append(part)
        if free > length:
            open_[free - length].append(number)
            room.change(free - length, 1)
    return sequences


def _token_ids(texts: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and where each text begins.

    The pattern always splits before the last white space in front of a word, before
    white space that follows a word, and after a line end in front of a word. So distinct
    parts are encoded once, in one text with a line end after each.
    """
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    space, word = (np.array([c in chosen for c in range(256)])[data] for chosen in (_SPACES, _SURE))
    new = np.zeros(len(data), bool)
    new[:-1] = space[:-1] & word[1:]
    new[1:] |= space[1:] & ~space[:-1] & (data[:-1] < 0x80) | (data[:-1] == 0x0A) & word[1:]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    cuts = np.append(np.flatnonzero(new), len(data))
    units = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    of_text, distinct = units.indices.to_numpy(zero_copy_only=False), units.dictionary.to_numpy(zero_copy_only=False).tolist()
    joinable = np.array([b" " < unit[-1:] < b"\x80" and b"\n" not in unit and (unit[0] in _SURE or unit[1] in _SURE) for unit in distinct])
    plain, rest = np.flatnonzero(joinable), np.flatnonzero(~joinable)
    end_of_line = encoding.encode_ordinary("\n")[0]
    joined = np.array(encoding.encode_ordinary(b"\n".join([distinct[i] for i in plain] + [b""]).decode()), np.int32)
    stops = np.flatnonzero(joined == end_of_line)
    ids, begins, counts = [joined], np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    begins[plain] = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else 0
    counts[plain] = stops - begins[plain]
    at = len(joined)
    for i in rest:
        made = encoding.encode_ordinary(distinct[i].decode())
        ids.append(np.array(made, np.int32))
        begins[i], counts[i] = at, len(made)
        at += len(made)
    n = counts[of_text]
    ends = np.cumsum(n)
    places = np.arange(ends[-1]) + np.repeat(begins[of_text] - (ends - n), n)
    return np.concatenate(ids)[places], np.concatenate([[0], ends])[np.searchsorted(cuts, bounds)]


def pack_tokens(docs: DataFrame, length: int = 2048, ranks: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of `length` ids over all texts: one row for each.

    `input_ids` is filled up with the end mark (the first id after the
    vocabulary). `segment_ends` holds the cumulative lengths, from 0, of the
    sequence's segments; `position_ids` restarts at 0 with each segment and in the
    filling. `keys` names each segment's document and `offsets` the place of its first id
    in it. Every text ends with one end mark; an empty or null text is that mark alone.
    """
    vocabulary = load_ranks(ranks or default_ranks())
    end = max(vocabulary.values()) + 1
    id_type = docs.schema[key].dataType.simpleString()
    names = ["input_ids", "segment_ends", "position_ids", "keys", "offsets"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        for batch in parts(batches, 1, SHARD_BYTES):
            ids, starts = _token_ids(batch.column(1), encoding)
            ids = np.insert(ids, starts[1:], end)
            starts = starts + np.arange(len(starts))
            pieces = -(-np.diff(starts) // length)
            of = np.repeat(np.arange(len(pieces)), pieces)
            offset = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            begin = starts[of] + offset
            size = np.minimum(starts[of + 1] - begin, length)
            sequences = best_fit(size, length)
            order = np.array([part for sequence in sequences for part in sequence])
            n = np.array([len(sequence) for sequence in sequences])
            lists = np.concatenate([[0], np.cumsum(n)])
            size, begin, of, offset = size[order], begin[order], of[order], offset[order]
            ends = np.cumsum(size) - np.repeat((np.cumsum(size) - size)[lists[:-1]], n)
            place = np.repeat(np.arange(len(n)) * length + 0, n) + ends - size
            steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            matrix = np.full(len(n) * length, end, np.int32)
            matrix[np.repeat(place, size) + steps] = ids[np.repeat(begin, size) + steps]
            positions = np.tile(np.arange(length, dtype=np.int32), len(n))
            used = np.add.reduceat(size, lists[:-1])
            positions -= np.repeat(used, length).astype(np.int32) * (positions >= np.repeat(used, length))
            positions[np.repeat(place, size) + steps] = steps
            cumulative = np.insert(ends, lists[:-1], 0).astype(np.int32)
            rows = pa.array(np.arange(len(n) + 1, dtype=np.int32) * length)
            segments = pa.array(lists.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(rows, pa.array(matrix)),
                pa.ListArray.from_arrays(pa.array((lists + np.arange(len(lists))).astype(np.int32)), pa.array(cumulative)),
                pa.ListArray.from_arrays(rows, pa.array(positions)),
                pa.ListArray.from_arrays(segments, batch.column(0).take(pa.array(of))),
                pa.ListArray.from_arrays(segments, pa.array(offset.astype(np.int64))),
            ], names)

    schema = f"input_ids array<int>, segment_ends array<int>, position_ids array<int>, keys array<{id_type}>, offsets array<long>"
    return docs.select(key, text).mapInArrow(pack, schema)
