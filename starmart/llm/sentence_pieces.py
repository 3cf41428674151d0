"""Encoding texts into the pieces of a SentencePiece BPE vocabulary, and back.

The distinct space-led units of a batch are written one after another and indexed
by a suffix array. Bisection finds the range of places of every piece. These edges
are sorted by where they end and relaxed from left to right: a place is reached by
the one piece that byte-pair merging would leave there after the piece before it.
So the ids are those of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from starmart.llm.batches import one_array, with_batch_columns

SPACE, BETWEEN = 0x20, 0xFF
#: Bytes of distinct units that are indexed at once.
INDEX_BYTES = 1 << 18
_NEVER = np.int64(1) << 40


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge(text: str, score: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merging by the best score, leftmost first; also the last pair merged.

    Pairs wait in a heap, so the time of long texts grows hardly faster than their length.
    """
    symbols, last = list(text), None
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    waiting = [(-score[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in score]
    heapq.heapify(waiting)
    while waiting:
        _, i, made = heapq.heappop(waiting)
        j = after[i]
        if not symbols[i] or j == size or symbols[i] + symbols[j] != made:
            continue  # one of the two has merged with another neighbour since
        last = (symbols[i], symbols[j])
        symbols[i], symbols[j], after[i] = made, "", after[j]
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and symbols[a] + symbols[b] in score:
                heapq.heappush(waiting, (-score[symbols[a] + symbols[b]], a, symbols[a] + symbols[b]))
    return [s for s in symbols if s], last


@dataclass
class Pieces:
    """A vocabulary as arrays over piece ids."""

    data: list[bytes]  # what each id stands for, with a space for the word mark
    score: dict[str, float]
    number: dict[str, int]
    byte: np.ndarray  # id of each single byte
    born: np.ndarray  # when merging makes the piece: a greater number is later; -1 for characters and bytes
    left: np.ndarray
    right: np.ndarray
    pair: np.ndarray  # left id * size + right id of all pairs that merge, sorted
    merged: np.ndarray  # when each of these pairs merges
    usable: np.ndarray  # ids that merging can produce

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        data, score, number, byte = [b""] * size, {}, {}, np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte[int(piece[3:5], 16)] = i
                data[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                data[i], score[piece], number[piece] = piece.encode(), model.get_score(i), i
        order = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        born, left, right, usable = np.full(size, -1), np.full(size, -1), np.full(size, -1), np.zeros(size, bool)
        pairs = {}
        for piece, i in number.items():
            made, last = merge(piece, score)
            usable[i] = len(made) == 1
            if last and usable[i]:
                born[i], left[i], right[i] = order[score[piece]], number[last[0]], number[last[1]]
            for k in range(1, len(piece)):
                if piece[:k] in number and piece[k:] in number:
                    pairs[number[piece[:k]] * size + number[piece[k:]]] = order[score[piece]]
        pair = np.array(sorted(pairs))
        return cls(data, score, number, byte, born, left, right, pair, np.array([pairs[k] for k in pair.tolist()]), usable)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece a and then piece b as they are, looking back from the last merge to the first."""
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_):
            key = a * len(self.data) + b
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            crossed = (self.pair[at] == key) & (self.merged[at] < until_a) & (self.merged[at] <= until_b)
            apart[open_[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            undo_a = born_a > born_b
            until_a, until_b = np.where(undo_a, born_a, until_a)[go], np.where(undo_a, until_b, born_b)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            open_ = open_[go]
        return apart


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    out = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data)]
    return out


class PieceSearch:
    """Finds all places of all usable pieces in a text by a suffix array over its first 16 bytes from each place."""

    def __init__(self, pieces: Pieces):
        self.ids = np.array(sorted(np.flatnonzero(pieces.usable), key=lambda i: -len(pieces.data[i])))
        data = [pieces.data[i] for i in self.ids]
        self.length = np.array([len(d) for d in data])
        low, high = (np.frombuffer(b"".join(d[:16].ljust(16, fill) for d in data), ">u8").reshape(-1, 2).astype(np.uint64) for fill in (b"\x00", b"\xff"))
        self.low, self.high, self.rest = low, high, {k: d for k, d in enumerate(data) if len(d) > 16}

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays (id, begin, length) of all occurrences."""
        head = _packed(text)
        heads, group = np.unique(head, return_inverse=True)
        tails = np.concatenate([group[8:], np.zeros(min(8, len(group)), group.dtype)])
        both = group * len(heads) + tails
        suffixes = np.argsort(both)
        both = both[suffixes]
        long = self.length > 8
        a, b = np.searchsorted(heads, self.low[:, 0], "left"), np.searchsorted(heads, self.high[:, 0], "right")
        c, d = np.searchsorted(heads, self.low[:, 1], "left"), np.searchsorted(heads, self.high[:, 1], "right")
        first = np.searchsorted(both, np.where(long, a * len(heads) + c, a * len(heads)), "left")
        last = np.searchsorted(both, np.where(long, np.where(b > a, a * len(heads) + d, 0), b * len(heads)), "left")
        n = np.maximum(last - first, 0)
        for k, piece in self.rest.items():
            if n[k]:
                n[k], kept = 0, [p for p in suffixes[first[k]:last[k]] if text[p:p + len(piece)].tobytes() == piece]
                suffixes = np.concatenate([suffixes, np.array(kept, suffixes.dtype)])
                first[k], n[k] = len(suffixes) - len(kept), len(kept)
        at = np.arange(n.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        return np.repeat(self.ids, n), suffixes[at], np.repeat(self.length, n)


def _segment(text: np.ndarray, pieces: Pieces, search: PieceSearch) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of units that each end with `BETWEEN`: ids of all units in order, and how many each unit has."""
    ends = np.flatnonzero(text == BETWEEN)
    begins = np.concatenate([[0], ends[:-1] + 1])
    ids, begin, length = search.places(text)
    lead = (text & 0xC0) != 0x80
    size = np.diff(np.append(np.flatnonzero(lead), len(text)))[np.cumsum(lead) - 1]
    known = np.zeros(len(text) + 1, bool)
    character = length == size[begin]
    known[begin[character]] = True
    known = known[np.maximum.accumulate(np.where(lead, np.arange(len(text)), 0))] | (text == BETWEEN)
    single = np.flatnonzero(~known)  # characters without a piece are spelled in bytes
    ids = np.concatenate([ids, pieces.byte[text[single]]])
    begin, length = np.concatenate([begin, single]), np.concatenate([length, np.ones(len(single), length.dtype)])
    offset = begin - np.repeat(begins, ends - begins + 1)[begin] + length
    key = offset * 16 + 16 - np.minimum(length, 16)
    order = np.argsort(key.astype(np.uint16) if key.max(initial=0) < 1 << 16 else key, kind="stable")
    key, ids, begin, length = key[order], ids[order], begin[order], length[order]
    reached = np.full(len(text) + 1, -1)
    origin = np.zeros(len(text) + 1, bool)
    origin[begins] = True
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        piece, a = ids[low:high], begin[low:high]
        b = a + length[low:high]
        fresh = (reached[b] < 0) & (origin[a] | (reached[a] >= 0))
        piece, a, b = piece[fresh], a[fresh], b[fresh]
        fits = origin[a]
        later = np.flatnonzero(~fits)
        fits[later] = pieces.stay_apart(reached[a[later]], piece[later])
        reached[b[fits]] = piece[fits]
    width = np.array([len(d) for d in pieces.data])
    place, unit, found = ends.copy(), np.arange(len(ends)), []
    while True:
        some = place > begins[unit]
        place, unit = place[some], unit[some]
        if not len(unit):
            break
        piece = reached[place]
        found.append((unit, piece))
        place = place - width[piece]
    count = np.bincount(np.concatenate([u for u, _ in found]) if found else np.zeros(0, int), minlength=len(ends))
    after, out = np.cumsum(count), np.zeros(count.sum(), np.int32)
    for step, (unit, piece) in enumerate(found):
        out[after[unit] - 1 - step] = piece
    return out, count


def _encode(texts: pa.Array, pieces: Pieces, search: PieceSearch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and where each text begins."""
    texts = pc.replace_substring(pc.fill_null(one_array(texts), ""), "▁", " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")).cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    new = (data == SPACE) & (np.concatenate([[0], data[:-1]]) != SPACE)
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    cuts = np.append(np.flatnonzero(new), len(data))
    units = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    of_text, distinct = units.indices.to_numpy(zero_copy_only=False), units.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids, counts, part, size = [], [], [], 0
    for i, unit in enumerate(distinct):
        # Pieces of several spaces all score alike, so only merging itself tells which spaces join.
        part.append(b"" if b"  " in unit else unit)
        size += len(unit) + 1
        if size > INDEX_BYTES or i + 1 == len(distinct):
            found, n = _segment(np.frombuffer(b"\xff".join(part) + b"\xff", np.uint8), pieces, search)
            ids.append(found)
            counts.append(n)
            part, size = [], 0
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    begins = np.cumsum(counts) - counts
    spaced = {i: _merged(unit, pieces) for i, unit in enumerate(distinct) if b"  " in unit}
    for i, made in spaced.items():
        begins[i], counts[i] = len(ids), len(made)
        ids = np.append(ids, np.array(made, np.int32)) if len(spaced) < 50 else ids
    if len(spaced) >= 50:
        begins[list(spaced)] = len(ids) + np.cumsum([0, *map(len, spaced.values())])[:-1]
        ids = np.concatenate([ids, np.array([k for made in spaced.values() for k in made], np.int32)])
    n = counts[of_text]
    ends = np.cumsum(n)
    at = np.arange(ends[-1]) + np.repeat(begins[of_text] - (ends - n), n)
    return ids[at], np.concatenate([[0], ends])[np.searchsorted(cuts, bounds)]


def _merged(unit: bytes, pieces: Pieces) -> list[int]:
    return [i for symbol in merge(unit.decode(), pieces.score)[0] for i in ([pieces.number[symbol]] if symbol in pieces.number else pieces.byte[list(symbol.encode())].tolist())]


class Speller:
    """Turns ids back into texts."""

    def __init__(self, pieces: Pieces):
        self.width = np.array([*map(len, pieces.data)])
        self.begins, self.pool = np.cumsum(self.width) - self.width, np.frombuffer(b"".join(pieces.data), np.uint8)

    def texts(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text of each slice `ids[starts[i]:starts[i + 1]]`."""
        n = self.width[ids]
        ends = np.concatenate([[0], np.cumsum(n)])
        made = self.pool[np.arange(ends[-1]) + np.repeat(self.begins[ids] - ends[:-1], n)].tobytes()
        stops = ends[starts].tolist()
        return [made[a + (made[a:a + 1] == b" " and b > a):b].decode("utf-8", "replace") for a, b in zip(stops[:-1], stops[1:], strict=True)]


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", verify: bool = False) -> DataFrame:
    """Add `pieces`, the ids of each text; a null text gives null and an empty one no ids.

    With `verify`, the ids are decoded again on the spot, and `round_trip` says
    whether that gave the text, with a space for each U+2581.
    """
    pieces = Pieces.load(model or default_model())
    search, speller = PieceSearch(pieces), Speller(pieces)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text))
        ids, starts = _encode(texts, pieces, search)
        out = {"pieces": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids), mask=texts.is_null())}
        if verify:
            plain = [(t or "").replace("▁", " ") for t in texts.to_pylist()]
            out["round_trip"] = pa.array([a == b for a, b in zip(speller.texts(ids, starts), plain, strict=True)])
        return out

    return with_batch_columns(docs, "pieces array<int>" + ", round_trip boolean" * verify, encode, text, 7_000_000)


def decode_pieces(docs: DataFrame, model: str | None = None, pieces: str = "pieces") -> DataFrame:
    """Add `decoded`, the text that the ids stand for.

    This is the encoded text, with a space for each U+2581. A null list gives null,
    null ids count as none, and bytes that form no character become U+FFFD.
    """
    speller = Speller(Pieces.load(model or default_model()))

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lists = batch.column(batch.schema.get_field_index(pieces))
        own = [[i for i in x or () if i is not None] for x in lists.to_pylist()] if lists.flatten().null_count else None
        ids = lists.flatten().to_numpy(zero_copy_only=False) if own is None else np.array([i for x in own for i in x], np.int64)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False) if own is None else np.array([*map(len, own)])
        texts = speller.texts(ids, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        return {"decoded": pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))}

    return with_batch_columns(docs, "decoded string", decode)
