"""Language identification with interpolated Kneser-Ney character models.

One model of order 4 for each language, over the letters of lower-cased words
(anything else ends a word). N-grams are packed into 64-bit keys, 16 bits a
letter, and kept in sorted arrays that are searched by bisection. A text gets the
language whose model needs the fewest nats a letter. It is rejected when even
that model needs far more than it does on its own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import parts, sums, with_batch_columns, words

ORDER = 4
UNDETERMINED = "und"
#: A language's n-grams share this many slots, which bounds the model that is sent to the executors.
SLOTS = 1 << 20


def _are_letters(codes: np.ndarray) -> np.ndarray:
    distinct, which = np.unique(codes, return_inverse=True)
    return np.array([chr(c).isalpha() for c in distinct], bool)[which]


def letter_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter or word end of each entry, and the entry's number."""
    text = " ".join(vocabulary.to_numpy(zero_copy_only=False)).lower() + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    entry = np.cumsum(codes == 32) - (codes == 32)
    letter = _are_letters(codes)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    symbols = np.where(letter, codes, 0)[kept].astype(np.uint64) & np.uint64(0xFFFF)
    grams, before = symbols.copy(), symbols
    open_ = np.ones(len(symbols), bool)
    for k in range(1, ORDER):
        before = np.concatenate([np.zeros(1, np.uint64), before[:-1]])
        open_ &= before != 0
        grams |= np.where(open_, before, np.uint64(0)) << np.uint64(16 * k)
    return grams, entry[kept]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, 0, 8_000_000):
        vocabulary, numbers, starts = words(batch.column(0))
        if not len(numbers):
            continue
        languages = batch.column(1).dictionary_encode()
        grams, entry = letter_grams(vocabulary)
        distinct, which = np.unique(grams, return_inverse=True)
        of_text = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(starts))
        for i, language in enumerate(languages.dictionary.to_pylist()):
            times = np.bincount(numbers[of_text == i], minlength=len(vocabulary))
            n = np.bincount(which, weights=times[entry], minlength=len(distinct)).astype(np.int64)
            some = n > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * int(some.sum()), pa.string()), pa.array(distinct[some].view(np.int64)), pa.array(n[some])],
                ["language", "gram", "n"],
            )


@dataclass
class Level:
    """One order: sorted keys with a log-probability for each language, sorted contexts with their back-off weight."""

    keys: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[Level]
    usual: np.ndarray  # nats a letter that each model needs on its own language
    floor: float  # nats a letter of letters drawn at random

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Nats of each n-gram's last letter under each language's model."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left, keys = np.arange(len(grams)), grams
        for order in range(ORDER, 0, -1):
            level = self.levels[order]
            at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
            hit = level.keys[at] == keys
            out[left[hit]] -= level.logp[at[hit]]
            left, keys = left[~hit], keys[~hit]
            if not len(left):
                return out
            context = keys >> np.uint64(16)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            known = level.contexts[at] == context
            out[left[known]] -= level.backoff[at[known]]
            keys = keys & np.uint64((1 << 16 * (order - 1)) - 1)
        out[left] += self.floor
        return out


def kneser_ney(languages: list[str], language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Models from the counts of order-4 n-grams: row i says that `gram[i]` occurs `n[i]` times in `language[i]`."""
    keys, row = np.unique(gram, return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    np.add.at(counts, (row, language), n)
    table = {ORDER: (keys, counts)}
    for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct letters seen before
        suffix, row = np.unique(table[order + 1][0] & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        before = np.zeros((len(suffix), len(languages)))
        np.add.at(before, row, table[order + 1][1] > 0)
        table[order] = (suffix, before)
    floor = float(np.log(len(table[1][0]) + 1))
    levels: list[Level | None] = [None] * (ORDER + 1)
    lower_keys, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), np.exp(-floor))
    for order in range(1, ORDER + 1):
        keys, counts = table[order]
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, row, counts)
        np.add.at(kinds, row, counts > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (order - 1)) - 1))]
        p = np.maximum(counts - discount, 0) / np.maximum(total, 1)[row] + backoff[row] * below
        levels[order] = Level(keys, np.log(p).astype(np.float32), contexts, np.log(backoff).astype(np.float32))
        lower_keys, lower = keys, p
    counts = table[ORDER][1]
    usual = -(counts * np.log(lower)).sum(0) / np.maximum(counts.sum(0), 1)
    return LanguageModels(languages, levels, usual, floor)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModels | None:
    """Models from every row with a language; None if there is no letter to learn from.

    N-grams are counted over all rows by Spark. The driver gets at most `SLOTS`
    of them for each language: those that share a slot count as the commonest.
    """
    rows = docs.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    counted = rows.mapInArrow(_count_grams, "language string, gram long, n long")
    slots = (
        counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))
        .groupBy("language", F.pmod(F.xxhash64("gram"), F.lit(SLOTS)).alias("slot"))
        .agg(F.max_by("gram", F.struct("n", "gram")).alias("gram"), F.sum("n").alias("n"))
        .select("language", "gram", "n")
    )
    found = slots.toArrow()
    if not found.num_rows:
        return None
    names = sorted(set(found["language"].to_pylist()))
    number = np.searchsorted(np.array(names), np.array(found["language"].to_pylist()))
    return kneser_ney(names, number, found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy())


def identify_language(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `nats` a letter and `accepted` to every row.

    A null text or one without a letter is `und` with score 0 and not accepted, as
    is every text if there are no models. Equal costs go to the first language in
    alphabetical order. A text is accepted if its best model needs less than half
    way from its usual cost to that of random letters; the half is met for long
    texts, while short ones are given more room.
    """

    def predict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        size = batch.num_rows
        vocabulary, numbers, starts = words(batch.column(batch.schema.get_field_index(text)))
        if models is None or not len(numbers):
            return {"lang_pred": pa.array([UNDETERMINED] * size), "score": pa.array(np.zeros(size)),
                    "nats": pa.nulls(size, pa.float64()), "accepted": pa.array(np.zeros(size, bool))}
        grams, entry = letter_grams(vocabulary)
        distinct, which = np.unique(grams, return_inverse=True)
        cost = models.cost(distinct)
        by_word = np.stack([np.bincount(entry, cost[which, i], len(vocabulary)) for i in range(cost.shape[1])]
                           + [np.bincount(entry, minlength=len(vocabulary))], 1)
        total = sums(by_word[numbers], starts)
        n, total = total[:, -1], total[:, :-1]
        nats = total / np.maximum(n, 1)[:, None]
        best = nats.argmin(1)
        least = nats[np.arange(size), best]
        score = 1 / np.exp(-np.minimum(n, 100)[:, None] * (nats - least[:, None])).sum(1)
        limit = models.usual[best] + (0.5 + 2 / np.sqrt(np.maximum(n, 1))) * (models.floor - models.usual[best])
        some = n > 0
        names = np.array([*models.languages, UNDETERMINED], object)
        return {"lang_pred": pa.array(names[np.where(some, best, -1)], pa.string()), "score": pa.array(np.where(some, score, 0.0)),
                "nats": pa.array(least, mask=~some), "accepted": pa.array(some & (least <= limit))}

    return with_batch_columns(docs, "lang_pred string, score double, nats double, accepted boolean", predict, text)
