"""Finding benchmark passages in training documents by spaced-seed hashing.

Words are lower-cased and lose their ASCII punctuation.  A mask is a fixed pattern over
consecutive words; words at its gaps do not enter the hash, so a passage is found even if some of
its words were replaced.  Wherever the replaced words stand, at least one mask fits between them.  Hashes of the benchmark's items and of the documents are joined inside the
tasks that read the documents.  Around each hit, document and item are then compared word by word: an
overlap is the longest stretch that starts and ends with equal words, is at least ``least_words`` long
and has a share of at least ``least_equal`` equal words.

The benchmark is taken in blocks of at most about ``BLOCK_WORDS`` words, one pass over the documents each,
so what every task holds stays bounded.  Items with fewer than ``least_words`` words prove nothing and
match nothing; neither do null or empty texts.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One of these fits into any 13 words or more of which at least 80 % are equal.
MASKS = ("110110111", "111010000111", "11101111", "101100011011", "1110101011", "110001010111", "1111111")
MASKS_FIT = (13, 0.8)
BLOCK_WORDS = 1_000_000
GROUP_WORDS = 1 << 19
PAIRS_AT_ONCE = 1 << 20
PUNCTUATION = string.punctuation.encode()
OVERLAPS = "array<struct<item_id: long, n_words: long, n_equal: long, doc_start: long, item_start: long>>"


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(None, PUNCTUATION).split()
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def masks_for(least_words: int, least_equal: float) -> tuple[str, ...]:
    """Masks of which one fits into any ``least_words`` words or more with a share of ``least_equal`` equal."""
    if least_words >= MASKS_FIT[0] and least_equal >= MASKS_FIT[1]:
        return MASKS
    # The longest run of equal words is shortest if the replaced ones are spread evenly.  Of twice
    # as many words, one half has the share again.
    equal = {n: math.ceil(least_equal * n - 1e-9) for n in range(least_words, 2 * least_words + 1)}
    return ("1" * max(1, min(-(-same // (n - same + 1)) for n, same in equal.items())),)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask's ones, for each place where the mask fits."""
    count = max(0, len(words) - len(mask) + 1)
    mixed = np.zeros(count, np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count]
    return mixed


def _starts(own: np.ndarray, at: np.ndarray, seeds: np.ndarray, item: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Distinct pairs of start and item for the document's seeds at ``at``, a bounded number of them at a time."""
    first = np.searchsorted(seeds, own[at], "left")
    counts = np.searchsorted(seeds, own[at], "right") - first
    pairs = np.append(0, np.cumsum(counts))
    found, low = [np.zeros(0, np.int64)], 0
    while low < len(at):
        high = max(low + 1, int(np.searchsorted(pairs, pairs[low] + PAIRS_AT_ONCE, "right")) - 1)
        n = counts[low:high]
        entry = np.repeat(first[low:high] - pairs[low:high] + pairs[low], n) + np.arange(n.sum())
        # A start may lie before the document; both numbers in one are quicker to sort.
        found.append(np.unique((np.repeat(at[low:high], n) - place[entry] + (1 << 31)) << 31 | item[entry]))
        low = high
    return np.concatenate(found)


class Benchmark:
    """Items and the seeds of all their places, ready to be looked up."""

    def __init__(self, items: list[dict], least_words: int, least_equal: float):
        self.least_words, self.least_equal = least_words, least_equal
        hashed = [(item["item_id"], word_hashes(item["text"])) for item in items]
        hashed = [(item, words) for item, words in hashed if len(words) >= least_words]
        self.ids, self.words = [item for item, _ in hashed], [words for _, words in hashed]
        self.tables = []
        for mask in masks_for(least_words, least_equal):
            seeds = [_seeds(words, mask) for words in self.words]
            every = np.concatenate([np.zeros(0, np.uint64), *seeds])
            item = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in seeds)])
            # Places whose seed is not the one before: the only ones where a run of equal seeds opens a new start.
            opens = np.append(True, (every[1:] != every[:-1]) | (item[1:] != item[:-1]))[: len(every)]
            order = np.argsort(every, kind="stable")
            # Most places of a document are ruled out by one look at a table of 2 ** 22 flags.
            flags = np.zeros(1 << 22, bool)
            flags[every >> np.uint64(42)] = True
            entries = [(every[kept], item[kept], place[kept]) for kept in (order, order[opens[order]])]
            self.tables.append((mask, *entries, np.packbits(flags)))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct rows (place where the item would start, item) for all seeds that agree.

        Where words repeat, many seeds lead to the same start.  A seed equal to the one before it is
        therefore looked up only where the item's seed is not, and rows are made distinct as they come.
        """
        found = [np.zeros(0, np.int64)]
        for mask, every, opening, packed in self.tables:
            flags = np.unpackbits(packed).view(bool)
            own = _seeds(words, mask)
            at = np.flatnonzero(flags[own >> np.uint64(42)])
            again = (at > 0) & (own[at] == own[at - 1])
            found += [_starts(own, at[~again], *every), _starts(own, at[again], *opening)]
        pairs = np.unique(np.concatenate(found))
        return np.column_stack([(pairs >> 31) - (1 << 31), pairs & ((1 << 31) - 1)])

    def overlap(self, words: np.ndarray, start: int, item: int) -> tuple[int, int, int, int] | None:
        """The longest overlap with the item laid at ``start``: (words, equal ones, start in both)."""
        own = self.words[item]
        low, high = max(0, -start), min(len(own), len(words) - start)
        equal = np.flatnonzero(own[low:high] == words[start + low : start + high]) + low
        if len(equal) < max(1, self.least_equal * self.least_words):
            return None
        # From the a-th to the b-th equal word the share is high enough if opened[a] <= closed[b].
        order = np.arange(len(equal))
        opened = order - self.least_equal * equal
        closed = order + 1 - self.least_equal * (equal + 1)
        first = np.searchsorted(-np.minimum.accumulate(opened), -closed - 1e-9)
        lengths, counts = equal - equal[first] + 1, order - first + 1
        best = np.lexsort((counts, lengths))[-1]
        if lengths[best] < self.least_words:
            return None
        begin = int(equal[first[best]])
        return int(lengths[best]), int(counts[best]), start + begin, begin

    def search(self, texts: pd.Series) -> pd.Series:
        """For each text, its longest overlap with each item that it shows."""
        found: list[list[tuple]] = []
        group: list[np.ndarray] = []
        size = 0
        for text in texts:
            group.append(word_hashes(text))
            size += len(group[-1])
            if size >= GROUP_WORDS:
                found += self._overlaps(group)
                group, size = [], 0
        return pd.Series(found + self._overlaps(group), dtype=object)

    def _told_apart(self, hits: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``hits`` without those inside a run of one word that would show the same overlap one word later."""
        if not len(hits):
            return hits
        run_ends = np.union1d(np.flatnonzero(words[1:] != words[:-1]), starts[1:] - 1)
        start, size = hits[:, 0], np.array([len(own) for own in self.words])[hits[:, 1]]
        run_end = run_ends[np.minimum(np.searchsorted(run_ends, start), len(run_ends) - 1)]
        return hits[(start < 0) | (start + size > run_end)]

    def _overlaps(self, group: list[np.ndarray]) -> list[list[tuple]]:
        starts = np.concatenate([[0], np.cumsum([len(words) for words in group])]).astype(np.int64)
        every = np.concatenate([np.zeros(0, np.uint64), *group])
        best: list[dict[int, tuple]] = [{} for _ in group]
        # Of equal overlaps the last in the document counts, so a whole item found there ends its search.
        for start, item in self._told_apart(self.hits(every), every, starts)[::-1]:
            # A seed may lie across two documents: try all that the item would touch.
            first = max(0, np.searchsorted(starts, start, "right") - 1)
            last = np.searchsorted(starts, start + len(self.words[item]), "left")
            for row in range(first, min(last, len(group))):
                if best[row].get(item, (0, 0))[1] == len(self.words[item]):
                    continue
                found = self.overlap(group[row], int(start - starts[row]), item)
                if found and found > best[row].get(item, (0,)):
                    best[row][item] = found
        return [[(self.ids[item], *found) for item, found in own.items()] for own in best]


def overlaps(docs: DataFrame, items: DataFrame, least_words: int = 13, least_equal: float = 0.8, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The longest overlap of each row of ``docs`` with each item (item_id, text) it shows.

    Columns: ``keys``, which name the row; item_id, n_words and n_equal of the overlap, and where it
    starts in both, in words.
    """
    known = items.where("text is not null").select("item_id", "text")
    total = known.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    found = []
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().to_pylist()
        search = F.pandas_udf(Benchmark(part, least_words, least_equal).search, OVERLAPS)
        found.append(docs.select(*keys, F.inline(search("text"))))
    return reduce(DataFrame.union, found)


def without_benchmark(docs: DataFrame, items: DataFrame, least_words: int = 13, least_equal: float = 0.8) -> DataFrame:
    """``docs`` without the rows that overlap with an item, whether or not they have an id."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    leaks = overlaps(hashed, items, least_words, least_equal, ("doc_id", "_hash")).select(F.col("doc_id").alias("_id"), "_hash").distinct()
    return docs.join(leaks, (F.xxhash64(docs["text"]) == leaks["_hash"]) & docs["doc_id"].eqNullSafe(leaks["_id"]), "left_anti")
