"""Finds benchmark items inside documents.

A document is looked at through windows as long as each item.  A window's SimHash is
compared with those of the items: two fingerprints within the radius agree on at least one
of their blocks, since there are more blocks than bits may differ, so an index of each
block finds every item in reach.  Those are then verified by the similarity of their
shingles, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tokens import spread
from plantlens.llm.wordarrays import LOWER, TextSlice, count_keys, mix, span_hashes, text_slices, word_bounds

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingle sets as alike as ``SIMILARITY`` differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 19
ITEMS_PER_PASS = 20_000
FOUND = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[part.data]
    starts, ends, before = word_bounds(part)
    return span_hashes(data, starts, ends), before


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix(total)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """How often each bit is set in the first 0, 1, 2, ... hashes."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.concatenate((np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)))


def _prints(ones: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(2 * ones > size, axis=1, bitorder="little")).view(np.uint64)[:, 0]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each as often as it occurs."""
    (x, n), (y, m) = count_keys(a), count_keys(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (len(a) + len(b) - shared))


class ItemIndex:
    """Items whose shingles have one length, by size and by blocks of their fingerprints."""

    def __init__(self, ids: list[int], items: list[np.ndarray], shingle: int, least: float, radius: int):
        self.ids, self.items, self.shingle, self.least, self.radius = ids, items, shingle, least, radius
        self.known = np.unique(np.concatenate(items))
        self.sizes = np.array([len(x) for x in items])
        self.prints = np.array([_prints(_sums(x)[-1:], len(x))[0] for x in items], np.uint64)
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64(2 ** int(b - a) - 1)) for a, b in zip(edges, edges[1:])]
        keys = [self._keys(self.prints, self.sizes, block) for block in self.blocks]
        self.by_block = [(order := np.argsort(k), k[order]) for k in keys]

    @staticmethod
    def _keys(prints: np.ndarray, sizes: np.ndarray, block: tuple) -> np.ndarray:
        """A block's value together with the size."""
        return sizes.astype(np.uint64) << np.uint64(32) | prints >> block[0] & block[1]

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item of its size within the radius."""
        pairs = []
        for block, (order, keys) in zip(self.blocks, self.by_block):
            own = self._keys(prints, sizes, block)
            first = np.searchsorted(keys, own)
            count = np.searchsorted(keys, own, "right") - first
            pairs.append(np.repeat(np.arange(len(own)), count) * len(keys) + order[spread(first, count)])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
        return window[close], item[close]

    def search(self, hashes: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Items in one document's shingles: ``(item, similarity, first word, words)`` of the best window.

        A window as alike as asked has at least that share of its shingles in some item; the
        others need no fingerprint.
        """
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.append(0, np.cumsum(self.known[place] == hashes))
        prints, starts, sizes = [], [], []
        sums = None
        for size in np.unique(self.sizes).tolist():
            own = min(size, len(hashes))  # a document shorter than the item is one window
            start = np.flatnonzero(hits[own:] - hits[:len(hits) - own] >= self.least * size)
            if len(start):
                sums = _sums(hashes) if sums is None else sums
                prints.append(_prints(sums[start + own] - sums[start], own))
                starts.append(start)
                sizes.append(np.full(len(start), size))
        if not prints:
            return
        starts, best = np.concatenate(starts), {}
        for window, item in zip(*self.near(np.concatenate(prints), np.concatenate(sizes))):
            start = int(starts[window])
            alike = similarity(hashes[start:start + int(self.sizes[item])], self.items[item])
            if alike >= self.least and alike > best.get(item, (0, 0))[0]:
                best[item] = alike, start
        for item, (alike, start) in best.items():
            yield self.ids[item], alike, start, min(int(self.sizes[item]), len(hashes)) + self.shingle - 1


def _indexes(items: pd.DataFrame, shingle_words: int, least: float, radius: int) -> list[ItemIndex]:
    """One index for each shingle length; items shorter than a shingle are one shingle."""
    found: dict[int, tuple[list, list]] = {}
    for part in text_slices(pa.array(items.text, pa.string())):
        words, before = _words(part)
        for row, (a, b) in enumerate(zip(before, before[1:]), part.first):
            if b > a:
                ids, shingled = found.setdefault(min(shingle_words, b - a), ([], []))
                ids.append(items.item_id[row])
                shingled.append(shingles(words[a:b], min(shingle_words, b - a)))
    return [ItemIndex(*x, shingle, least, radius) for shingle, x in sorted(found.items())]


def find_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, least_similarity: float = SIMILARITY,
               radius: int = RADIUS, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)`` for every item of ``benchmark
    (item_id, text)`` in every document of ``docs (doc_id, text)``: the most similar window.

    Letters A-Z match in either case.  Texts without a word match nothing, nulls included.
    Items are sent to the workers; a larger benchmark takes several passes over the
    documents, so what is sent stays bounded.
    """
    benchmark = benchmark.selectExpr("cast(item_id as long) item_id", "text").where("text is not null").distinct()
    passes = max(1, -(-benchmark.count() // items_per_pass))

    def one_pass(number: int) -> DataFrame:
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toPandas()
        indexes = _indexes(items, shingle_words, least_similarity, radius)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for part in text_slices(batch.column(1)):
                    words, before = _words(part)
                    for index in indexes:
                        hashes = shingles(words, index.shingle)
                        place = np.minimum(np.searchsorted(index.known, hashes), len(index.known) - 1)
                        hit = np.flatnonzero(index.known[place] == hashes)
                        for row in np.unique(np.searchsorted(before, hit, "right") - 1).tolist():
                            own = hashes[before[row]:max(before[row], before[row + 1] - index.shingle + 1)]
                            if len(own):
                                found += [(part.first + row, *x) for x in index.search(own)]
                if found:
                    row, item, alike, first, size = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(alike), pa.array(first, pa.int64()), pa.array(size, pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, FOUND)

    return reduce(DataFrame.union, map(one_pass, range(passes)))
