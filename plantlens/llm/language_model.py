"""Perplexity of texts under a word model of the corpus itself.

An interpolated modified Kneser-Ney model of word pairs (Chen and Goodman, "An Empirical
Study of Smoothing Techniques for Language Modeling").  Tasks count words and pairs of
their texts; the counts meet by key ranges, and each range is written as sorted arrays in
the shared folder.  Workers map these files and look words and pairs up by binary search,
so a model may be larger than their memory.  Nothing is pruned: the model grows with the
corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantlens.llm.shared_files import mounted_folder, write_whole
from plantlens.llm.wordarrays import LOWER, TextSlice, count_keys, mix, span_hashes, sum_by_key, text_slices, word_bounds

_UNFINAL = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2 ** 64))
#: The key of a text's end; words are hashed, so another value is as good.
END = np.uint64(1)
SLICE = 2 << 20
PARTS = "part int, keys binary, first binary, second binary"


def unmix(keys: np.ndarray) -> np.ndarray:
    """Undoes ``mix``."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= _UNFINAL
    return keys ^ (keys >> np.uint64(32))


def text_tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, each text's words in lower case (A-Z) and its end, and the position
    behind each text's last token."""
    data = LOWER[part.data]
    starts, ends, before = word_bounds(part)
    keys = np.insert(span_hashes(data, starts, ends), before[1:], END)
    return keys, before[1:] + np.arange(1, len(before))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many counts are 1 to 4.
    Where a small corpus lacks one of these, half of 1 is taken."""
    n = np.maximum(counts_of_counts.astype(float), 0)
    if (n[:4] == 0).any():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))])
    return np.array([0, *np.clip(found[1:], 0.05, [0.95, 1.95, 2.95])])


def _how_many(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _parts(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part number, with its share of the columns; ``part`` ascends."""
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
    cuts = np.append(heads, len(part))
    cells = [pa.array([c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[heads].astype(np.int32)), *cells], ["part", "keys", "first", "second"])


def _gather(group: pa.Table, kinds: tuple) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group.column(i + 1).to_pylist()), kind) for i, kind in enumerate(kinds)]


@dataclass
class WordModel:
    """The files of a model and its few totals.

    Words are numbered in the order of their keys; ``base[p]`` is the number of the first
    word of part ``p``.  The number after the last word stands for a text's beginning.
    """

    folder: str
    parts: int
    base: np.ndarray = None
    tokens: int = 0
    pair_discounts: np.ndarray = None
    word_discounts: np.ndarray = None
    pairs: int = 0
    spare: float = 0.0
    _open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    @property
    def words(self) -> int:
        return int(self.base[-1])

    def file(self, name: str, part: int, kind) -> np.ndarray:
        if (name, part) not in self._open:
            path = f"{self.folder}/{name}-{part:06d}"
            there = os.path.exists(path) and os.path.getsize(path)
            self._open[name, part] = np.memmap(path, kind, "r") if there else np.zeros(0, kind)
        return self._open[name, part]

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def look_up(self, table: str, keys: np.ndarray, *columns: tuple) -> list[np.ndarray]:
        """For each key its place in its part of a table (-1 if it isn't there), its part, and
        the values of the columns ``(name, type)`` there, or 0."""
        order = np.argsort(keys)
        ranked = keys[order]
        part = self.part_of(ranked)
        place, values = np.full(len(keys), -1), [np.zeros(len(keys), kind) for _, kind in columns]
        cuts = np.searchsorted(part, np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(cuts)):
            own, stored = slice(cuts[p], cuts[p + 1]), self.file(table, p, np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, ranked[own]), len(stored) - 1)
                found = stored[at] == ranked[own]
                place[order[own]] = np.where(found, at, -1)
                for (name, kind), out in zip(columns, values):
                    out[order[own]] = np.where(found, self.file(name, p, kind)[at], 0)
        parts = np.empty(len(keys), np.int64)
        parts[order] = part
        return [place, parts, *values]

    def look_up_words(self, keys: np.ndarray, *columns: tuple) -> list[np.ndarray]:
        """The words' numbers (-1 for words that aren't in the model) and values."""
        place, part, *values = self.look_up("words", keys, *columns)
        return [np.where(place < 0, -1, self.base[part] + place), *values]

    def score(self, part: TextSlice) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, and log10 probabilities under a model of single
        words with one added to each count, and under this one."""
        keys, ends = text_tokens(part)
        first = np.append(0, ends[:-1])
        number, count, share, rest = self.look_up_words(keys, ("counts", np.int64), ("share", np.float64), ("rest", np.float64))
        lower = share + self.spare / (self.words + 1)
        before, total, rest = (np.append(x[:1], x[:-1]) for x in (number, count, rest))
        start = self.file("start", 0, np.float64)
        before[first], total[first], rest[first] = self.words, *(start if len(start) else (0, 0))
        known = (before >= 0) & (number >= 0)
        pairs = before[known].astype(np.uint64) << np.uint64(32) | number[known].astype(np.uint64)
        seen = np.zeros(len(keys), np.int64)
        seen[known] = self.look_up("pairs", mix(pairs), ("pair_counts", np.uint32))[2]
        own = (seen - self.pair_discounts[np.minimum(seen, 3)]) / np.maximum(total, 1)
        chance = np.where(total > 0, own + rest * lower, lower)
        base = np.log10((count + 1) / (self.tokens + self.words + 1))
        return ends - first, *(np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), base, np.log10(chance)))


def _collect_parts(rows: DataFrame, merge: Callable[[int, pa.Table], list[int]]) -> np.ndarray:
    """Lets each part's rows meet in one task, which writes its files; a few totals come back."""
    def run(group: pa.Table) -> pa.Table:
        part = group.column(0)[0].as_py()
        return pa.table({"part": pa.array([part], pa.int32()), "totals": pa.array([[int(x) for x in merge(part, group)]], pa.list_(pa.int64()))})

    found = rows.groupBy("part").applyInArrow(run, "part int, totals array<long>").collect()
    return np.array([[r.part, *r.totals] for r in sorted(found)], np.int64)


def train(spark: SparkSession, texts: DataFrame) -> WordModel:
    """Counts all of ``texts (text)``; null is an empty text.

    There are as many parts as the input has partitions, so a part stays as small as one of
    these however large the corpus is, and a frequent word adds one entry per batch.
    """
    texts = texts.select("text")
    model = WordModel(mounted_folder(spark, "word_model"), max(1, texts.rdd.getNumPartitions()))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [count_keys(text_tokens(s)[0]) for s in text_slices(batch.column(0), SLICE)]
            if counted:
                keys, counts = sum_by_key(*map(np.concatenate, zip(*counted)))
                yield _parts(model.part_of(keys), keys, counts, counts[:0])

    def write_words(part: int, group: pa.Table) -> list[int]:
        keys, counts = sum_by_key(*_gather(group, (np.uint64, np.int64)))
        write_whole(f"{model.folder}/words-{part:06d}", keys)
        write_whole(f"{model.folder}/counts-{part:06d}", counts)
        return [len(keys), counts.sum()]

    found = _collect_parts(texts.mapInArrow(count_words, PARTS), write_words)
    sizes = np.zeros(model.parts, np.int64)
    if len(found):
        sizes[found[:, 0]] = found[:, 1]
        model.tokens = int(found[:, 2].sum())
    model.base = np.append(0, np.cumsum(sizes))
    if model.words >= 2 ** 32 - 1:
        raise ValueError("more than 2**32 different words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = []
            for part in text_slices(batch.column(0), SLICE):
                keys, ends = text_tokens(part)
                number = model.look_up_words(keys)[0].astype(np.uint64)
                before = np.append(number[:1], number[:-1])
                before[np.append(0, ends[:-1])] = model.words
                counted.append(count_keys(mix(before << np.uint64(32) | number)))
            if counted:
                keys, counts = sum_by_key(*map(np.concatenate, zip(*counted)))
                yield _parts(model.part_of(keys), keys, counts.astype(np.uint32), counts[:0])

    def write_pairs(part: int, group: pa.Table) -> list[int]:
        keys, counts = sum_by_key(*_gather(group, (np.uint64, np.uint32)))
        write_whole(f"{model.folder}/pairs-{part:06d}", keys)
        write_whole(f"{model.folder}/pair_counts-{part:06d}", counts.astype(np.uint32))
        return [len(keys), *_how_many(counts)]

    found = _collect_parts(texts.mapInArrow(count_pairs, PARTS), write_pairs)
    found = found if len(found) else np.zeros((1, 6), np.int64)
    model.pairs, model.pair_discounts = int(found[:, 1].sum()), discounts(found[:, 2:].sum(axis=0))

    def count_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                pair = unmix(np.array(model.file("pairs", p, np.uint64)))
                taken = model.pair_discounts[np.minimum(model.file("pair_counts", p, np.uint32), 3)]
                before, word = pair >> np.uint64(32), pair & np.uint64(2 ** 32 - 1)
                number, mass, ways = sum_by_key(np.concatenate((before, word)), np.concatenate((taken, np.zeros(len(pair)))),
                                                np.repeat([0, 1], len(pair)))
                owner = np.minimum(np.searchsorted(model.base, number.astype(np.int64), "right") - 1, model.parts)
                yield _parts(owner, number, mass.astype(np.float32), ways.astype(np.uint32))

    def write_histories(part: int, group: pa.Table) -> list[int]:
        number, mass, ways = sum_by_key(*_gather(group, (np.uint64, np.float32, np.uint32)))
        if part == model.parts:  # the beginnings of texts
            texts = model.look_up_words(np.array([END]), ("counts", np.int64))[1][0]
            write_whole(f"{model.folder}/start-000000", np.array([texts, mass[0] / texts], float))
            return [0, 0, 0, 0]
        place = number.astype(np.int64) - model.base[part]
        counts = model.file("counts", part, np.int64)
        rest, lower = np.zeros(len(counts)), np.zeros(len(counts), np.int64)
        rest[place], lower[place] = mass, ways
        write_whole(f"{model.folder}/rest-{part:06d}", rest / counts)
        write_whole(f"{model.folder}/ways-{part:06d}", lower)
        return list(_how_many(lower))

    numbers = spark.range(0, model.parts, 1, model.parts).selectExpr("cast(id as int) part")
    found = _collect_parts(numbers.mapInArrow(count_histories, PARTS), write_histories)
    found = found if len(found) else np.zeros((1, 5), np.int64)
    model.word_discounts = discounts(found[:, 1:].sum(axis=0))

    def write_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for p in batch.column(0).to_pylist():
                ways = np.array(model.file("ways", p, np.int64))
                taken = model.word_discounts[np.minimum(ways, 3)]
                left.append(taken.sum())
                write_whole(f"{model.folder}/share-{p:06d}", (ways - taken) / max(1, model.pairs))
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.float64())], ["left"])

    model.spare = sum(r.left for r in numbers.mapInArrow(write_lower, "left double").collect()) / model.pairs if model.pairs else 1.0
    return model


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs (doc_id,
    text)``; scores are log10 probabilities of the whole text with its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), *map(pa.array, model.score(part))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
