"""Toxicity of texts from the words and letters of toxic and of ordinary ones.

Whole words, and words after the word before them, are judged by how often either class has
shown them; so a toxic word made of ordinary syllables is known, too.  Words that are rare
or new are judged by two Kneser-Ney models of the letters of a word.  Each keeps its own
counts of letter runs, discounted, and leaves the rest to backoff counts that both share; so
runs that one class has never shown hardly count, and a rare form of a toxic word is known
by its stem.  A logistic regression weighs what both say about a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlens.llm.language_model import discounts
from plantlens.llm.samples import labelled_sample
from plantlens.llm.tokens import spread
from plantlens.llm.wordarrays import LOWER, TextSlice, count_keys, mix, span_hashes, sum_by_key, text_slices, word_bounds

ORDER = 5
TEXTS_PER_LABEL = 4000
#: Uses of a word that count as seen before any text, shared out as the classes are.
PRIOR_USES = 3
WORDS_AT_ONCE = 50_000
_EDGE = 0x20
_Letters = tuple[np.ndarray, np.ndarray]


def letter_runs(data: np.ndarray, lengths: np.ndarray) -> _Letters:
    """For words that stand one after another in ``data``: each byte, and each word's end, with up
    to ``ORDER - 1`` bytes before it in the word, as one number; and each word's number of these."""
    ends = np.cumsum(lengths)
    data = np.insert(data, ends, _EDGE).astype(np.uint64)
    lengths = lengths + 1
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    runs = data.copy()
    for back in range(1, ORDER):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        before[place == back - 1] = _EDGE  # the word's beginning
        before[place < back - 1] = 0
        runs |= before << np.uint64(8 * back)
    return runs, lengths


def _share(counts: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each count within its context, and what the discounts leave there."""
    taken = discounts(np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5])[np.minimum(counts, 3).astype(int)]
    keys, total, left = sum_by_key(contexts, counts.astype(float), taken)
    at = np.searchsorted(keys, contexts)
    return (counts - taken) / total[at], left[at] / total[at]


def shared_backoff(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of each run's last byte after the others, from the counts of both classes; below
    full length, from in how many different contexts runs occur."""
    chance, known = np.full(1, 1 / 257), np.zeros(1, np.uint64)
    for order in range(1, ORDER + 1):
        keys, ways = runs, counts
        if order < ORDER:
            longer = np.unique(runs & np.uint64((1 << 8 * (order + 1)) - 1))
            keys, ways = count_keys(longer & np.uint64((1 << 8 * order) - 1))
        own, left = _share(ways, keys >> np.uint64(8))
        lower = chance[np.searchsorted(known, keys & np.uint64((1 << 8 * (order - 1)) - 1))]
        known, chance = keys, own + left * lower
    return chance


@dataclass(frozen=True)
class Spellings:
    """Distinct words: their sorted hashes, and their bytes one after another."""

    words: np.ndarray
    data: np.ndarray
    lengths: np.ndarray


def spellings(texts: pd.Series) -> Spellings:
    """The words of all texts, A-Z in lower case."""
    known = Spellings(np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.int64))
    for part in text_slices(pa.array(texts, pa.string())):
        data, (starts, ends, _) = LOWER[part.data], word_bounds(part)
        words, first = np.unique(span_hashes(data, starts, ends), return_index=True)
        new = first[_place(known.words, words) == len(known.words)]
        lengths = np.append(known.lengths, (ends - starts)[new])
        data = np.append(known.data, data[spread(starts[new], (ends - starts)[new])])
        words = np.append(known.words, span_hashes(LOWER[part.data], starts[new], ends[new]))
        order = np.argsort(words)
        known = Spellings(words[order], data[spread((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order])
    return known


class ToxicWords:
    """How much likelier words are in toxic than in ordinary texts, as a sum of logarithms.

    A word counts once for each different word that it follows, so copies of a text add nothing.
    """

    def __init__(self, every: Spellings, ordinary: np.ndarray, toxic: np.ndarray):
        uses = []
        for words, pairs in (ordinary, toxic):
            followers = words[np.unique(pairs, return_index=True)[1]]
            uses.append(np.bincount(np.searchsorted(every.words, followers), minlength=len(every.words)))
        counted, starts = [], np.append(0, np.cumsum(every.lengths))
        for first in range(0, max(1, len(every.words)), WORDS_AT_ONCE):
            own = slice(first, first + WORDS_AT_ONCE)
            runs, lengths = letter_runs(every.data[starts[first]:starts[first:][:WORDS_AT_ONCE + 1][-1]], every.lengths[own])
            counted.append(sum_by_key(runs, *(np.repeat(n[own], lengths) for n in uses)))
        self.runs, *counts = sum_by_key(*map(np.concatenate, zip(*counted)))
        contexts = self.runs >> np.uint64(8)
        lower = shared_backoff(self.runs, counts[0] + counts[1])
        self.contexts = np.unique(contexts)
        chances, rests = [], []
        for count in counts:
            seen = count > 0
            own, left = np.zeros(len(count)), np.ones(len(self.contexts))
            own[seen], rest = _share(count[seen], contexts[seen])
            left[np.searchsorted(self.contexts, contexts[seen])] = rest
            chances.append(own + left[np.searchsorted(self.contexts, contexts)] * lower)
            rests.append(left)
        # runs that neither has seen differ only in what their contexts leave to the shared counts
        self.seen = np.append(np.log(chances[1] / chances[0]), 0)
        self.rest = np.append(np.log(rests[1] / rests[0]), 0)

    def compare(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each of the words, the logarithm of its toxic over its ordinary likelihood."""
        runs, lengths = letter_runs(data, lengths)
        values = self.seen[_place(self.runs, runs)]
        new = _place(self.runs, runs) == len(self.runs)
        values[new] = self.rest[_place(self.contexts, runs[new] >> np.uint64(8))]
        return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _place(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each asked key is; behind the last if it isn't there."""
    if not len(keys):
        return np.zeros(len(asked), int)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, len(keys))


def pair_keys(words: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A key for each word together with the one before it; texts begin at ``heads``."""
    previous = np.roll(words, 1)
    previous[heads] = 0
    return mix(previous * np.uint64(0x9E3779B97F4A7C15) + words)


def word_uses(texts: pd.Series) -> np.ndarray:
    """Keys of words and of the pairs that end in them, once for each different run of three words;
    so copies of a text add nothing."""
    found = [np.zeros((3, 0), np.uint64)]
    for part in text_slices(pa.array(texts, pa.string())):
        starts, ends, before = word_bounds(part)
        words, heads = span_hashes(LOWER[part.data], starts, ends), before[:-1][np.diff(before) > 0]
        pairs = pair_keys(words, heads)
        runs, first = np.unique(pair_keys(pairs, heads), return_index=True)
        found.append(np.stack((runs, words[first], pairs[first])))
    found = np.concatenate(found, axis=1)
    return found[1:, np.unique(found[0], return_index=True)[1]]


class ToxicPhrases:
    """How much likelier whole words are in toxic than in ordinary texts, as logarithms.

    The uses of a pair correct what its second word says alone; a pair that neither class has
    shown is as that word, and a new word as a neutral one.
    """

    def __init__(self, ordinary: np.ndarray, toxic: np.ndarray):
        uses, is_toxic = np.concatenate((ordinary, toxic), axis=1), np.arange(ordinary.shape[1] + toxic.shape[1]) >= ordinary.shape[1]
        share = (toxic.shape[1] + 1) / (len(is_toxic) + 2)

        def odds(keys: np.ndarray, known) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(keys)
            kinds = keys[order]
            heads = np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1])) if len(kinds) else order
            bad = np.add.reduceat(is_toxic[order], heads, dtype=np.int32)
            clean, known = np.diff(np.append(heads, len(keys))) - bad, known(order[heads])
            return kinds[heads], (bad / share + PRIOR_USES * known) / (clean / (1 - share) + PRIOR_USES)

        self.words, alone = odds(uses[0], lambda use: 1)
        self.pairs, after = odds(uses[1], lambda use: alone[np.searchsorted(self.words, uses[0, use])])
        self.alone, self.after = np.append(np.log(alone), 0).astype(np.float32), np.log(after).astype(np.float32)

    def compare(self, words: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """For each of the texts' words, the logarithm of its toxic over its ordinary likelihood."""
        values = self.alone[_place(self.words, words)].astype(float)
        at = _place(self.pairs, pair_keys(words, heads))
        seen = at < len(self.pairs)
        values[seen] = self.after[at[seen]]
        return values


class ToxicityModel:
    """Fitted on ``texts (text, label)``, where 1 marks toxic ones.

    Every third text of a label sets the scale of the scores; then it is learned from as well.
    """

    def __init__(self, texts: pd.DataFrame):
        self.words, self.weights = None, np.zeros(6)
        toxic = texts.label.to_numpy() == 1
        scales = texts.groupby("label").cumcount().to_numpy() % 3 == 2
        if min(toxic[~scales].sum(), (~toxic[~scales]).sum(), toxic[scales].sum(), (~toxic[scales]).sum()) == 0:
            return  # nothing to tell the classes apart by
        self._learn(texts.text[~scales], toxic[~scales])
        column = pa.array(texts.text[scales], pa.string())
        measured = np.concatenate([self.measure(part) for part in text_slices(column)])
        self.weights = _logistic(measured, toxic[scales])
        self._learn(texts.text, toxic)

    def _learn(self, texts: pd.Series, toxic: np.ndarray) -> None:
        uses = [word_uses(texts[own]) for own in (~toxic, toxic)]
        self.words, self.phrases = ToxicWords(spellings(texts), *uses), ToxicPhrases(*uses)

    def measure(self, part: TextSlice) -> np.ndarray:
        """For each text, the toxic over the ordinary log-likelihood per word, and that of its second
        most toxic word: one odd word proves little.  First by letters; then by whole words, with
        the third most toxic one as well."""
        data = LOWER[part.data]
        starts, ends, before = word_bounds(part)
        out = np.zeros((len(part), 5))
        if not len(starts):
            return out
        words = span_hashes(data, starts, ends)
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        values = self.words.compare(data[spread(starts[first], lengths)], lengths)[which]
        values[1:][which[1:] == which[:-1]] = 0  # a word said over and over tells as much as once
        size = np.diff(before)
        some = np.flatnonzero(size)
        heads = before[some]
        out[some, 0] = np.add.reduceat(values, heads) / size[some]
        top = np.maximum.reduceat(values, heads)
        at = np.flatnonzero(values == np.repeat(top, size[some]))
        values[at[np.searchsorted(at, heads)]] = -np.inf
        out[some, 1] = np.maximum(np.maximum.reduceat(values, heads), 0)
        row = np.repeat(np.arange(len(some)), size[some])
        once = np.unique(row * len(first) + which, return_index=True)[1]
        values = np.zeros(len(words))
        values[once] = self.phrases.compare(words, heads)[once]
        out[some, 2] = np.add.reduceat(values, heads) / size[some]
        ranked = values[np.lexsort((-values, row))]
        for place in (1, 2):
            long = size[some] > place
            out[some[long], 2 + place] = np.maximum(ranked[heads[long] + place], 0)
        return out

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability that each text is toxic; a text without words is as one of neutral words."""
        if self.words is None:
            return np.zeros(len(part))
        return _chance(self.measure(part), self.weights)


def _chance(measured: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measured @ weights[:-1] + weights[-1], -30, 30)))


def _logistic(measured: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight penalty, by Newton steps."""
    x, weights = np.column_stack((measured, np.ones(len(measured)))), np.zeros(measured.shape[1] + 1)
    penalty = np.array([*np.full(measured.shape[1], 1e-2), 1e-6])
    for _ in range(50):
        chance = _chance(measured, weights)
        slope = x.T @ (labels - chance) - penalty * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty), slope)
        weights = weights + step / max(1, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learns from ``labels (doc_id, label)`` and at most ``texts_per_label`` whole texts of each."""
    return ToxicityModel(labelled_sample(docs, labels, texts_per_label).orderBy("doc_id").select("text", "label").toPandas())


def score_texts(docs: DataFrame, model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``; null is an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(part) for part in text_slices(batch.column(1))]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
