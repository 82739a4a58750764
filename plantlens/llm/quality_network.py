"""Quality of texts from a small convolutional network over their bytes.

Learned filters look at overlapping chunks of ``WIDTH`` bytes that together cover the whole
text.  Each filter keeps its strongest answer anywhere in the text, and these are combined
into one probability.  A byte is shown to the filters with one mark beside its value:
whether it belongs to a word that repeats the one before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlens.llm.samples import labelled_sample
from plantlens.llm.wordarrays import LOWER, TextSlice, span_hashes, text_slices, word_bounds

WIDTH = 8
STEP = 4
FILTERS = 16
TEXTS_PER_LABEL = 1500
EPOCHS = 12
_REPEATED = 256
_BEYOND = 512


def byte_codes(part: TextSlice) -> np.ndarray:
    """Every byte's value, raised by 256 in a word that repeats the word before it."""
    starts, ends, before = word_bounds(part)
    codes = part.data.astype(np.int64)
    if len(starts):
        words = span_hashes(LOWER[part.data], starts, ends)
        again = np.append(False, words[1:] == words[:-1])
        again[before[:-1][np.diff(before) > 0]] = False
        marks = np.zeros(len(codes) + 1, np.int64)
        marks[starts[again]] += _REPEATED
        marks[ends[again]] -= _REPEATED
        codes += np.cumsum(marks[:-1])
    return codes


def chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each chunk of each text, and where each text's chunks begin; a text has one
    chunk at least."""
    size = np.diff(part.offsets)
    count = np.maximum(1, -(-(size - WIDTH + STEP) // STEP))
    first = np.cumsum(count) - count
    start = np.repeat(part.offsets[:-1] - first * STEP, count) + np.arange(int(count.sum())) * STEP
    at = start[:, None] + np.arange(WIDTH)
    codes = np.append(byte_codes(part), _BEYOND)
    return codes[np.where(at < np.repeat(part.offsets[1:], count)[:, None], at, len(codes) - 1)], first


class QualityNetwork:
    """The network's weights: one for each place in a chunk, code and filter, and those that combine
    the filters' strongest answers."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.1, (WIDTH, _BEYOND + 1, FILTERS)).astype(np.float32)
        self.combine = draw.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Every filter's answer to each chunk."""
        total = self.filters[0][codes[:, 0]]
        for place in range(1, WIDTH):
            total += self.filters[place][codes[:, place]]
        return total

    def _combined(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.tanh(strongest) @ self.combine + self.bias[0], -30, 30)))

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability that each text is a good one."""
        codes, first = chunks(part)
        return self._combined(np.maximum.reduceat(self.answers(codes), first)).astype(float)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 32, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on the cross-entropy; a filter learns from the chunk that it answered most strongly."""
        weights = [self.filters, self.combine, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        draw, step = np.random.default_rng(seed), 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(texts)), -(-len(texts) // batch)):
                part = next(text_slices(pa.array([texts[i] for i in rows], pa.string()), 1 << 40))
                codes, first = chunks(part)
                answers = self.answers(codes)
                strongest = np.maximum.reduceat(answers, first)
                ends = np.append(first[1:], len(codes))
                chosen = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(first, ends)])
                error = (self._combined(strongest) - labels[rows]) / len(rows)
                active = np.tanh(strongest)
                back = error[:, None] * self.combine * (1 - active ** 2)
                slopes = [np.zeros_like(self.filters), active.T @ error, error.sum(keepdims=True)]
                for place in range(WIDTH):
                    np.add.at(slopes[0][place], (codes[chosen, place], np.arange(FILTERS)), back)
                step += 1
                for w, g, m, s in zip(weights, slopes, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def fit_network(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> QualityNetwork:
    """Learns from ``labels (doc_id, label)``, where 1 marks good texts, and at most
    ``texts_per_label`` whole texts of each label."""
    texts: pd.DataFrame = labelled_sample(docs, labels, texts_per_label).orderBy("doc_id").select("text", "label").toPandas()
    network = QualityNetwork()
    if len(texts):
        network.fit(texts.text.tolist(), texts.label.to_numpy(np.float32))
    return network
