"""Language identification by rank order of character n-grams.

Every language has a profile, its most frequent n-grams in order (Cavnar and Trenkle,
"N-Gram-Based Text Categorization").  A document's own most frequent n-grams are compared
with each profile by how far each n-gram is out of its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.llm.samples import labelled_sample
from plantlens.llm.wordarrays import sum_by_key

PROFILE_SIZE = 400
DOCUMENTS_PER_LANGUAGE = 500
UNKNOWN = "und"
_BLANK = 1
_STEP = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def frequent_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams of one to three characters, most frequent first, ties
    in order of their codes.  Everything but letters counts as one blank between words; a
    text without letters has none."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, _BLANK).astype(np.uint64)
    codes = np.concatenate(([np.uint64(_BLANK)], codes, [np.uint64(_BLANK)]))
    codes = codes[np.append(True, (codes[1:] != _BLANK) | (codes[:-1] != _BLANK))]
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(codes) < 2:
        return grams
    for at in range(0, len(codes), _STEP):  # so that a huge text needs little memory
        part = codes[at:at + _STEP + 2]
        pairs = part[:-1] << np.uint64(21) | part[1:]
        new = np.concatenate((part[:_STEP][part[:_STEP] != _BLANK], pairs[:_STEP], pairs[:-1] << np.uint64(21) | part[2:]))
        new = np.sort(new)
        heads = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
        own = np.diff(np.append(heads, len(new)))
        grams, counts = (new[heads], own) if not at else sum_by_key(np.concatenate((grams, new[heads])), np.concatenate((counts, own)))
    return grams[np.argsort(-counts, kind="stable")[:size]]


class LanguageProfiles:
    """Profiles of the languages of ``texts (text, label)``."""

    def __init__(self, texts: pd.DataFrame, size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted(texts.label.unique())
        profiles = [frequent_grams("\n".join(texts.text[texts.label == x]), size) for x in self.languages]
        self.grams = np.unique(np.concatenate([*profiles, np.zeros(0, np.uint64)]))
        self.places = np.full((len(self.grams) + 1, len(profiles)), size, np.int32)
        for i, profile in enumerate(profiles):
            self.places[np.searchsorted(self.grams, profile), i] = np.arange(len(profile))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is nearest, and by what share it is nearer than the next."""
        own = frequent_grams(text or "", self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[at]
        out = np.where(places == self.size, self.size, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(out.argmin())
        others = np.delete(out, best)
        return self.languages[best], float(1 - out[best] / others.min()) if len(others) and others.min() else 1.0


def fit_profiles(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learns from ``docs (doc_id, text, lang)``: at most ``documents_per_language`` whole texts of each."""
    sample = labelled_sample(docs, docs.selectExpr("doc_id", "lang as label"), documents_per_language)
    return LanguageProfiles(sample.select("text", "label").toPandas())


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs (doc_id, text)``.  A null text, or one
    without a letter, is ``und`` with score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_of(text: str, profiles: LanguageProfiles) -> Column:
    """The language of a text column, as ``identify_language`` tells it, beside the other columns."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([profiles.predict(t)[0] for t in texts], dtype=object)

    return F.pandas_udf(run, "string")(text)
