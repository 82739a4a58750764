"""Token ids of whole text columns, equal to the tokenizer's own for every text.

A byte-level tokenizer first splits a text so that no token spans the border between a
word and the white space after it.  Texts are therefore cut there, each distinct piece is
encoded once, and the ids of a text are put together from those of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plantlens.llm.wordarrays import SPACE, TextSlice, span_hashes, text_slices

KEPT_PIECES = 500_000
#: Bytes that may end a white-space character beyond ASCII, and those that may stand before them.
_WIDE_END = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_LEAD = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all given spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _may_end_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position may be white space (ASCII or wider)."""
    last, lead = data[ends - 1], data[np.maximum(ends - 2, 0)]
    return SPACE[last] | _WIDE_END[last] & (_WIDE_LEAD[lead] | (last < 0x20))


class TextEncoder:
    """Encodes text columns with a byte-level ``tokenizers`` file; special tokens in a text
    are ordinary text.  Ids of up to ``KEPT_PIECES`` pieces are remembered."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spaces = {chr(256 + b) for b in np.flatnonzero(SPACE)}
        size = self.tokenizer.get_vocab_size()
        self.opens = np.fromiter(((self.tokenizer.id_to_token(i) or "-")[0] in spaces for i in range(size)), bool, size)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for one in ids for i in one), np.uint32, int(lengths.sum())), lengths

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one piece after another, and how many each has.

        Pieces of one white-space byte and a word can follow each other in one text: the
        tokens that begin with white space then show where each piece begins.
        """
        spaces = np.concatenate(([0], np.cumsum(SPACE[data])))
        plain = SPACE[data[starts]] & (spaces[ends] - spaces[starts] == 1) & ~_may_end_in_space(data, ends)
        lengths = np.zeros(len(starts), np.int64)
        text = data[spread(starts[plain], (ends - starts)[plain])].tobytes().decode("utf-8", "replace")
        joined, _ = self._encode([text])
        heads = np.flatnonzero(self.opens[joined])
        if len(heads) != plain.sum():  # a tokenizer with another way to split
            plain[:], joined = False, joined[:0]
        else:
            lengths[plain] = np.diff(np.append(heads, len(joined)))
        odd = np.flatnonzero(~plain)
        others, lengths[odd] = self._encode([data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") for i in odd])
        ids = np.zeros(int(lengths.sum()), np.uint32)
        from_joined = np.repeat(plain, lengths)
        ids[from_joined], ids[~from_joined] = joined, others
        return ids, lengths

    def encode_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's rows, and the position where each row's ids begin (with the
        total at the end)."""
        data = part.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(part.offsets), np.int64)
        space = SPACE[data]
        cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        first_byte = np.zeros(len(data) + 1, bool)
        first_byte[cuts[~_may_end_in_space(data, cuts)]] = first_byte[part.offsets] = True
        starts = np.flatnonzero(first_byte[:-1])
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        keys, first = ranked[new], order[new]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        if len(self.keys) > KEPT_PIECES:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        missing = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        missing[inside] = self.keys[place[inside]] != keys[inside]
        if missing.any():
            ids, lengths = self._encode_pieces(data, starts[first[missing]], ends[first[missing]])
            at = len(self.pool) + np.cumsum(lengths) - lengths
            self.pool = np.concatenate((self.pool, ids))
            where = place[missing]
            self.keys = np.insert(self.keys, where, keys[missing])
            self.at, self.size = np.insert(self.at, where, at), np.insert(self.size, where, lengths)
            place = np.searchsorted(self.keys, keys)
        at, size = self.at[place][which], self.size[place][which]
        ids = self.pool[spread(at, size)]
        before = np.concatenate(([0], np.cumsum(size)))
        return ids, before[np.searchsorted(starts, part.offsets)]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, row starts)`` for runs of rows of a text column; null is empty."""
        for part in text_slices(column, 1 << 19):
            yield part.first, *self.encode_slice(part)


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
