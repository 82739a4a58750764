"""Text columns as numpy arrays: whole batches of words are found and hashed at once.

Words are the maximal runs of bytes other than space and ``\\x09``-``\\x0D``; as all
separators are ASCII, the UTF-8 bytes can be cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_FINAL = np.uint64(0xD6E8FEB86659FD93)


def mix(keys: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= _FINAL
    return keys ^ (keys >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, for at least ``n`` positions."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, SLICE_BYTES)
        _powers[:] = [np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(n, b, np.uint64))))
                      for b in (_BASE, pow(_BASE, -1, 2 ** 64))]
    return _powers


@dataclass
class TextSlice:
    """Consecutive rows of a text column.

    ``data`` holds their UTF-8 bytes back to back, row ``i`` at
    ``offsets[i]:offsets[i + 1]``; ``first`` is the number of the first row.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cuts a text column into runs of whole rows of about ``limit`` bytes; a longer row
    is a run of its own.  Null is read as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def word_bounds(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the number of words before it
    (with the total at the end)."""
    solid = ~SPACE[part.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[part.offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, part.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty byte spans; equal bytes hash alike wherever they stand."""
    up, down = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUE[data]
    values *= up[:len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[heads], *(np.add.reduceat(v[order], heads) for v in values)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[heads], np.diff(np.append(heads, len(keys)))
