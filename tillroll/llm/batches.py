"""Texts as flat arrays: Arrow batches cut into bounded chunks, and 64-bit hashes of spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about ``size`` bytes each, at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield first, last
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts; null reads as empty."""
    whole = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = whole.buffers()
    starts = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of unsigned 64-bit numbers."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACES = mixed(np.arange(1 << 32, (1 << 32) + 256)) | np.uint64(1)


def span_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash per span of ``values`` (random numbers that stand for characters).

    Spans are sorted, not empty, and don't overlap. What lies between them must be 0 in
    ``values``. Equal spans have equal hashes wherever they stand.
    """
    global _PLACES
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.append(starts[1:], len(values))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, ends - starts)
    longest = int(lengths.max())
    if longest > len(_PLACES):
        _PLACES = mixed(np.arange(1 << 32, (1 << 32) + 2 * longest)) | np.uint64(1)
    np.minimum(place, longest - 1, out=place)
    return mixed(np.add.reduceat(values[starts[0]:] * _PLACES[place], starts - starts[0])
                 + lengths.astype(np.uint64))


def words(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, in order, and where each text's words start.

    ``letters`` has, for each byte of UTF-8, the byte it counts as, or 0 outside of words.
    """
    data, texts = utf8(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    folded = letters[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = texts[:-1][texts[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    total = np.concatenate([[0], np.cumsum(inside)])
    lengths = np.diff(total[np.append(starts, len(data))])
    values = mixed(np.arange(256))
    values[0] = 0
    return span_hashes(values[folded], starts, lengths), np.searchsorted(starts, texts)
