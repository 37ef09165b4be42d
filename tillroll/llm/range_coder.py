"""Token-id files of range-coded blocks.

A block codes its ids with the mixed predictions of three orders: how often each id occurs in
the block (order 0), and which id followed the last one and the last two ids before (orders 1
and 2). Orders 1 and 2 start empty in every block and adapt as it is read, and so do the
weights of the mixture. Any block can be read alone, and its checksum tells damage.

The ids of a block run in parallel lanes, so that one array operation codes a step of each.
Inside a block, ids are numbered by rank among those that occur, which keeps its tables small.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"TIDS"
_HEAD = struct.Struct("<4sIIIII")
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)
_WEIGHT = 64
#: Both are powers of two.
_LEVELS, _PAIRS = 4, 1 << 18
#: The most ids of a block, so that the smallest share of a span is a whole number.
BLOCK_IDS = 1 << 26


class _Predictions:
    """The adaptive part, stepped alike by the writer and the reader of a block."""

    def __init__(self, lanes: int, distinct: int):
        # What followed each context last, times _LEVELS, plus how often in a row it was right.
        self.followers = [np.zeros(distinct, np.int32), np.zeros(_PAIRS, np.int32)]
        self.hits = [np.zeros(_LEVELS), np.zeros(_LEVELS)]
        self.tries = [np.full(_LEVELS, 8.0), np.full(_LEVELS, 8.0)]
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def next(self):
        """Predicted ids of both orders, and the weight of each out of _WEIGHT."""
        self.at = [self.last, self.pair]
        held = [f.take(at).astype(np.int64) for f, at in zip(self.followers, self.at, strict=True)]
        self.guess, self.level = [h // _LEVELS for h in held], [h & (_LEVELS - 1) for h in held]
        one, two = (np.floor((_WEIGHT - 2) * h / t).astype(np.int64)
                    for h, t in zip(self.hits, self.tries, strict=True))
        # The second order takes its share first, and the first order its share of the rest.
        shared = one[:, None] * (_WEIGHT - 1 - two) // _WEIGHT
        return *self.guess, shared.take(self.level[0] * _LEVELS + self.level[1]), two.take(self.level[1])

    def learn(self, ids: np.ndarray) -> None:
        for k in range(2):
            hit = self.guess[k] == ids
            seen = np.bincount(self.level[k] * 2 + hit, minlength=2 * _LEVELS)
            self.hits[k] += seen[1::2]
            self.tries[k] += seen[::2] + seen[1::2]
            self.followers[k][self.at[k]] = (
                ids * _LEVELS + hit * np.minimum(self.level[k] + 1, _LEVELS - 1))
        self.pair = (self.last * 40_503 + ids * 31) & (_PAIRS - 1)
        self.last = ids


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(8192, n // 128))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block of up to ``BLOCK_IDS`` ids."""
    n = len(ids)
    if n > BLOCK_IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids, got {n}")
    check = zlib.crc32(ids.astype("<u4").tobytes())
    if not n:
        return _HEAD.pack(_MAGIC, 0, 0, 0, 0, check)
    lanes, steps = _shape(n)
    padded = np.concatenate([ids, np.repeat(ids[-1:], lanes * steps - n)]).astype(np.int64)
    total = len(padded)
    counts = np.bincount(padded)
    seen = np.flatnonzero(counts)
    padded = (np.cumsum(counts > 0) - 1)[padded]
    counts = counts[seen]
    below = np.cumsum(counts) - counts
    model = _Predictions(lanes, len(seen))
    low, span = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    words, owners = [], []
    every = np.arange(lanes)
    for x in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        p1, p2, w1, w2 = model.next()
        w0 = _WEIGHT - w1 - w2
        start, size = _interval(x, below, counts, w0, (p1, total * w1), (p2, total * w2))
        span //= _U(total * _WEIGHT)
        low += start.astype(_U) * span
        span *= size.astype(_U)
        lane = _narrow(low, span, None)
        while len(lane):
            words.append((low[lane] >> _U(48)).astype(np.uint16))
            owners.append(lane)
            low[lane] <<= _U(16)
            span[lane] <<= _U(16)
            lane = _narrow(low, span, lane)
        model.learn(x)
    for _ in range(4):
        words.append((low >> _U(48)).astype(np.uint16))
        owners.append(every)
        low <<= _U(16)
    owner = np.concatenate(owners).astype(np.uint16)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    table = zlib.compress(np.concatenate([np.diff(seen, prepend=0), counts,
                                          np.bincount(owner, minlength=lanes)]).astype("<u4").tobytes(), 1)
    return (_HEAD.pack(_MAGIC, n, lanes, len(seen), len(table), check) + table
            + stream.astype("<u2").tobytes())


def _interval(x, below, counts, w0, *guesses) -> tuple[np.ndarray, np.ndarray]:
    """Where the share of each id in ``x`` starts, and its size; guesses add to theirs."""
    start, size = below.take(x) * w0, counts.take(x) * w0
    for guess, mass in guesses:
        start += (guess < x) * mass
        size += (guess == x) * mass
    return start, size


def _narrow(low: np.ndarray, span: np.ndarray, lane: np.ndarray | None) -> np.ndarray:
    """Which of the lanes (None: all) have settled their top 16 bits.

    A span that has grown too small while it straddles a change of these bits is cut short.
    """
    a, s = (low, span) if lane is None else (low[lane], span[lane])
    ready = (a ^ (a + s)) < _TOP
    small = np.flatnonzero((s < _BOTTOM) & ~ready)
    if len(small):
        span[small if lane is None else lane[small]] = (~a[small] + _U(1)) & (_BOTTOM - _U(1))
        ready[small] = True
    return np.flatnonzero(ready) if lane is None else lane[ready]


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; ValueError if it is damaged."""
    magic, n, lanes, distinct, table_size, check = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    ids = np.zeros(0, np.uint32)
    if n:
        at = _HEAD.size + table_size
        table = np.frombuffer(zlib.decompress(block[_HEAD.size:at]), "<u4").astype(np.int64)
        seen, counts = np.cumsum(table[:distinct]), table[distinct:2 * distinct]
        ends = np.cumsum(table[2 * distinct:])
        words = np.append(np.frombuffer(block, "<u2", offset=at), np.zeros(1, np.uint16)).astype(_U)
        ranks = _decode_lanes(counts, ends - table[2 * distinct:], words, lanes, -(-n // lanes))
        ids = seen.astype(np.uint32)[ranks[:n]]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids


def _decode_lanes(counts, next_word, words, lanes, steps) -> np.ndarray:
    below, total = np.cumsum(counts) - counts, int(counts.sum())
    by_place = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    model = _Predictions(lanes, len(counts))
    low, span, code = np.zeros(lanes, _U), np.full(lanes, ~_U(0)), np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _U(16) | words[next_word]
        next_word = next_word + 1
    out = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        p1, p2, w1, w2 = model.next()
        w0 = _WEIGHT - w1 - w2
        span //= _U(total * _WEIGHT)
        place = np.minimum((code - low) // span, _U(total * _WEIGHT - 1)).astype(np.int64)
        mass1, mass2 = total * w1, total * w2
        # Without what the guesses add, the place tells the id by its count alone.
        place -= np.clip(place - below.take(p1) * w0 - (p2 < p1) * mass2, 0, mass1)
        place -= np.clip(place - below.take(p2) * w0, 0, mass2)
        # Both numbers are far below 2**53, so this division is exact once cut to whole numbers.
        x = by_place.take((place / w0).astype(np.int64)).astype(np.int64)
        start, size = _interval(x, below, counts, w0, (p1, mass1), (p2, mass2))
        low += start.astype(_U) * span
        span *= size.astype(_U)
        lane = _narrow(low, span, None)
        while len(lane):
            code[lane] = code[lane] << _U(16) | words[np.minimum(next_word[lane], len(words) - 1)]
            next_word[lane] += 1
            low[lane] <<= _U(16)
            span[lane] <<= _U(16)
            lane = _narrow(low, span, lane)
        out[step] = x
        model.learn(x)
    return out.T.reshape(-1)
