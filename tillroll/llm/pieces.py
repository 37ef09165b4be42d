"""Byte-pair encoding of many texts at once, with the ids of the tokenizers library.

Byte-pair merges never cross the pieces that a tokenizer's split pattern cuts from a text.
So a batch is split with array operations, each distinct piece is merged once, and the ids
are put together by lookup. Texts with characters that are
rare or newer than the split tables, or with a special token spelled out, go through the
library whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tillroll.llm.batches import mixed, span_hashes

OTHER, LETTER, NUMBER, SPACE, RARE = range(5)
_TABLE = 0x3000
_APOSTROPHE = 39
#: Stands between pieces that are merged in one call. It is a rare character, so no piece holds it.
_MARK = "\x1c"


def _char_class(c: str) -> int:
    kind = unicodedata.category(c)
    joins = kind[0] == "M" or 0x1100 <= ord(c) < 0x1200 or unicodedata.normalize("NFC", c) != c
    if kind != unicodedata.ucd_3_2_0.category(c) or kind == "Cn" or joins or 0x1C <= ord(c) < 0x20:
        return RARE
    if kind[0] == "Z" or c in "\t\n\v\f\r\x85":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)


_CLASSES = np.array([_char_class(chr(i)) for i in range(_TABLE)] + [RARE], np.uint8)
_LOWER = np.array([ord(chr(i).lower()) if len(chr(i).lower()) == 1 else _TABLE
                   for i in range(_TABLE)] + [_TABLE], np.uint32)
_VALUES = mixed(np.arange(1, _TABLE + 2))


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_SHOWN = byte_alphabet()


@dataclass
class Split:
    """Pieces of a run of texts: where they lie in ``chars``, and a hash of each."""

    chars: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def strings(self, pieces: np.ndarray) -> list[str]:
        joined = self.chars.tobytes().decode("utf-32-le", "surrogatepass") if len(pieces) else ""
        starts = self.starts[pieces]
        return [joined[a:b] for a, b in
                zip(starts.tolist(), (starts + self.lengths[pieces]).tolist(), strict=True)]


def _begin_pieces(chars: np.ndarray, kinds: np.ndarray, heads: np.ndarray,
                  keep_spaces: bool) -> np.ndarray:
    """Where the split pattern starts a piece; ``heads`` marks the first character of texts."""
    begins = heads.copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    if keep_spaces:
        # The last blank before a word joins the word; blanks before it stay together.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~heads[1:])
        begins[last] = True
        begins[last[chars[last] == 32] + 1] = False
    else:
        begins |= kinds == NUMBER
    marks = np.flatnonzero((chars == _APOSTROPHE) & begins)
    if len(marks):
        padded = np.append(chars, [0, 0, 0])
        ended = np.append(heads, [True, True, True])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ended[marks + 1]
        pair = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l"))) & ~ended[marks + 1] & ~ended[marks + 2]
        begins[marks[short | pair] + 1] = False
        for found, size in ((short, 2), (pair, 3)):
            after = marks[found] + size
            begins[after[after < len(chars)]] = True
    return begins


def shipped(spark, path: str) -> str:
    """Copy a local file of the driver to every executor; the name to open it by there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _fast_merges(path: str, tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The merges of a byte-level file for tiktoken, which is faster on unseen pieces.

    tiktoken joins any two neighbours that make up a token, the file only those pairs that it
    lists. Both agree on every piece if ids follow the order of the merges and each token that
    tiktoken knows comes out of its own text, so tokens that don't are left out. None for
    files with other ids or with marks on tokens.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    in_order = all(a < b for a, b in zip(made, made[1:], strict=False))
    if not in_order or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
        return None
    joined, values = set(made), {c: b for b, c in _SHOWN.items()}
    tokens = {t: i for t, i in vocabulary.items() if len(t) == 1 or i in joined}
    ranks = {bytes(values[c] for c in t): i for t, i in tokens.items()
             if [x.id for x in tokenizer.model.tokenize(t)] == [i]}
    return tiktoken.Encoding("pieces", pat_str=f"[^{_MARK}]+|{_MARK}", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def encoder_for(name: str, lowered: bool = False) -> PieceEncoder:
    """The encoder of a shipped tokenizer file, kept by a Python worker across its tasks."""
    return PieceEncoder(SparkFiles.get(name), lowered)


class PieceEncoder:
    """Encodes lists of texts with a byte-level BPE file of the tokenizers library.

    ``lowered`` is for vocabularies that lower-case texts and drop white space.
    ``known`` may look up ids of frequent pieces first: it takes a Split and piece numbers
    and returns their slots, -1 where it has none; ``known.ids`` and ``known.firsts`` hold
    the ids by slot. At most ``cached`` merged pieces are kept in memory.
    """

    def __init__(self, path: str, lowered: bool = False, known=None, cached: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowered, self.known, self.cached = lowered, known, cached
        self.fast = None if lowered else _fast_merges(path, self.tokenizer)
        self._forget()

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        return sizes

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = array("I")
        self.firsts = array("q", [0])

    def split(self, texts: list[str]) -> tuple[Split, np.ndarray]:
        """The pieces of all texts, and which texts need the library itself."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        small = np.minimum(chars, _TABLE)
        if self.lowered:
            chars = small = np.minimum(_LOWER[small], _TABLE)
        kinds = _CLASSES[small]
        odd = np.concatenate([[0], np.cumsum(kinds == RARE)])
        whole = np.diff(odd[bounds]) > 0
        whole |= np.array([any(s in t for s in self.specials) for t in texts], bool)
        heads = np.zeros(len(chars), bool)
        heads[bounds[:-1][bounds[:-1] < len(chars)]] = True
        if not len(chars):
            none = np.zeros(0, np.int64)
            return Split(chars, bounds, none, none, np.zeros(0, np.uint64)), whole
        starts = np.flatnonzero(_begin_pieces(chars, kinds, heads, not self.lowered))
        lengths = np.diff(np.append(starts, len(chars)))
        hashes = span_hashes(_VALUES[small], starts, lengths)
        if self.lowered:
            words = kinds[starts] != SPACE
            starts, lengths, hashes = starts[words], lengths[words], hashes[words]
        return Split(chars, bounds, starts, lengths, hashes), whole

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has."""
        if self.fast:
            ids = np.array(self.fast.encode_ordinary(_MARK.join(pieces)), np.uint32)
            marks = np.flatnonzero(ids == self.fast.encode_single_token(_MARK))
            return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
        shown = "".join(pieces).encode("utf-8", "surrogatepass").decode("latin-1").translate(_SHOWN)
        merge, start, ids, sizes = self.tokenizer.model.tokenize, 0, [], []
        for piece in pieces:
            stop = start + (len(piece) if piece.isascii() else len(piece.encode("utf-8", "surrogatepass")))
            tokens = merge(shown[start:stop])
            ids.extend([t.id for t in tokens])
            sizes.append(len(tokens))
            start = stop
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _slots(self, split: Split, pieces: np.ndarray) -> np.ndarray:
        """Slots of distinct pieces, merging those not seen before."""
        keys = split.hashes[pieces].tolist()
        out = np.array([self.slots.get(k, -1) for k in keys], np.int64)
        fresh = np.flatnonzero(out < 0)
        if len(fresh):
            ids, sizes = self._merged(split.strings(pieces[fresh]))
            out[fresh] = np.arange(len(fresh)) + len(self.firsts) - 1
            self.slots.update(zip([keys[i] for i in fresh.tolist()], out[fresh].tolist(), strict=True))
            self.firsts.frombytes((np.cumsum(sizes) + len(self.ids)).astype(np.int64).tobytes())
            self.ids.frombytes(ids.tobytes())
        return out

    def encode(self, texts: list[str], spans: bool = False):
        """Ids of all texts in one array and where each text's ids start.

        With ``spans``, also the first character of each id and the one after its last,
        counted in its text; not for ``lowered`` vocabularies.
        """
        split, whole = self.split(texts)
        if whole.any():
            plain = ["" if w else t for t, w in zip(texts, whole, strict=True)]
            split, _ = self.split(plain)
        else:
            plain = texts
        if len(self.slots) > self.cached:
            self._forget()
        codes, distinct = pd.factorize(split.hashes)
        seen = np.empty(len(distinct), np.int64)
        seen[codes[::-1]] = np.arange(len(codes))[::-1]
        if self.known is None:
            source = [(np.arange(len(seen)), self._slots(split, seen), self)]
        else:
            found = self.known.find(split, seen)
            rest = np.flatnonzero(found < 0)
            there = np.flatnonzero(found >= 0)
            source = [(there, found[there], self.known), (rest, self._slots(split, seen[rest]), self)]
        pool, first, size = [], np.zeros(len(seen), np.int64), np.zeros(len(seen), np.int64)
        shift = 0
        for which, slots, keeper in source:
            firsts = np.array(keeper.firsts, np.int64)
            first[which] = firsts[slots] + shift
            size[which] = firsts[slots + 1] - firsts[slots]
            pool.append(np.array(keeper.ids, np.uint32))
            shift += len(pool[-1])
        sizes = size[codes]
        ends = np.cumsum(sizes)
        pick = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[codes] - ends + sizes, sizes)
        result = [np.concatenate(pool)[pick]]
        at = np.concatenate([[0], ends])[np.searchsorted(split.starts, split.texts)]
        if spans:
            result += self._spans(plain, result[0], np.repeat(split.texts[:-1], np.diff(at)))
        if whole.any():
            result, at = self._with_whole(texts, whole, result, at)
        return (*result, at)

    def _spans(self, texts: list[str], ids: np.ndarray, text_starts: np.ndarray):
        """First character of each id and the one after its last; pieces leave no gaps."""
        data = np.frombuffer("".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        sizes = self.token_bytes[ids]
        ends = np.cumsum(sizes)
        return [char[ends - sizes] - text_starts, char[ends - 1] + 1 - text_starts]

    def _with_whole(self, texts, whole, result, at):
        """Put in the library's own ids for the texts that need it."""
        parts = [[x[at[i]:at[i + 1]] for x in result] for i in range(len(texts))]
        for i in np.flatnonzero(whole):
            e = self.tokenizer.encode(texts[i], add_special_tokens=False)
            spans = np.array(e.offsets, np.int64).reshape(-1, 2)
            parts[i] = [np.array(e.ids, np.uint32), spans[:, 0], spans[:, 1]][:len(result)]
        sizes = [len(p[0]) for p in parts]
        return ([np.concatenate([p[k] for p in parts]) for k in range(len(result))],
                np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
