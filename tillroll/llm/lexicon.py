"""BPE encoding through a lexicon of frequent words, and decoding.

The frequent words of a corpus are compiled into a minimal acyclic transducer: states with
equal continuations are shared, and the numbers on a word's path add up to its entry, which
holds the word's ids. The file is sent to every executor once and memory-mapped, so that all
Python workers of a machine share it. Other words are merged exactly by the tokenizer.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks
from tillroll.llm.pieces import PieceEncoder, Split, encoder_for, shipped
from tillroll.session import ship_package


def compile_words(words: list[str]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of sorted, distinct, non-empty words.

    Arc ``keys`` (state * 2**32 + character, sorted) lead to ``targets``; a word's entry is
    the sum of ``skips`` on its path. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        final, arcs = node
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[t] for _, t in arcs))
        return known[key]

    path: list[list] = [[False, []]]
    previous = ""
    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        while len(path) > shared + 1:
            done = settle(path.pop())
            path[-1][1].append((ord(previous[len(path) - 1]), done))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        previous = word
    while len(path) > 1:
        done = settle(path.pop())
        path[-1][1].append((ord(previous[len(path) - 1]), done))
    start = settle(path[0])
    number = {start: 0} | {s: s + (s < start) for s in range(len(states)) if s != start}
    keys, targets, skips = [], [], []
    for s, (final, arcs) in enumerate(states):
        before = int(final)
        for char, target in arcs:
            keys.append(number[s] << 32 | char)
            targets.append(number[target])
            skips.append(before)
            before += sizes[target]
    order = np.argsort(np.array(keys, np.uint64))
    final = np.zeros(len(states), np.uint64)
    final[[number[s] for s in range(len(states))]] = [f for f, _ in states]
    return {"keys": np.array(keys, np.uint64)[order], "targets": np.array(targets, np.uint64)[order],
            "skips": np.array(skips, np.uint64)[order], "final": final}


_PARTS = ("keys", "targets", "skips", "final", "firsts", "ids")


class Lexicon:
    """Word lookups in a memory-mapped lexicon file."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        at = len(_PARTS)
        for name, size in zip(_PARTS, data[:at].tolist(), strict=True):
            setattr(self, name, data[at:at + size])
            at += size

    @staticmethod
    def save(path: str, words: list[str], encoder: PieceEncoder) -> None:
        """Compile words (in any order) with the ids that ``encoder`` gives them."""
        words = sorted(set(words) - {""})
        ids, at = encoder.encode(words)
        parts = compile_words(words) | {"firsts": at, "ids": ids}
        sizes = [len(parts[p]) for p in _PARTS]
        np.save(path, np.concatenate([np.array(sizes, np.uint64),
                                      *(parts[p].astype(np.uint64) for p in _PARTS)]))

    def find(self, split: Split, pieces: np.ndarray) -> np.ndarray:
        """Entries of pieces, -1 for words that the lexicon lacks; all pieces step together."""
        out = np.full(len(pieces), -1, np.int64)
        if not len(self.keys):
            return out
        live = np.arange(len(pieces))
        state, entry = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), np.uint64)
        at, left = split.starts[pieces], split.lengths[pieces]
        while len(live):
            want = state << np.uint64(32) | split.chars[at]
            arc = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
            ok = self.keys[arc] == want
            live, arc, at, left, entry = live[ok], arc[ok], at[ok] + 1, left[ok] - 1, entry[ok]
            state, entry = self.targets[arc], entry + self.skips[arc]
            ended = left == 0
            whole = ended & (self.final[state] == 1)
            out[live[whole]] = entry[whole]
            more = ~ended
            live, state, at, left, entry = live[more], state[more], at[more], left[more], entry[more]
        return out


def word_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """How often each word, as the tokenizer splits words, occurs in all texts: word, n."""
    spark = docs.sparkSession
    ship_package(spark)
    name = shipped(spark, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(name, lowered=True)
        for batch in batches:
            column = batch.column(0)
            for a, b in chunks(column):
                split, _ = encoder.split([t or "" for t in column.slice(a, b - a).to_pylist()])
                codes, distinct = pd.factorize(split.hashes)
                seen = np.empty(len(distinct), np.int64)
                seen[codes[::-1]] = np.arange(len(codes))[::-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(split.strings(seen), pa.string()),
                     pa.array(np.bincount(codes, minlength=len(seen)))], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer_path: str, size: int = 1 << 17,
                  text_col: str = "text") -> str:
    """Compile the frequent words of all texts; the name to open the file by.

    Frequent words make up one in ``size`` occurrences or more, so there are at most ``size`` of
    them, and only they reach the driver.
    """
    counts = word_counts(docs, tokenizer_path, text_col)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    top = counts.where(F.col("n") * size >= total).select("word").toPandas()
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.npy")
    Lexicon.save(path, top["word"].tolist(), PieceEncoder(tokenizer_path, lowered=True))
    return shipped(docs.sparkSession, path)


@lru_cache(maxsize=1)
def _lexicon_encoder(tokenizer: str, lexicon: str) -> tuple[PieceEncoder, np.ndarray]:
    encoder = PieceEncoder(SparkFiles.get(tokenizer), lowered=True,
                           known=Lexicon(SparkFiles.get(lexicon)), cached=250_000)
    vocabulary = encoder.tokenizer.get_vocab()
    names = np.empty(max(vocabulary.values()) + 1, object)
    names[list(vocabulary.values())] = list(vocabulary)
    return encoder, names


def encode_and_decode(docs: DataFrame, tokenizer_path: str, lexicon_size: int = 1 << 17,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that those ids decode to.

    Returns the id column, ``ids`` and ``decoded``, both as the tokenizers library gives them
    without added special tokens. The vocabulary has no decoder, so its tokens are joined by
    blanks. A null text counts as empty and has no ids. Repeated rows stay. Other columns are
    not read.
    """
    spark = docs.sparkSession
    lexicon = build_lexicon(docs, tokenizer_path, lexicon_size, text_col)
    name = shipped(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = _lexicon_encoder(name, lexicon)
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column):
                ids, at = encoder.encode([t or "" for t in column.slice(a, b - a).to_pylist()])
                shown = names[ids].tolist()
                bounds = at.tolist()
                decoded = [" ".join(shown[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)),
                                              pa.array(ids.astype(np.int32))),
                     pa.array(decoded, pa.string())], [id_col, "ids", "decoded"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
