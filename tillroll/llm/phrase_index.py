"""A positional inverted index of a corpus, and finding test passages with it.

The index is a Parquet folder of segments. Each holds some whole documents: their words' hashes
in order, and for each word the sorted places where it occurs. A phrase is found by taking the
places of its rarest word in the segment, moved by the word's offset, and intersecting them with
the lists of its other words from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks, words
from tillroll.session import ship_package, work_dir

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
_PLACE_BITS, _PLACE = np.uint64(32), np.uint64(0xFFFFFFFF)
#: How many places of rare words are searched at once, which bounds the memory of a task.
_PLACES_AT_ONCE = 1 << 20


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every whole text in a new folder ``path``.

    Words are runs of letters and digits, with A-Z in lower case; any character beyond ASCII
    counts as a letter. A null text has no words.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column):
                hashes, at = words(column.slice(a, b - a), _LETTERS)
                places = np.argsort(hashes, kind="stable").astype(np.uint32)
                terms, counts = _runs(hashes[places])
                rows = pa.array([0, b - a], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(rows, keys.slice(a, b - a)),
                     pa.ListArray.from_arrays(rows, pa.array(np.diff(at))),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (terms, counts, places))],
                    ["docs", "sizes", "terms", "counts", "places"])

    schema = T.StructType([
        T.StructField("docs", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())),
        *(T.StructField(c, T.BinaryType()) for c in ("terms", "counts", "places"))])
    docs.select(id_col, text_col).mapInArrow(index, schema).write.parquet(path)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    return ordered[starts], np.diff(np.append(starts, len(ordered))).astype(np.uint32)


class Phrases:
    """Passages cut into phrases of ``size`` words; a shorter passage is one phrase."""

    def __init__(self, texts: pa.Array, size: int):
        cut = [words(texts.slice(a, b - a), _LETTERS) for a, b in chunks(texts)]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in cut)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(at) for _, at in cut)])
        at = np.concatenate([[0], np.cumsum(counts)])
        self.terms, codes = np.unique(hashes, return_inverse=True)
        self.codes, self.size = codes.astype(np.int32), size
        phrases = np.maximum(counts - size + 1, np.minimum(counts, 1))
        self.owner = np.repeat(np.arange(len(counts), dtype=np.int32), phrases)
        first = np.cumsum(phrases) - phrases
        self.start = (np.arange(len(self.owner)) - np.repeat(first - at[:-1], phrases)).astype(np.int32)
        self.length = np.repeat(np.minimum(counts, size), phrases).astype(np.int32)

    def find(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, at: np.ndarray,
             slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, first place and document number of every match in a segment.

        ``at`` has the place where each document starts, and the end of the last. With ``slop`` a
        match may seem to start before its document.
        """
        if not len(terms) or not len(self.start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        n = np.where(terms[slot] == self.terms, counts[slot], 0).astype(np.int64)
        # How often the rarest word of each phrase occurs. Phrases with a word that doesn't are ruled out.
        phrase = np.arange(len(self.start), dtype=np.int32)
        fewest = np.full(len(phrase), len(places), np.int64)
        for offset in range(self.size):
            at_word = np.minimum(self.start[phrase] + offset, len(self.codes) - 1)
            times = np.where(self.length[phrase] > offset, n[self.codes[at_word]], len(places))
            phrase, fewest = phrase[times > 0], np.minimum(fewest, times)[times > 0]
        keys = np.repeat(np.arange(len(terms), dtype=np.uint64), counts) << _PLACE_BITS | places
        ends = np.cumsum(counts.astype(np.int64))
        # Phrases of frequent words have many places to look at, so few of them are searched at once.
        work = np.cumsum(fewest + self.size)
        cuts = np.flatnonzero(np.diff(work // _PLACES_AT_ONCE)) + 1
        found = [self._intersect(part, slot, n, keys, ends, at, slop) for part in np.split(phrase, cuts)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _intersect(self, phrase: np.ndarray, slot: np.ndarray, n: np.ndarray, keys: np.ndarray, ends: np.ndarray,
                   at: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The matches of some phrases: places of their rarest words, kept while the other words stand in place.

        ``keys`` joins each place to the number of its word, and ``ends`` tells where a word's keys end.
        """
        offsets = np.arange(self.size)
        # Places after the end of a short phrase hold -1.
        at_word = np.minimum(self.start[phrase][:, None] + offsets, len(self.codes) - 1)
        held = np.where(offsets < self.length[phrase][:, None], self.codes[at_word], -1)
        order = np.argsort(np.where(held >= 0, n[held], len(keys) + 1), axis=1, kind="stable")
        anchor = order[:, 0]
        rare = held[np.arange(len(phrase)), anchor]
        many = n[rare]
        stop = np.cumsum(many)
        pick = np.arange(many.sum()) + np.repeat(ends[slot[rare]] - stop, many)
        row = np.repeat(np.arange(len(phrase)), many)
        place = (keys[pick] & _PLACE).astype(np.int64)
        start = place - anchor[row]
        doc = np.searchsorted(at, place, side="right") - 1
        for step in range(1, self.size):
            offset = order[row, step]
            word = held[row, offset]
            want = start + offset
            lowest = np.maximum(want - slop, at[doc]).astype(np.uint64)
            key = slot[word].astype(np.uint64) << _PLACE_BITS
            hit = keys[np.minimum(np.searchsorted(keys, key | lowest), len(keys) - 1)]
            found = (hit & _PLACE).astype(np.int64)
            same = (hit >> _PLACE_BITS == slot[word]) & (found >= want - slop) & (found <= want + slop)
            keep = (word < 0) | same & (found < at[doc + 1])
            row, start, doc = row[keep], start[keep], doc[keep]
        return phrase[row], start, doc


def find_passages(spark: SparkSession, index: str, passages: DataFrame, size: int, slop: int = 0,
                  item_col: str = "item_id", text_col: str = "text", id_col: str = "doc_id",
                  pass_bytes: int = 1 << 24) -> DataFrame:
    """Runs of words of indexed documents in which phrases of the passages occur.

    Returns the document, the passage, and the first word of the run and the one after its last.
    With ``slop`` each word may stand that many places off. The passages are sent to all tasks;
    if their texts exceed ``pass_bytes``, the index is read once for each part of that size, and only
    one part at a time is in memory.
    """
    ship_package(spark)
    held = passages.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    total = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    segments = spark.read.parquet(index)
    kinds = [segments.schema["docs"].dataType.elementType, passages.schema[item_col].dataType]
    schema = T.StructType([T.StructField(id_col, kinds[0]), T.StructField(item_col, kinds[1]),
                           T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    path = work_dir(spark, "passages")
    for part in range(parts):
        rows = held.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        segments.mapInArrow(_matcher(rows, size, slop, schema.names), schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _matcher(rows: pa.Table, size: int, slop: int, names: list[str]):
    items = pa.concat_arrays(rows["item"].chunks) if rows.num_rows else rows["item"].combine_chunks()
    texts = pa.concat_arrays(rows["text"].chunks) if rows.num_rows else rows["text"].combine_chunks()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(texts, size)
        for batch in batches:
            for docs, sizes, terms, counts, places in zip(*batch.columns, strict=True):
                at = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                number, start, doc = phrases.find(
                    np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32),
                    np.frombuffer(places.as_py(), np.uint32), at, slop)
                runs = _joined(phrases.owner[number], start, start + phrases.length[number], doc, at)
                doc = runs["doc"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [docs.values.take(pa.array(doc)), items.take(pa.array(runs["item"])),
                     pa.array(runs["start"] - at[doc]), pa.array(runs["stop"] - at[doc])], names)

    return match


def _joined(item: np.ndarray, start: np.ndarray, stop: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Overlapping matches of an item in one document as one run."""
    rows = pd.DataFrame({"item": item, "doc": doc, "start": np.maximum(start, at[doc]), "stop": np.minimum(stop, at[doc + 1])})
    rows = rows.sort_values(["item", "doc", "start"])
    reach = rows.groupby(["item", "doc"])["stop"].cummax()
    new = (rows["start"] > reach.shift()) | (rows[["item", "doc"]] != rows[["item", "doc"]].shift()).any(axis=1)
    runs = rows.groupby(new.cumsum())
    return pd.DataFrame({"item": runs["item"].first(), "doc": runs["doc"].first(), "start": runs["start"].first(),
                         "stop": runs["stop"].max()}).astype(np.int64)


def contamination(docs: DataFrame, passages: DataFrame, size: int = 13, percent: int = 5,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """How much of every document stands in phrases of the test passages.

    Per document: ``n_words``, ``n_hit`` (words inside any match), ``items`` (sorted ids, as
    strings, of passages with matches) and ``contaminated`` (a hit, and ``percent`` of the words
    or more are hit). A passage shorter than ``size`` words is one phrase, and one without words
    none. Null texts have no words. Rows that share an id are judged together.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrase-index")
    write_index(docs, path, id_col, text_col)
    hits = find_passages(spark, path, passages, size, item_col=item_col, id_col=id_col)
    # Runs of several passages may overlap; each adds the words after the furthest stop before it.
    runs = hits.groupBy(id_col, "start").agg(F.max("stop").alias("stop"))
    before = Window.partitionBy(id_col).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start"), F.coalesce(F.max("stop").over(before), F.lit(0)))
    added = runs.select(id_col, F.greatest(F.col("stop") - reached, F.lit(0)).alias("added"))
    items = hits.groupBy(id_col).agg(F.array_sort(F.collect_set(F.col(item_col).cast("string"))).alias("items"))
    per_doc = added.groupBy(id_col).agg(F.sum("added").alias("n_hit")).join(items, id_col)
    sizes = (spark.read.parquet(path).select(F.explode(F.arrays_zip("docs", "sizes")).alias("d"))
             .select(F.col("d.docs").alias(id_col), F.col("d.sizes").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (sizes.join(per_doc, id_col, "left")
            .select(id_col, "n_words", n_hit.cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))
