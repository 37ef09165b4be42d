"""Importance resampling: draw the documents that look most like a target text collection.

Hashed n-gram features are counted over the corpus and over the target. A document's weight is
the log-ratio of the two distributions summed over its features, and random Gumbel noise makes
the highest scores a sample in proportion to these weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ids import with_ordered_id
from tillroll.llm.batches import chunks
from tillroll.session import ship_package, work_dir

#: What separates words in lower-cased text: ASCII characters other than letters and digits.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_hashes(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The crc32 of every run of 1 to ``longest`` words, the text it is from, and words per text.

    A-Z count in lower case, and the words of a run are joined by one space.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=_BREAKS)
    owner = pc.list_parent_indices(lists).to_numpy()
    coded = pc.dictionary_encode(pc.list_flatten(lists))
    index = coded.indices.to_numpy().astype(np.int64)
    # Breaks at the ends of a text leave empty words there.
    real = (pc.binary_length(coded.dictionary).to_numpy() > 0)[index]
    index, owner = index[real], owner[real]
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    sums = np.array([zlib.crc32(w) for w in words], np.uint32)
    hashes, owners, runs = [sums[index]], [owner], index
    for size in range(2, longest + 1):
        # A run is the run that is one word shorter, and the word that follows.
        after = index[size - 1:]
        pairs, codes = np.unique(runs[:len(after)] * len(words) + after, return_inverse=True)
        sums = np.array([zlib.crc32(b" " + words[p % len(words)], int(sums[p // len(words)]))
                         for p in pairs.tolist()], np.uint32)
        inside = owner[:len(after)] == owner[size - 1:]
        hashes.append(sums[codes[inside]])
        owners.append(owner[:len(after)][inside])
        runs = codes
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(rows: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; one number per bucket leaves Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                hashes, _, _ = feature_hashes(batch.column(0).slice(a, b - a), longest)
                total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    found = (rows.select(text_col).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log-ratio of target to corpus, each count raised by one."""
    all_corpus, all_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([floor(1000 * log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000,
                      percent: int = 10, least_words: int = 20, seed: int = 2024,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its features, weight, score and rank in the sample.

    Of the documents with ``least_words`` words or more, ``percent`` of 100 with the highest scores
    are drawn; ``rank`` counts them from 1 and is null for all others. Ties go to the smaller id.
    The noise depends on ``seed`` and the id alone, so a rerun draws the same. A null text has
    no words, a document without words weighs 0, and repeated rows are ranked one after another.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, text_col, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column):
                hashes, owner, n_words = feature_hashes(column.slice(a, b - a), longest)
                gained = gains.take(hashes % np.uint32(buckets))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(a, b - a), pa.array(n_words), pa.array(np.bincount(owner, minlength=b - a)),
                     pa.array(np.bincount(owner, gained, b - a).astype(np.int64))],
                    ["id", "n_words", "n_features", "weight"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])
    path = work_dir(spark, "document-weights")
    docs.select(id_col, text_col).mapInArrow(weigh, schema).write.parquet(path)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = spark.read.parquet(path).withColumn("score", F.col("weight") + noise)
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = long_enough.count() * percent // 100
    place = F.col("place") + 1
    ranked = with_ordered_id(long_enough, [F.desc("score"), F.asc("id"), F.asc("weight"), F.asc("n_features")], "place")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(place <= drawn, place).alias("rank"))
            .union(scored.where(F.col("n_words") < least_words)
                   .select(*columns, F.lit(None).cast("long").alias("rank"))))
