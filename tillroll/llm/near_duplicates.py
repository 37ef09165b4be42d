"""Near-duplicate groups: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Texts with equal shingle sets collapse first. The others meet in bands of MinHash values, and
texts that are chained by shared bands form a family. Inside a family, signatures are compared
in batches. After each batch a pair is dropped if the posterior chance that its similarity
reaches the threshold is below the allowed miss probability. What survives is confirmed on the
full shingle sets. A text needs one confirmed link to join a group, so texts that have joined
are not compared again: large groups of copies cost little and never expand into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks, mixed, words
from tillroll.llm.components import component_roots, written
from tillroll.session import checkpoint_dir, ship_package, work_dir

BANDS, ROWS = 64, 8
_BATCH = 64
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
# Byte 0 is a letter here too; 255 stands for it, which UTF-8 never uses.
_LETTERS[0] = 255
_LETTERS[[32, 9, 10, 11, 12, 13]] = 0
_FACTORS = (mixed(np.arange(BANDS * ROWS)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mixed(np.arange(BANDS * ROWS, 2 * BANDS * ROWS)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``width`` words of each text, and where each text's start.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words
    has one shingle of all its words, and a text without words has none.
    """
    hashes, at = words(column, _LETTERS)
    counts = np.diff(at)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    first = at[owner] + np.arange(len(owner)) - starts[owner]
    joined = np.zeros(len(owner), np.uint64)
    for k in range(width):
        there = first + k < at[owner + 1]
        word = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(hashes) else joined
        joined = np.where(there, mixed(joined ^ word), joined)
    order = np.lexsort((joined, owner))
    owner, joined = owner[order], joined[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values, one row per hash function and one column per non-empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = at[:-1][np.diff(at) > 0]
    out = np.empty((len(_FACTORS), len(starts)), np.uint32)
    for row, factor, shift in zip(out, _FACTORS, _SHIFTS, strict=True):
        row[:] = np.minimum.reduceat(short * factor + shift, starts) if len(starts) else 0
    return out


def least_matches(threshold: float, miss: float, compared: int) -> int:
    """The fewest equal values among ``compared`` that keep a pair.

    With a uniform prior, the posterior chance that the similarity reaches the threshold equals
    the chance of at most as many successes in ``compared + 1`` trials at the threshold.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += exp(lgamma(n + 1) - lgamma(m + 1) - lgamma(n - m + 1)
                      + m * log(threshold) + (n - m) * log(1 - threshold))
        if chance >= miss:
            return m
    return compared


def linked_groups(texts: pa.Array, width: int, percent: int, miss: float) -> np.ndarray:
    """For each text, the first text of its group of linked ones."""
    shingles, at = shingle_sets(texts, width)
    sizes = np.diff(at)
    filled = np.flatnonzero(sizes)
    signed = np.zeros((len(sizes), len(_FACTORS)), np.uint32)
    signed[filled] = signatures(shingles, at).T
    codes, distinct = pd.factorize(shingles)
    steps = [(k, least_matches(percent / 100, miss, k + _BATCH)) for k in range(0, len(_FACTORS), _BATCH)]
    marked = np.zeros(len(distinct) + 1, bool)
    root = np.arange(len(sizes))
    free = filled
    while len(free):
        start, free = free[0], free[1:]
        queue = [start]
        while queue and len(free):
            x = queue.pop()
            near, equal = free, np.zeros(len(free), np.int64)
            for k, least in steps:
                equal = equal + (signed[near, k:k + _BATCH] == signed[x, k:k + _BATCH]).sum(axis=1)
                keep = equal >= least
                near, equal = near[keep], equal[keep]
            if not len(near):
                continue
            own = codes[at[x]:at[x + 1]]
            marked[own] = True
            many = sizes[near]
            ends = np.cumsum(many)
            where = np.repeat(at[near] - ends + many, many) + np.arange(ends[-1])
            both = np.add.reduceat(marked[codes[where]].astype(np.int64), ends - many)
            marked[own] = False
            linked = near[100 * both >= percent * (len(own) + many - both)]
            root[linked] = start
            queue.extend(linked.tolist())
            free = free[~np.isin(free, linked)]
    return root


def _sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: set size, a fingerprint of the set, and one hash per band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column):
                shingles, at = shingle_sets(column.slice(a, b - a), width)
                filled = np.diff(at) > 0
                prints = np.zeros((2, b - a), np.uint64)
                if filled.any():
                    prints[0, filled] = np.add.reduceat(mixed(shingles), at[:-1][filled])
                    prints[1, filled] = np.add.reduceat(mixed(~shingles), at[:-1][filled])
                bands = np.zeros((BANDS, int(filled.sum())), np.uint64)
                for k, values in enumerate(signatures(shingles, at)):
                    bands[k // ROWS] = mixed(bands[k // ROWS] ^ values)
                sizes = np.where(filled, BANDS, 0)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(a, b - a), pa.array(np.diff(at)),
                     *(pa.array(p.view(np.int64)) for p in prints),
                     pa.ListArray.from_arrays(
                         pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                         pa.array(np.ascontiguousarray(bands.T).reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "print_a", "print_b", "bands"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("n_shingles", "print_a", "print_b")]
                          + [T.StructField("bands", T.ArrayType(T.LongType()))])
    return docs.select(id_col, text_col).mapInArrow(sketch, schema)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text", block_docs: int = 1000,
                    block_shingles: int = 1 << 20) -> DataFrame:
    """The near-duplicate group of every document: id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``width``-word shingles share ``percent`` of their
    union or more. ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    document that has it. A link at the threshold escapes the bands with a chance of
    (1 - 0.8**8)**64, or 8 in a million, and the signature test with at most ``miss`` per batch.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows that share an
    id belong together. Families above the block sizes are compared block by block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    path = work_dir(spark, "sketches")
    _sketches(docs, id_col, text_col, width).write.parquet(path)
    sketches = spark.read.parquet(path)
    prints = ["n_shingles", "print_a", "print_b"]
    copies = (sketches.where("n_shingles > 0 and id is not null").groupBy(*prints)
              .agg(F.min("id").alias("first")).checkpoint())
    firsts = (copies.select(F.col("first").alias("id"), *prints)
              .join(sketches, ["id", *prints]))
    met = firsts.select("id", F.posexplode("bands").alias("band", "value"))
    least = met.groupBy("band", "value").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    # Written first, so that the join is one of two tables, which Spark splits at hot values.
    least = written(least.where("least < most").select("band", "value", "least"), "shared-bands")
    met = met.join(least, ["band", "value"])
    families = component_roots(met.select("id", "least"))
    links = _confirmed_links(docs, families, copies, width, percent, miss, id_col, text_col,
                             block_docs, block_shingles)
    roots = component_roots(links)
    groups = (copies.join(roots, F.col("first") == F.col("node"), "left")
              .select(*prints, F.coalesce("root", "first").alias("component_id")))
    ids = F.coalesce("component_id", "id")
    return (sketches.select("id", *prints).join(groups, prints, "left")
            .select(F.col("id").alias(id_col), "n_shingles", ids.alias("component_id"),
                    F.coalesce(F.col("id") == ids, F.lit(True)).alias("kept")))


def _confirmed_links(docs, families, copies, width, percent, miss, id_col, text_col,
                     block_docs, block_shingles) -> DataFrame:
    """Links that connect each group inside the families: a, b."""
    members = families.union(families.select("root", "root").distinct())
    sized = members.join(copies.groupBy(F.col("first").alias("node")).agg(F.sum("n_shingles").alias("n")), "node")
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / block_docs, F.sum("n") / block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A family of several blocks is compared in pairs of blocks, each in a task of its own.
    other = F.expr("filter(sequence(0, blocks - 1), x -> x != own or blocks = 1)")
    placed = (members.join(blocks, "root").withColumn("own", own)
              .select("node", "root", "own", F.explode(other).alias("other"))
              .select("node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        ids = table["node"].combine_chunks()
        column = table["text"].combine_chunks()
        root = linked_groups(column, width, percent, miss)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(root[moved]))})

    kind = docs.schema[id_col].dataType
    return (placed.join(texts, "node").groupBy("root", "i", "j")
            .applyInArrow(confirm, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))
