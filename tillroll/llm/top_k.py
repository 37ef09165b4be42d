"""Exact top-k search by inner product with MaxScore pruning.

Vector components are terms, and a query's terms are sorted by the most that each can add to
a score. While the weakest terms together cannot lift a row over the k-th best score so far,
they are non-essential: rows are scored from the postings of the essential terms, and the
others are looked up only for rows that can still compete. Shards of the rows are searched
independently, and their lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_package

_POSTINGS = 4096


class Shard:
    """Rows of a shard as postings: for each component, its weight in every row."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.weights = ids[order], np.ascontiguousarray(vectors[order].T)
        self.most, self.least = self.weights.max(axis=1), self.weights.min(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to smaller ids, without the query's own."""
        bounds = np.maximum(query * self.most, query * self.least)
        terms = np.argsort(-bounds)
        # left[i]: the most that the terms from the i-th on can add.
        left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
        ids, scores = np.zeros(0, self.ids.dtype), np.zeros(0, query.dtype)
        bar = -np.inf
        for first in range(0, len(self.ids), _POSTINGS):
            block = slice(first, first + _POSTINGS)
            essential = len(terms) if bar == -np.inf else int(np.count_nonzero(left[:-1] >= bar))
            used = terms[:essential]
            partial = query[used] @ self.weights[used, block]
            rows = np.flatnonzero(partial + left[essential] >= bar)
            partial = partial[rows]
            while essential < len(terms) and len(rows):
                probed = terms[essential:essential + 8]
                partial = partial + query[probed] @ self.weights[np.ix_(probed, rows + first)]
                essential += len(probed)
                able = partial + left[essential] >= bar
                rows, partial = rows[able], partial[able]
            found = self.ids[rows + first]
            other = found != query_id
            ids = np.concatenate([ids, found[other]])
            scores = np.concatenate([scores, partial[other]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                bar = scores[-1]
        return ids, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v[:width]
    return out


def _search(batches: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows for each query of one group; the group's rows come before its queries."""
    held, shards = [], {}
    for batch in batches:
        rows, asked = batch[~batch["asks"]], batch[batch["asks"]]
        if len(rows):
            held.append(rows)
        if not held or not len(asked):
            continue
        if not shards:
            ids = np.concatenate([part["id"] for part in held])
            weights = _matrix(pd.concat([part["v"] for part in held]), max(1, *(part["v"].map(len).max() for part in held)))
            held = held[:1]
            most = np.abs(weights).max(initial=0) * weights.shape[1]
        queries = _matrix(asked["v"], weights.shape[1])
        # The fastest number type that holds every partial sum of products exactly.
        dtype = np.float32 if most * np.abs(queries).max(initial=0) < 2 ** 24 else np.float64
        if dtype not in shards:
            shards[dtype] = Shard(ids, weights.astype(dtype))
        best = [shards[dtype].search(i, query, k) for i, query in zip(asked["id"], queries.astype(dtype), strict=True)]
        yield pd.DataFrame({"query_id": np.repeat(asked["id"].to_numpy(), [len(found) for found, _ in best]),
                            "id": np.concatenate([found for found, _ in best]),
                            "score": np.concatenate([scores for _, scores in best]).astype(np.int64)})


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id",
          vector_col: str = "vector", shard_rows: int = 16384, query_rows: int = 131072) -> DataFrame:
    """The k rows with the highest inner product for each row that ``queries`` selects.

    ``vectors`` has a long id and an array of whole numbers below 2**20 in size. Returns
    query_id, rank from 1, the id and score; ties go to smaller ids. A row is no candidate for itself.
    Fewer rows than k return all. Null ids and null vectors take no part, shorter vectors are
    filled with 0, and rows that repeat an id count once, with their smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
            .where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v")))
    asked = rows.where(queries)
    # Each shard of the rows meets each block of queries in a task of its own. Tasks hold one shard and
    # read the queries in batches, so blocks can be large, and rows are copied once per block only.
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-asked.count() // query_rows))
    held = rows.select("id", "v", _one_of(shards).alias("shard"), _each_of(blocks).alias("block"), F.lit(False).alias("asks"))
    asked = asked.select("id", "v", _each_of(shards).alias("shard"), _one_of(blocks).alias("block"), F.lit(True).alias("asks"))
    groups = (held.unionByName(asked).repartitionById(shards * blocks, (F.col("block") * shards + F.col("shard")).cast("int"))
              .sortWithinPartitions("asks").select("id", "v", "asks"))
    lists = groups.mapInPandas(lambda batches: _search(batches, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
