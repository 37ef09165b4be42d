"""Shops with a similar product mix, by the cosine of their sales."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ids import with_ordered_id
from tillroll.operators.ratings import SQL_SHOP_ID, shop_id_counts
from tillroll.session import ship_package

_STEP = 1 << 20  # pairs added up, or numbers of a matrix filled, at once


def _lists(batch: pa.RecordBatch, places: str, counts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's list starts, and the places and counts of all lists."""
    column = batch.column(places)
    return (np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64),
            column.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
            batch.column(counts).flatten().to_numpy(zero_copy_only=False))


def _add_products(sums: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the products of both sides' counts to ``sums``; each row of ``batch`` is one product sold."""
    width = len(sums)
    starts_a, places_a, counts_a = _lists(batch, "places_a", "counts_a")
    starts_b, places_b, counts_b = _lists(batch, "places_b", "counts_b")
    sizes_a, sizes_b = np.diff(starts_a), np.diff(starts_b)
    # A product that many shops sell is cheaper as a row of two full matrices.
    full = sizes_a * sizes_b * 256 >= width * width
    rows_a, rows_b = np.repeat(np.arange(len(full)), sizes_a), np.repeat(np.arange(len(full)), sizes_b)
    many, height = np.flatnonzero(full), max(1, _STEP // width)
    for first in range(0, len(many), height):
        chosen = many[first:first + height]
        line = np.full(len(full), -1)
        line[chosen] = np.arange(len(chosen))
        sides = []
        for rows, places, counts in ((rows_a, places_a, counts_a), (rows_b, places_b, counts_b)):
            side, used = np.zeros((len(chosen), width)), line[rows] >= 0
            side[line[rows[used]], places[used]] = counts[used]
            sides.append(side)
        sums += sides[0].T @ sides[1]
    left = np.flatnonzero(~full[rows_a])
    ends = np.cumsum(sizes_b[rows_a[left]])
    first = 0
    while first < len(left):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _STEP, side="right")))
        a = left[first:last]
        n = sizes_b[rows_a[a]]
        b = np.arange(n.sum()) + np.repeat(starts_b[rows_a[a]] - np.cumsum(n) + n, n)
        np.add.at(sums.reshape(-1), np.repeat(places_a[a] * width, n) + places_b[b], np.repeat(counts_a[a], n) * counts_b[b])
        first = last


def _block_products(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The inner products of all shops of one block with all of another: a < b, product."""
    sums = None
    for batch in batches:
        if batch.num_rows:
            if sums is None:
                sums, i, j = np.zeros((width, width)), batch.column("i")[0].as_py(), batch.column("j")[0].as_py()
            _add_products(sums, batch)
    if sums is None:
        return
    height = max(1, _STEP // width)
    for first in range(0, width, height):
        rows, b = np.nonzero(sums[first:first + height])
        a, products = rows + first + i * width, sums[rows + first, b]
        b = b + j * width
        yield pa.RecordBatch.from_arrays([pa.array(x[a < b]) for x in (a, b, products)], ["a", "b", "product"])


def similar_shops(lines: DataFrame, k: int = 10, block: int = 2048, tasks: int = 48) -> DataFrame:
    """Per shop number, the ``k`` others whose product mix is most like its own.

    The similarity is the cosine of two shops' lines per product. It is the same for shares of
    lines as for counts, and whole numbers add up exactly in any order. Only shops that share a
    product are listed. Shops are cut into blocks of ``block``, and each pair of blocks adds up
    its products in a matrix, in a task of its own, or in several if there are fewer pairs than
    ``tasks``. Columns: shop_id, rank, similar_shop_id, similarity (six decimals; ties by
    smaller similar_shop_id).
    """
    ship_package(lines.sparkSession)
    # Written once: the counts are read for the lengths and for the blocks.
    sold = shop_id_counts(lines).withColumn("n", F.col("count").cast("double")).drop("count").checkpoint()
    lengths = with_ordered_id(sold.groupBy("shop_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length")),
                              [F.col("shop_id")], "number").checkpoint()
    shops = lengths.count()
    width = max(1, min(block, shops))
    blocks = max(1, -(-shops // width))
    parts = -(-tasks // (blocks * (blocks + 1) // 2))
    # One row per product and block of shops that sell it, so a list holds a block's shops at most.
    held = (sold.join(F.broadcast(lengths.select("shop_id", "number")), "shop_id")
            .groupBy("product_id", F.floor(F.col("number") / width).cast("int").alias("i"))
            .agg(F.collect_list(F.struct((F.col("number") % width).cast("int").alias("place"), "n")).alias("sold")))
    a = held.select("product_id", "i", F.col("sold.place").alias("places_a"), F.col("sold.n").alias("counts_a"))
    b = held.select("product_id", F.col("i").alias("j"), F.col("sold.place").alias("places_b"), F.col("sold.n").alias("counts_b"))
    task = (F.col("i") * blocks + F.col("j")) * parts + F.pmod(F.xxhash64("product_id"), F.lit(parts))
    met = (a.join(b, "product_id").where("i < j or i = j and size(places_a) > 1")
           .repartitionById(blocks * blocks * parts, task.cast("int")).drop("product_id"))
    products = (met.mapInArrow(lambda batches: _block_products(batches, width), "a long, b long, product double")
                .groupBy("a", "b").agg(F.sum("product").alias("product")))
    # One small row per shop is sent to every task.
    first, second = (F.broadcast(lengths.select(F.col("number").alias(c), F.col("shop_id").alias(f"shop_{c}"),
                                                F.col("length").alias(f"length_{c}"))) for c in "ab")
    cosines = products.join(first, "a").join(second, "b").select(
        "shop_a", "shop_b", F.least(F.round(F.expr("product / (length_a * length_b)"), 6), F.lit(1.0)).alias("similarity"))
    both = cosines.select(F.explode(F.array(F.struct(F.col("shop_a").alias("shop_id"), F.col("shop_b").alias("similar_shop_id")),
                                            F.struct(F.col("shop_b").alias("shop_id"), F.col("shop_a").alias("similar_shop_id")))).alias("pair"),
                          "similarity").select("pair.*", "similarity")
    best = Window.partitionBy("shop_id").orderBy(F.desc("similarity"), "similar_shop_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("shop_id", "rank", "similar_shop_id", "similarity"))


# SQL (DuckDB) stating the expected result, over the table receipt_lines.
SIMILAR_SHOPS_SQL = f"""
WITH c AS (SELECT {SQL_SHOP_ID.format(c='shop')} AS shop_id, product_id, CAST(count(*) AS DOUBLE) AS n
           FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT shop_id, sqrt(sum(n * n)) AS length FROM c GROUP BY 1),
s AS (SELECT a.shop_id, b.shop_id AS similar_shop_id,
             round(sum(a.n * b.n) / (any_value(la.length) * any_value(lb.length)), 6) AS similarity
      FROM c a JOIN c b ON a.product_id = b.product_id AND a.shop_id <> b.shop_id
      JOIN l la ON la.shop_id = a.shop_id JOIN l lb ON lb.shop_id = b.shop_id GROUP BY 1, 2)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY similarity DESC, similar_shop_id) AS rank,
       similar_shop_id, similarity
FROM s QUALIFY rank <= 10
"""
