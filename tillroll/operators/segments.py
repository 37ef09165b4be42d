"""Shops grouped by what they sell, with each group's typical product mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import in_parallel


def _first_clusters(held: DataFrame, k: int, fits: int, width: int) -> DataFrame:
    """Clusters of short forms of the mixes: point, weight, cluster.

    Products are added up, with signs, in ``width`` sums by their hash. This about keeps the
    distances between mixes, and centres stay small however many products there are.
    """
    place, sign = F.pmod(F.xxhash64("product_id"), F.lit(width)).cast("int"), F.pmod(F.xxhash64("product_id", F.lit(1)), F.lit(2)) * 2 - 1
    sums = held.groupBy("point", "weight", place.alias("place")).agg(F.sum(F.col("rating") * sign).alias("sum"))
    vector = F.udf(lambda places, sums: Vectors.sparse(width, places, sums), VectorUDT())
    short = sums.groupBy("point", "weight").agg(F.sort_array(F.collect_list(F.struct("place", "sum"))).alias("sums"))
    points = short.select("point", "weight", vector("sums.place", "sums.sum").alias("features")).checkpoint()
    # A single fit can end far from the best grouping, so the best of several is taken.
    models = in_parallel(lambda seed: KMeans(k=k, seed=seed, initSteps=10, maxIter=200, tol=1e-9, weightCol="weight").fit(points),
                         range(fits))
    best = min(models, key=lambda m: (k - sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(points).select("point", "weight", F.col("prediction").alias("cluster"))


def _settle(held: DataFrame, clusters: DataFrame, k: int) -> DataFrame:
    """Move points to their nearest centre, by their whole mixes, until none lies nearer to another."""
    while True:
        clusters = clusters.checkpoint()
        weights = {r.cluster: r.weight for r in clusters.groupBy("cluster").agg(F.sum("weight").alias("weight")).collect()}  # k rows
        filled = sorted(weights)
        # Centres stay a table by product. One small row per point is sent to every task.
        own = held.join(F.broadcast(clusters.select("point", "cluster")), "point")
        centres = own.groupBy("product_id").agg(*[
            (F.sum(F.when(F.col("cluster") == j, F.col("rating") * F.col("weight")).otherwise(0.0)) / weights[j]).alias(f"share_{j}") for j in filled])
        products = held.join(centres, "product_id").groupBy("point").agg(
            F.sum(F.col("rating") * F.col("rating")).alias("length"), *[F.sum(F.col("rating") * F.col(f"share_{j}")).alias(f"product_{j}") for j in filled])
        placed = clusters.join(products, "point").checkpoint()
        # The mean product of a centre with its own points is the centre's squared length.
        lengths = placed.agg(*[F.sum(F.when(F.col("cluster") == j, F.col("weight") * F.col(f"product_{j}"))) / weights[j] for j in filled]).first()
        gaps = [F.struct((F.col("length") - 2 * F.col(f"product_{j}") + length).alias("gap"), F.lit(j).alias("cluster"))
                for j, length in zip(filled, lengths, strict=True)]
        placed = placed.select("point", "weight", "cluster", "length", F.array_min(F.array(*gaps)).alias("nearest"),
                               F.filter(F.array(*gaps), lambda g: g.cluster == F.col("cluster"))[0].gap.alias("gap"))
        nearer = F.col("nearest.gap") < F.col("gap") * (1 - 1e-9) - F.col("length") * 1e-12
        moved = placed.select("point", "weight", F.when(nearer, F.col("nearest.cluster")).otherwise(F.col("cluster")).alias("cluster"))
        empty = [j for j in range(k) if j not in weights]
        if empty:  # each starts again from one of the points farthest from their centres
            far = placed.orderBy(F.desc("gap"), "point").limit(len(empty)).collect()
            for j, r in zip(empty, far, strict=True):
                moved = moved.withColumn("cluster", F.when(F.col("point") == r.point, j).otherwise(F.col("cluster")))
        elif placed.where(nearer).isEmpty():
            return clusters
        clusters = moved


def _clusters(ratings: DataFrame, k: int, fits: int, width: int = 2048) -> DataFrame:
    """The cluster of every shop: shop_id, cluster."""
    # Equal mixes are one point that weighs as much as its shops. Two hashes over all products tell mixes apart.
    marks = [F.bit_xor(F.xxhash64(F.lit(i), "product_id", "rating")).alias(f"mark_{i}") for i in range(2)]
    mixes = ratings.groupBy("shop_id").agg(*marks).checkpoint()
    points = mixes.groupBy("mark_0", "mark_1").agg(F.min("shop_id").alias("point"), F.count("*").cast("double").alias("weight")).checkpoint()
    shops = mixes.join(points, ["mark_0", "mark_1"]).select("shop_id", "point")
    if points.count() <= k:
        return shops.withColumnRenamed("point", "cluster")
    held = (ratings.join(F.broadcast(points.select(F.col("point").alias("shop_id"), "weight")), "shop_id")
            .withColumnRenamed("shop_id", "point").repartition("product_id").checkpoint())
    return shops.join(_settle(held, _first_clusters(held, k, fits, width), k), "point").select("shop_id", "cluster")


def segment_shops(ratings: DataFrame, k: int = 4, fits: int = 8) -> DataFrame:
    """Put every shop in one of ``k`` segments of shops that sell alike: shop_id, segment.

    ``ratings`` holds each product's share of its shop's lines. Every shop counts once, whatever
    its size. Segments are numbered from 1, those with most shops first (ties: smallest shop_id).
    Fewer than ``k`` different mixes give a segment each.
    """
    clusters = _clusters(ratings, k, fits).checkpoint()
    numbers = clusters.groupBy("cluster").agg(F.count("*").alias("shops"), F.min("shop_id").alias("first")).select(
        "cluster", F.row_number().over(Window.orderBy(F.desc("shops"), "first")).alias("segment"))  # k rows
    return clusters.join(numbers, "cluster").select("shop_id", "segment")


def segment_mixes(ratings: DataFrame, segments: DataFrame) -> DataFrame:
    """The mean share of every product among a segment's shops: segment, product_id, share."""
    shops = segments.groupBy("segment").agg(F.count("*").alias("shops"))
    sums = ratings.join(segments, "shop_id").groupBy("segment", "product_id").agg(F.sum("rating").alias("total"))
    return sums.join(shops, "segment").select("segment", "product_id", (F.col("total") / F.col("shops")).alias("share"))


def segment_distances(ratings: DataFrame, segments: DataFrame, mixes: DataFrame) -> DataFrame:
    """How far each shop's mix lies from its segment's mean mix: shop_id, segment, distance (Euclidean)."""
    share, gap = F.col("share"), F.col("rating") - F.col("share")
    own = (ratings.join(segments, "shop_id").join(mixes, ["segment", "product_id"]).groupBy("shop_id", "segment")
           .agg(F.sum(gap * gap).alias("sold"), F.sum(share * share).alias("covered"), F.count("*").alias("products")))
    centres = mixes.groupBy("segment").agg(F.sum(share * share).alias("length"), F.count("*").alias("all_products"))
    # Products that the segment sells and the shop doesn't add their whole share.
    unsold = F.when(F.col("products") < F.col("all_products"), F.greatest(F.col("length") - F.col("covered"), F.lit(0.0))).otherwise(0.0)
    return own.join(centres, "segment").select("shop_id", "segment", F.sqrt(F.col("sold") + unsold).alias("distance"))
