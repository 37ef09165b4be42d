"""Shop-by-product counts and implicit ratings, the recommender's input.

A shop is identified two ways: by its exact label (counts, totals) and by the
shop number parsed from the label (ratings), so spellings such as
'Market 0002 Annex' and 'Market  0002 Annex' meet under one shop_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import shop_number, split_bucket


def shop_product_counts(lines: DataFrame) -> DataFrame:
    """Lines per exact shop label and product; null shops or products left out."""
    return (lines.where(F.col("shop").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("shop", "product_id").agg(F.count(F.lit(1)).alias("count")))


def shop_totals(counts: DataFrame) -> DataFrame:
    """Sum of shop_product_counts per shop label."""
    return counts.groupBy("shop").agg(F.sum("count").alias("total"))


def shop_id_counts(lines: DataFrame) -> DataFrame:
    """Lines per parsed shop_id and product; lines without either drop."""
    keyed = lines.select(shop_number("shop").alias("shop_id"), "product_id")
    return (keyed.where(F.col("shop_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("shop_id", "product_id").agg(F.count(F.lit(1)).alias("count")))


def shop_product_ratings(lines: DataFrame, scale: str = "share") -> DataFrame:
    """Implicit rating per (shop_id, product_id).

    ``scale='share'``: the product's share of the shop's lines (sums to 1 per shop).
    ``scale='mean'``: count divided by the shop's mean count over its products
    (mean 1 per shop), which keeps the recommender from collapsing on tiny shares.
    """
    return rated_counts(shop_id_counts(lines), scale)


def rated_counts(counts: DataFrame, scale: str) -> DataFrame:
    """Ratings of ``shop_product_ratings`` from counts per (shop_id, product_id)."""
    # Per-shop totals are joined back rather than taken over a window by shop:
    # the counts stay spread by (shop, product), so a shop holding a large
    # share of the lines never lands in one task. Adaptive execution reuses
    # the counts' shuffle for both sides and broadcasts the totals only when
    # their measured size is small.
    per_shop = counts.groupBy("shop_id").agg(F.sum("count").alias("total"),
                                             F.count(F.lit(1)).alias("products"))
    joined = counts.join(per_shop, "shop_id")
    if scale == "share":
        rating = F.col("count") / F.col("total")
    elif scale == "mean":
        rating = F.col("count") * F.col("products") / F.col("total")
    else:
        raise ValueError(f"unknown rating scale {scale!r}; use 'share' or 'mean'")
    return joined.select("shop_id", "product_id", rating.cast("double").alias("rating"))


def ratings_split(ratings: DataFrame, train: float = 0.85, seed: int = 42) -> DataFrame:
    """Tag each rating pair 'train' or 'test' by an md5 bucket of shop_id|product_id|seed.

    The bucket depends only on the pair and the seed, never on partitioning or
    row order, unlike ``randomSplit``.
    """
    cut = int(round(train * 100))
    bucket = split_bucket("shop_id", "product_id", seed=seed, buckets=100)
    return ratings.withColumn("fold", F.when(bucket < cut, "train").otherwise("test"))


def shop_label_ids(lines: DataFrame) -> DataFrame:
    """Every non-null shop label, its parsed shop_id, line count and collision flag."""
    labels = (lines.where(F.col("shop").isNotNull()).groupBy("shop")
              .agg(F.count(F.lit(1)).alias("lines"))
              .withColumn("shop_id", shop_number("shop")))
    per_id = (labels.where(F.col("shop_id").isNotNull()).groupBy("shop_id")
              .agg(F.count(F.lit(1)).alias("labels")))
    return (labels.join(per_id, "shop_id", "left")
            .select("shop", "shop_id", "lines",
                    F.coalesce(F.col("labels") > 1, F.lit(False)).alias("collides")))


def product_shop_reach(lines: DataFrame) -> DataFrame:
    """Per product: distinct parsed shop numbers selling it and all its lines."""
    per_pair = (lines.where(F.col("product_id").isNotNull())
                .groupBy("product_id", shop_number("shop").alias("shop_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_pair.groupBy("product_id").agg(F.count("shop_id").alias("shops"),
                                              F.sum("n").alias("lines"))


def shop_basket_stats(lines: DataFrame) -> DataFrame:
    """Per shop number: receipts, lines, average lines per receipt, distinct products.

    One scan: both distinct counts come from one aggregation (Spark expands the
    rows once per distinct column). A null receipt_no counts as one receipt.
    """
    keyed = (lines.select(shop_number("shop").alias("shop_id"), "receipt_no", "product_id")
             .where(F.col("shop_id").isNotNull()))
    stats = keyed.groupBy("shop_id").agg(
        F.count_distinct(F.struct("receipt_no")).alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"))
    return stats.select("shop_id", "receipts", "lines",
                        (F.col("lines") / F.col("receipts")).cast("double").alias("avg_lines"),
                        "products")


SQL_SHOP_ID = "TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]+'), '') AS INTEGER)"

SHOP_PRODUCT_COUNTS_SQL = """
SELECT shop, product_id, count(*) AS count FROM receipt_lines
WHERE shop IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""

SHOP_TOTALS_SQL = """
SELECT shop, count(*) AS total FROM receipt_lines
WHERE shop IS NOT NULL AND product_id IS NOT NULL GROUP BY 1
"""

_ID_COUNTS_SQL = f"""
counts AS (
  SELECT * FROM (SELECT {SQL_SHOP_ID.format(c='shop')} AS shop_id, product_id, count(*) AS n
                 FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1, 2)
  WHERE shop_id IS NOT NULL),
totals AS (SELECT shop_id, sum(n) AS total, count(*) AS products FROM counts GROUP BY 1)
"""

SHOP_PRODUCT_RATINGS_SQL = f"""
WITH {_ID_COUNTS_SQL}
SELECT shop_id, product_id, CAST(n AS DOUBLE) / total AS rating
FROM counts JOIN totals USING (shop_id)
"""

SHOP_PRODUCT_RATINGS_MEAN_SQL = f"""
WITH {_ID_COUNTS_SQL}
SELECT shop_id, product_id, CAST(n * products AS DOUBLE) / total AS rating
FROM counts JOIN totals USING (shop_id)
"""

SQL_BUCKET = ("(('0x' || substr(md5(CAST(shop_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)"
              " || '|42'), 1, 8))::BIGINT % 100)")

RATINGS_SPLIT_SQL = f"""
WITH {_ID_COUNTS_SQL}
SELECT shop_id, product_id, CAST(n AS DOUBLE) / total AS rating,
       CASE WHEN {SQL_BUCKET} < 85 THEN 'train' ELSE 'test' END AS fold
FROM counts JOIN totals USING (shop_id)
"""

SHOP_LABEL_IDS_SQL = f"""
WITH labels AS (
  SELECT shop, {SQL_SHOP_ID.format(c='shop')} AS shop_id, count(*) AS lines
  FROM receipt_lines WHERE shop IS NOT NULL GROUP BY shop)
SELECT shop, shop_id, lines,
       coalesce(count(*) OVER (PARTITION BY shop_id) > 1 AND shop_id IS NOT NULL, false) AS collides
FROM labels
"""

PRODUCT_SHOP_REACH_SQL = f"""
SELECT product_id, count(DISTINCT {SQL_SHOP_ID.format(c='shop')}) AS shops, count(*) AS lines
FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1
"""

SHOP_BASKET_STATS_SQL = f"""
WITH k AS (SELECT {SQL_SHOP_ID.format(c='shop')} AS shop_id, receipt_no, product_id
           FROM receipt_lines)
SELECT shop_id,
       count(DISTINCT coalesce(receipt_no, chr(0))) AS receipts,
       count(*) AS lines,
       CAST(count(*) AS DOUBLE) / count(DISTINCT coalesce(receipt_no, chr(0))) AS avg_lines,
       count(DISTINCT product_id) AS products
FROM k WHERE shop_id IS NOT NULL GROUP BY 1
"""
