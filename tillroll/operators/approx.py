"""Approximate summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged from partial aggregates, so no group is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import shop_number


def approx_distinct_receipts_per_shop(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null receipt numbers per exact shop label.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps each
    estimate well inside 5% of the true count.
    """
    return (lines.where(F.col("shop").isNotNull()).groupBy("shop")
            .agg(F.approx_count_distinct("receipt_no", rsd).cast("double").alias("receipts")))


def approx_product_counts(lines: DataFrame, share: float = 0.01,
                          eps: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all lines that have a product.

    Counts are combined per partition before the shuffle, so each task ships one
    row per product it saw. The counts are exact, which is within any error
    bound ``eps``; products below ``share`` (hence below share - eps) never appear.
    """
    known = lines.where(F.col("product_id").isNotNull())
    counts = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = known.count()
    return (counts.where(F.col("lines") >= F.lit(share) * F.lit(n))
            .select("product_id", F.col("lines").cast("double").alias("lines")))


def approx_basket_size_quantiles(lines: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of lines per receipt (exact receipt_no, null one receipt).

    ``accuracy`` bounds the rank error by 1/accuracy of the receipt count.
    """
    sizes = lines.groupBy("receipt_no").agg(F.count(F.lit(1)).alias("size"))
    q = sizes.agg(F.percentile_approx("size", list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                         F.col("q").alias("size"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.size").cast("bigint").alias("size"))


def approx_net_value_quantiles(lines: DataFrame, quantiles=(0.5, 0.9),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and upper quantiles of positive line values per shop number."""
    keyed = (lines.select(shop_number("shop").alias("shop_id"), "net_value")
             .where(F.col("shop_id").isNotNull() & (F.col("net_value") > 0)))
    q = keyed.groupBy("shop_id").agg(
        F.percentile_approx("net_value", list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                         F.col("q").alias("net_value"))
    return q.select("shop_id", F.explode(pairs).alias("p")).select(
        "shop_id", F.col("p.quantile").alias("quantile"),
        F.col("p.net_value").cast("decimal(18,2)").alias("net_value"))


APPROX_PRODUCT_COUNTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines FROM receipt_lines
WHERE product_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM receipt_lines WHERE product_id IS NOT NULL)
"""
