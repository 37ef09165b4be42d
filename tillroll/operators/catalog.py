"""One deterministic catalog row per product.

The catalog lists some products more than once, as exact copies or with a
different category and description. Every report that attaches catalog
attributes uses the row chosen here, so all reports agree on a product's
labels and no product's lines are multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["category", "level1", "level2", "description"]


def catalog_load(catalog: DataFrame) -> DataFrame:
    """One row per product_id with the first row by attributes and its listing count.

    The kept row is the smallest when ordered by category, level1, level2 and
    description, each ascending by code point with nulls last. ``listings``
    counts every catalog row of the product, exact repeats included.
    """
    order_key = F.struct(*[
        item for a in ATTRIBUTES
        for item in (F.col(a).isNull().alias(f"{a}_missing"), F.col(a).alias(a))
    ])
    return (catalog.groupBy("product_id")
            .agg(F.min(order_key).alias("kept"), F.count(F.lit(1)).alias("listings"))
            .select("product_id", *[F.col(f"kept.{a}").alias(a) for a in ATTRIBUTES],
                    "listings"))


def with_products(lines: DataFrame, products: DataFrame, parts: int = 16) -> DataFrame:
    """All lines with their product's row, or nulls without one; ``products`` has one row per product.

    Lines of one product, or without any, are dealt out to ``parts`` tasks by their receipt, and
    each of these gets the product's row. So a popular product doesn't fill one task.
    """
    part = F.pmod(F.xxhash64("receipt_no"), F.lit(parts)).cast("int")
    copies = products.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Hashing the products' side keeps the lines from being sorted.
    return (lines.withColumn("__part", part)
            .join(copies.hint("shuffle_hash"), ["product_id", "__part"], "left").drop("__part"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Products listed with more than one distinct set of attributes.

    Columns: product_id, listings (all rows), variants (distinct rows).
    """
    distinct_rows = catalog.groupBy("product_id", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("product_id")
            .agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


CATALOG_LOAD_SQL = """
SELECT product_id, category, level1, level2, description, listings
FROM (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS listings,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY category ASC NULLS LAST, level1 ASC NULLS LAST,
                                     level2 ASC NULLS LAST, description ASC NULLS LAST) AS rn
  FROM product_catalog)
WHERE rn = 1
"""

CATALOG_CONFLICTS_SQL = """
SELECT product_id, sum(n) AS listings, count(*) AS variants
FROM (SELECT product_id, category, level1, level2, description, count(*) AS n
      FROM product_catalog GROUP BY ALL)
GROUP BY product_id HAVING count(*) > 1
"""
