"""The product range by sales value: which products carry the business, and which no longer sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import receipt_month
from tillroll.functions.ids import with_running_total
from tillroll.operators.catalog import CATALOG_LOAD_SQL

SHARE_A, SHARE_B = 0.8, 0.95


def product_range_review(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Class A, B or C for every catalogued product, with its lines, net value and last month.

    Products are ranked by net value. ``share_before`` is the share of all positive net values that
    ranks above a product; below 0.8 it is an A product, below 0.95 a B product, and else C.
    Products without sales, or with more returns than sales, are C. ``products`` is the
    catalog_load table.
    """
    sold = lines.where("product_id is not null").groupBy("product_id").agg(
        F.count("*").alias("lines"), F.sum("net_value").alias("net_value"), F.max(receipt_month("year_month")).alias("last_month"))
    ranged = products.join(sold, "product_id", "left").select(
        "product_id", "description", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("net_value", F.lit(0)).cast("decimal(28,2)").alias("net_value"), "last_month")
    gains = ranged.withColumn("gain", F.greatest("net_value", F.lit(0)))
    placed = with_running_total(gains, [F.desc("net_value"), F.asc("product_id")], "gain", "before")
    everything = placed.agg(F.sum("gain")).first()[0]  # a single number
    share = F.col("before").cast("double") / F.lit(float(everything or 0) or None).cast("double")
    return placed.withColumn("share_before", share).select(
        "product_id", "description", "lines", "net_value", "last_month", "share_before",
        F.when(F.col("share_before") < SHARE_A, "A").when(F.col("share_before") < SHARE_B, "B").otherwise("C").alias("abc_class"))


# SQL (DuckDB) stating the expected result, over the tables receipt_lines and product_catalog.
PRODUCT_RANGE_SQL = f"""
WITH sold AS (
  SELECT product_id, count(*) AS lines, sum(net_value) AS net_value,
         max(CASE WHEN regexp_matches(year_month, '^[0-9]{{4}}-?(0[1-9]|1[0-2])$')
             THEN left(year_month, 4) || '-' || right(year_month, 2) END) AS last_month
  FROM receipt_lines GROUP BY 1),
ranged AS (SELECT p.product_id, description, coalesce(lines, 0) AS lines, coalesce(net_value, 0) AS net_value, last_month
           FROM ({CATALOG_LOAD_SQL}) p LEFT JOIN sold USING (product_id)),
shares AS (
  SELECT *, CAST(coalesce(sum(greatest(net_value, 0)) OVER (ORDER BY net_value DESC, product_id
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
            / nullif(CAST(sum(greatest(net_value, 0)) OVER () AS DOUBLE), 0) AS share_before
  FROM ranged)
SELECT product_id, description, lines, net_value, last_month, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
FROM shares
"""
