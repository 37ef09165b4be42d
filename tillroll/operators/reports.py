"""Descriptive sales reports over receipt lines.

"amount" is always a number of receipt lines: the data has no quantity. Lines
are counted per product before the catalog is attached, so the join sees one
row per product rather than one per line, and every top-n is a sort directly
followed by a limit, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import (
    clock_hour,
    receipt_month,
    shop_number,
    written_hour,
)
from tillroll.operators.catalog import CATALOG_LOAD_SQL

DEFAULT_SHOP = "Market 1 Rynek Główny"


def product_line_counts(lines: DataFrame, *group: str) -> DataFrame:
    """Lines per (group..., product_id), null products left out."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy(*group, "product_id")
            .agg(F.count(F.lit(1)).alias("amount")))


def catalogued_counts(lines: DataFrame, products: DataFrame, *group: str) -> DataFrame:
    """Per-product line counts of catalogued products, with the catalog row attached."""
    return product_line_counts(lines, *group).join(products, "product_id")


def _top_n(counts: DataFrame, n: int) -> DataFrame:
    return counts.orderBy(F.desc("amount"), F.asc("product_id")).limit(n)


def top_products(lines: DataFrame, products: DataFrame, n: int = 10,
                 shop: str | None = None) -> DataFrame:
    """The n catalogued products with the most lines, ties by smaller product_id.

    ``products`` is the catalog reduced to one row per product (catalog_load).
    ``shop`` restricts the count to one exact shop label. Columns: product_id,
    amount, description.
    """
    if shop is not None:
        lines = lines.where(F.col("shop") == F.lit(shop))
    counts = catalogued_counts(lines, products.select("product_id", "description"))
    return _top_n(counts, n).select("product_id", "amount", "description")


def top_products_for_shop(lines: DataFrame, products: DataFrame,
                          shop: str = DEFAULT_SHOP, n: int = 10) -> DataFrame:
    """top_products restricted to the lines of one exact shop label."""
    return top_products(lines, products, n, shop)


def busiest_hours(lines: DataFrame) -> DataFrame:
    """Lines per written hour, busiest first. No catalog join: every line counts.

    A text receipt_time keeps its hour as written ('7' and '07' differ); a
    timestamp receipt_time gives its clock hour as text.
    """
    kind = lines.schema["receipt_time"].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        hour = F.hour("receipt_time").cast("string")
    else:
        hour = written_hour("receipt_time")
    return (lines.groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("amount"))
            .orderBy(F.desc("amount"), F.asc_nulls_last("hour")))


def ranked_pool(lines: DataFrame, products: DataFrame, pool: int = 10) -> DataFrame:
    """The ``pool`` best-selling catalogued products with rank 1..pool and category."""
    counts = catalogued_counts(lines, products.select("product_id", "category"))
    top = _top_n(counts, pool)
    order = Window.orderBy(F.desc("amount"), F.asc("product_id"))
    # The pool holds at most ``pool`` rows, so an unpartitioned window is cheap here.
    return top.withColumn("rank", F.row_number().over(order))


def top_categories(lines: DataFrame, products: DataFrame, n: int = 3,
                   pool: int = 10) -> DataFrame:
    """The first n distinct categories among the ``pool`` best-selling products.

    A category ranks by its best product's rank in the pool; null categories
    are skipped. This is not a ranking by category total (see category_line_counts).
    """
    best = (ranked_pool(lines, products, pool)
            .where(F.col("category").isNotNull())
            .groupBy("category").agg(F.min("rank").alias("best")))
    return best.orderBy("best").limit(n).select("category")


def _per_group_top(counts: DataFrame, group: str, n: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("amount"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select(group, F.col("rank").cast("int"), "product_id", "amount"))


def top_products_per_shop(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per exact shop label, its n catalogued products with the most lines, ranked 1..n."""
    counts = (product_line_counts(lines.where(F.col("shop").isNotNull()), "shop")
              .join(products.select("product_id"), "product_id"))
    return _per_group_top(counts, "shop", n)


def top_products_by_month(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per receipt month (YYYY-MM, YYYYMM rewritten), its n top catalogued products."""
    months = lines.select(receipt_month("year_month").alias("year_month"), "product_id")
    counts = (product_line_counts(months.where(F.col("year_month").isNotNull()), "year_month")
              .join(products.select("product_id"), "product_id"))
    return _per_group_top(counts, "year_month", n)


def busiest_hours_per_shop(lines: DataFrame) -> DataFrame:
    """Lines per parsed shop number and clock hour 0..23, from valid times only."""
    keyed = lines.select(shop_number("shop").alias("shop_id"),
                         clock_hour("receipt_time").alias("hour"))
    return (keyed.where(F.col("shop_id").isNotNull() & F.col("hour").isNotNull())
            .groupBy("shop_id", "hour").agg(F.count(F.lit(1)).alias("amount")))


def receipts_per_hour(lines: DataFrame) -> DataFrame:
    """Distinct (shop, receipt_no) pairs and lines per written hour.

    Counted in two steps, per receipt and then per hour, so a receipt's lines
    are combined before the shuffle and nulls stay ordinary values.
    """
    per_receipt = (lines.groupBy(written_hour("receipt_time").alias("hour"), "shop",
                                 "receipt_no")
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_receipt.groupBy("hour").agg(F.count(F.lit(1)).alias("receipts"),
                                           F.sum("n").alias("lines"))


def category_line_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and distinct sold products per top-level category (null is a group)."""
    counts = catalogued_counts(lines, products.select("product_id", "category"))
    return counts.groupBy("category").agg(F.sum("amount").alias("lines"),
                                          F.count(F.lit(1)).alias("products"))


def category_hierarchy_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines rolled up over category > level1 > level2 > description.

    depth 4 groups by all four levels, depth 0 is the grand total; columns beyond
    the depth are null, nulls within it are real values (told apart by grouping_id).
    """
    levels = ["category", "level1", "level2", "description"]
    counts = catalogued_counts(lines, products.select("product_id", *levels))
    rolled = counts.rollup(*levels).agg(F.sum("amount").alias("lines"),
                                        F.grouping_id().alias("gid"))
    return rolled.select((F.lit(4) - F.bit_count("gid")).cast("int").alias("depth"),
                         *levels, "lines")


def hourly_basket_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per clock hour, the share of receipts at that hour holding each category.

    Lines with a valid H:mm time and a catalogued product count; a receipt is
    an exact receipt_no (null is one receipt) seen at that hour. Columns: hour,
    category (null categories skipped), receipts (with the category), share
    (of all receipts at the hour). Distinct receipts are counted in two steps,
    so a busy hour is combined on every executor before the shuffle.
    """
    timed = (lines.select(clock_hour("receipt_time").alias("hour"), "receipt_no", "product_id")
             .where(F.col("hour").isNotNull() & F.col("product_id").isNotNull())
             .join(products.select("product_id", "category"), "product_id"))
    per_hour = (timed.select("hour", "receipt_no").distinct()
                .groupBy("hour").agg(F.count(F.lit(1)).alias("all_receipts")))
    per_category = (timed.where(F.col("category").isNotNull())
                    .select("hour", "category", "receipt_no").distinct()
                    .groupBy("hour", "category").agg(F.count(F.lit(1)).alias("receipts")))
    return (per_category.join(per_hour, "hour")
            .select("hour", "category", "receipts",
                    (F.col("receipts") / F.col("all_receipts")).cast("double").alias("share")))


def net_sales_by_shop_month(lines: DataFrame) -> DataFrame:
    """Exact net value, lines and returns per shop number and receipt month."""
    keyed = lines.select(shop_number("shop").alias("shop_id"),
                         receipt_month("year_month").alias("year_month"), "net_value")
    return (keyed.where(F.col("shop_id").isNotNull() & F.col("year_month").isNotNull())
            .groupBy("shop_id", "year_month")
            .agg(F.sum("net_value").alias("net_value"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("net_value") < 0, 1)).alias("returns")))


def shop_month_seasonality(lines: DataFrame) -> DataFrame:
    """Lines per shop number and month, and their share of the shop's lines in that year."""
    months = net_sales_by_shop_month(lines).select("shop_id", "year_month", "lines")
    year = Window.partitionBy("shop_id", F.substring("year_month", 1, 4))
    return months.withColumn("share", F.col("lines") / F.sum("lines").over(year))


# SQL (DuckDB) stating the expected result, over the tables receipt_lines and product_catalog.
PRODUCTS_CTE = f"products AS ({CATALOG_LOAD_SQL})"

TOP_PRODUCTS_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT l.product_id, count(*) AS amount, any_value(p.description) AS description
FROM receipt_lines l JOIN products p USING (product_id)
GROUP BY l.product_id ORDER BY amount DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_FOR_SHOP_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT l.product_id, count(*) AS amount, any_value(p.description) AS description
FROM receipt_lines l JOIN products p USING (product_id)
WHERE l.shop = '{DEFAULT_SHOP}'
GROUP BY l.product_id ORDER BY amount DESC, product_id LIMIT 10
"""

BUSIEST_HOURS_SQL = """
SELECT split_part(receipt_time, ':', 1) AS hour, count(*) AS amount
FROM receipt_lines GROUP BY 1 ORDER BY amount DESC, hour NULLS LAST
"""

TOP_CATEGORIES_SQL = f"""
WITH {PRODUCTS_CTE},
pool AS (
  SELECT l.product_id, count(*) AS amount, any_value(p.category) AS category
  FROM receipt_lines l JOIN products p USING (product_id)
  GROUP BY l.product_id ORDER BY amount DESC, product_id LIMIT 10),
ranked AS (SELECT category, row_number() OVER (ORDER BY amount DESC, product_id) AS rk FROM pool)
SELECT category FROM ranked WHERE category IS NOT NULL
GROUP BY category ORDER BY min(rk) LIMIT 3
"""

_TOP_PER_GROUP_SQL = """
WITH {cte},
counts AS (
  SELECT {key} AS {name}, l.product_id, count(*) AS amount
  FROM receipt_lines l JOIN products p USING (product_id)
  WHERE {key} IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {name}
                                        ORDER BY amount DESC, product_id) AS rank FROM counts)
SELECT {name}, CAST(rank AS INTEGER) AS rank, product_id, amount FROM ranked WHERE rank <= 10
"""

SQL_MONTH = ("CASE WHEN regexp_matches(l.year_month, '^[0-9]{4}-(0[1-9]|1[0-2])$') "
             "THEN l.year_month WHEN regexp_matches(l.year_month, '^[0-9]{4}(0[1-9]|1[0-2])$') "
             "THEN substr(l.year_month, 1, 4) || '-' || substr(l.year_month, 5, 2) END")
SQL_SHOP_ID = "TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]+'), '') AS INTEGER)"
SQL_CLOCK_HOUR = ("CASE WHEN regexp_matches({c}, '^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]$') "
                  "THEN CAST(split_part({c}, ':', 1) AS INTEGER) END")

TOP_PRODUCTS_PER_SHOP_SQL = _TOP_PER_GROUP_SQL.format(cte=PRODUCTS_CTE, key="l.shop", name="shop")
TOP_PRODUCTS_BY_MONTH_SQL = _TOP_PER_GROUP_SQL.format(cte=PRODUCTS_CTE, key=SQL_MONTH,
                                                      name="year_month")

BUSIEST_HOURS_PER_SHOP_SQL = f"""
SELECT * FROM (
  SELECT {SQL_SHOP_ID.format(c='shop')} AS shop_id,
         {SQL_CLOCK_HOUR.format(c='receipt_time')} AS hour, count(*) AS amount
  FROM receipt_lines GROUP BY 1, 2)
WHERE shop_id IS NOT NULL AND hour IS NOT NULL
"""

RECEIPTS_PER_HOUR_SQL = """
SELECT split_part(receipt_time, ':', 1) AS hour,
       count(DISTINCT (coalesce(shop, chr(0)) || chr(1) || coalesce(receipt_no, chr(0)),
                       shop IS NULL, receipt_no IS NULL)) AS receipts,
       count(*) AS lines
FROM receipt_lines GROUP BY 1
"""

CATEGORY_LINE_COUNTS_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT p.category, count(*) AS lines, count(DISTINCT l.product_id) AS products
FROM receipt_lines l JOIN products p USING (product_id) GROUP BY p.category
"""

CATEGORY_HIERARCHY_ROLLUP_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT CAST(4 - (grouping(category) + grouping(level1) + grouping(level2)
                 + grouping(description)) AS INTEGER) AS depth,
       category, level1, level2, description, count(*) AS lines
FROM receipt_lines l JOIN products p USING (product_id)
GROUP BY ROLLUP (category, level1, level2, description)
"""

NET_SALES_BY_SHOP_MONTH_SQL = f"""
SELECT * FROM (
  SELECT {SQL_SHOP_ID.format(c='l.shop')} AS shop_id, {SQL_MONTH} AS year_month,
         CAST(sum(net_value) AS DECIMAL(28, 2)) AS net_value, count(*) AS lines,
         count(*) FILTER (WHERE net_value < 0) AS returns
  FROM receipt_lines l GROUP BY 1, 2)
WHERE shop_id IS NOT NULL AND year_month IS NOT NULL
"""

HOURLY_BASKET_MIX_SQL = f"""
WITH {PRODUCTS_CTE},
t AS (SELECT {SQL_CLOCK_HOUR.format(c='l.receipt_time')} AS hour, l.receipt_no, p.category
      FROM receipt_lines l JOIN products p USING (product_id)),
h AS (SELECT hour, count(DISTINCT coalesce(receipt_no, chr(0))) AS n FROM t
      WHERE hour IS NOT NULL GROUP BY 1)
SELECT t.hour, t.category, count(DISTINCT coalesce(t.receipt_no, chr(0))) AS receipts,
       CAST(count(DISTINCT coalesce(t.receipt_no, chr(0))) AS DOUBLE) / any_value(h.n) AS share
FROM t JOIN h USING (hour)
WHERE t.category IS NOT NULL GROUP BY 1, 2
"""
