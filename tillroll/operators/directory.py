"""The shop directory: which written labels name the same shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import shop_number
from tillroll.operators.ratings import SQL_SHOP_ID


def normal_label(shop: str | Column) -> Column:
    """A label in lower case, with single spaces, none at its ends, and numbers without leading zeros."""
    spaced = F.trim(F.regexp_replace(F.lower(shop), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, r"(?<![0-9])0+(?=[0-9])", "")


def shop_labels(lines: DataFrame) -> DataFrame:
    """The directory shop of every label: label, lines, shop.

    Labels with one normal form name one shop, which goes by the label with most lines (ties: the
    first by code point). Lines are counted per label first, so a large shop is one row here.
    """
    labels = (lines.where("shop is not null").groupBy(F.col("shop").alias("label")).agg(F.count("*").alias("lines"))
              .withColumn("form", normal_label("label")))
    used = labels.groupBy("form").agg(F.min(F.struct(-F.col("lines"), "label")).getField("label").alias("shop"))
    return labels.join(used, "form").select("label", "lines", "shop")


def shop_directory(labels: DataFrame) -> DataFrame:
    """One row per shop of ``shop_labels``: shop, shop_id, spellings, lines, shares_id."""
    shops = (labels.groupBy("shop").agg(F.count("*").alias("spellings"), F.sum("lines").alias("lines"))
             .withColumn("shop_id", shop_number("shop")))
    shared = shops.where("shop_id is not null").groupBy("shop_id").agg((F.count("*") > 1).alias("shares_id"))
    return shops.join(shared, "shop_id", "left").select(
        "shop", "shop_id", "spellings", "lines", F.coalesce("shares_id", F.lit(False)).alias("shares_id"))


def delivery_gaps(lines: DataFrame, labels: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of ``min_days`` or more dates on which a shop delivered no line: one row per gap.

    ``labels`` is the ``shop_labels`` table of the lines. The period ends on the last date with any
    line. ``ended`` tells whether the shop delivered again. Columns: shop, first_day, last_day,
    days, ended.
    """
    # A row per label and date is left before the labels are joined.
    days = lines.select(F.col("shop").alias("label"), F.to_date("received_at").alias("day")).distinct().checkpoint()
    end = F.lit(days.agg(F.max("day")).first()[0]).cast("date")  # a single date
    delivered = days.join(labels.select("label", "shop"), "label").select("shop", "day").distinct()
    again = F.lead("day").over(Window.partitionBy("shop").orderBy("day"))
    gaps = delivered.select("shop", F.date_add("day", 1).alias("first_day"), again.alias("again")).select(
        "shop", "first_day", F.coalesce(F.date_sub("again", 1), end).alias("last_day"), F.col("again").isNotNull().alias("ended"))
    length = (F.date_diff("last_day", "first_day") + 1).alias("days")
    return gaps.select("shop", "first_day", "last_day", length, "ended").where(F.col("days") >= min_days)


# SQL (DuckDB) stating the expected result, over the table receipt_lines. RE2 has no lookbehind, so
# the first replacement keeps the character before the zeros.
_LABELS_SQL = """
labels AS (
  SELECT shop AS label, count(*) AS lines,
         regexp_replace(trim(regexp_replace(lower(shop), '\\s+', ' ', 'g')), '(^|[^0-9])0+([0-9])', '\\1\\2', 'g') AS form
  FROM receipt_lines WHERE shop IS NOT NULL GROUP BY 1)
"""

SHOP_DIRECTORY_SQL = f"""
WITH {_LABELS_SQL},
shops AS (SELECT first(label ORDER BY lines DESC, label) AS shop, count(*) AS spellings, sum(lines) AS lines
          FROM labels GROUP BY form),
ids AS (SELECT shop, {SQL_SHOP_ID.format(c='shop')} AS shop_id, spellings, lines FROM shops)
SELECT shop, shop_id, spellings, lines,
       shop_id IS NOT NULL AND count(*) OVER (PARTITION BY shop_id) > 1 AS shares_id
FROM ids
"""

DELIVERY_GAPS_SQL = f"""
WITH {_LABELS_SQL},
shops AS (SELECT label, first(label) OVER (PARTITION BY form ORDER BY lines DESC, label) AS shop FROM labels),
days AS (SELECT DISTINCT s.shop, CAST(received_at AS DATE) AS day FROM receipt_lines l JOIN shops s ON l.shop = s.label),
gaps AS (SELECT shop, day + 1 AS first_day, lead(day) OVER (PARTITION BY shop ORDER BY day) AS again FROM days),
whole AS (SELECT shop, first_day, coalesce(again - 1, (SELECT max(CAST(received_at AS DATE)) FROM receipt_lines)) AS last_day,
                 again IS NOT NULL AS ended FROM gaps)
SELECT shop, first_day, last_day, last_day - first_day + 1 AS days, ended FROM whole WHERE days >= 7
"""
