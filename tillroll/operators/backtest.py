"""Backtests: what was learned from earlier lines, measured on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import receipt_month, shop_number
from tillroll.operators import baskets as bk
from tillroll.operators import recommend as rc
from tillroll.operators.catalog import CATALOG_LOAD_SQL
from tillroll.operators.ratings import SQL_SHOP_ID, rated_counts


def recommendation_backtest(lines: DataFrame, cutoff: str = "2026-07", k: int = 10) -> DataFrame:
    """How many of the products that shops start to sell from ``cutoff`` on were recommended before.

    A shop's candidates are products that only other shops sold before. Per shop number with
    earlier lines: candidates, new_products (candidates with later lines), popular_hits and
    model_hits: those among its ``k`` most sold and its ``k`` best-scored candidates. Lines
    without a shop number, a month or a product are left out.
    """
    month = receipt_month("year_month")
    pairs = (lines.select(shop_number("shop").alias("shop_id"), "product_id", (month < cutoff).alias("early"))
             .dropna().groupBy("shop_id", "product_id")
             .agg(F.count_if("early").alias("count"), F.count_if(~F.col("early")).alias("later"))).checkpoint()
    owned = pairs.where("count > 0").select("shop_id", "product_id", "count")
    amounts = owned.groupBy("product_id").agg(F.sum("count").alias("amount"))
    shops = owned.groupBy("shop_id").agg(F.count("*").alias("owned"))
    new = (pairs.where("count = 0").select("shop_id", "product_id")
           .join(amounts, "product_id", "left_semi").join(shops, "shop_id", "left_semi"))
    rec = rc.fit_recommender(rated_counts(owned, "mean").withColumn("fold", F.lit("train")))
    sold = owned.join(rec.index, "product_id").select("shop_id", "item")
    # Sales are scores too: those of a model with one factor, which is 1 for every shop.
    popular = rc.best_unsold(
        shops.select(F.col("shop_id").alias("id"), F.array(F.lit(1.0)).alias("features")),
        amounts.join(rec.index, "product_id").select(F.col("item").alias("id"), F.array(F.col("amount").cast("double")).alias("features")),
        sold, k)
    model = rc.best_unsold(rec.model.userFactors, rec.model.itemFactors, sold, k)
    wanted = new.join(rec.index, "product_id").select("shop_id", "item")

    def hits(lists: DataFrame, name: str) -> DataFrame:
        return lists.join(wanted, ["shop_id", "item"], "left_semi").groupBy("shop_id").agg(F.count("*").alias(name))

    counted = [new.groupBy("shop_id").agg(F.count("*").alias("new_products")),
               hits(popular, "popular_hits"), hits(model, "model_hits")]
    found = shops.withColumn("candidates", F.lit(amounts.count()) - F.col("owned")).drop("owned")
    for counts in counted:
        found = found.join(counts, "shop_id", "left")
    return found.na.fill(0)


def association_rule_backtest(lines: DataFrame, products: DataFrame, cutoff: str = "2026-07",
                              min_support: float = 0.001, min_confidence: float = 0.0) -> DataFrame:
    """Rules mined from baskets of the months before ``cutoff``, and how they hold in later ones.

    Per rule: later_baskets with all its antecedent labels, later_confidence (the share of these
    with the consequent), and later_lift over the consequent's share of all later baskets. Both
    are null where nothing can be compared. Lines without a month are left out.
    """
    month = receipt_month("year_month")
    early = bk.baskets(lines.where(month < cutoff), products).checkpoint()
    late = bk.baskets(lines.where(month >= cutoff), products).checkpoint()
    rules = bk.association_rules(early, min_support, min_confidence, ranked=False).withColumn(
        "whole", F.array_sort(F.concat("antecedent", "consequent"))).checkpoint()
    sets = rules.select(F.explode(F.array("antecedent", "consequent", "whole")).alias("items")).distinct()
    counts = bk.count_itemsets(late, sets).checkpoint()
    for name in ("antecedent", "consequent", "whole"):
        rules = rules.join(counts.toDF(name, f"{name}_freq"), name)
    share = F.col("consequent_freq") / F.lit(float(late.count()))
    confidence = F.expr("whole_freq / nullif(antecedent_freq, 0)")
    return rules.select("antecedent", "consequent", "confidence", "lift", F.col("antecedent_freq").alias("later_baskets"),
                        confidence.alias("later_confidence"), F.when(share > 0, confidence / share).alias("later_lift"))


# SQL (DuckDB) stating the expected results, over the tables receipt_lines and product_catalog.
_SQL_MONTH = ("CASE WHEN regexp_matches(year_month, '^[0-9]{4}-?(0[1-9]|1[0-2])$') "
              "THEN left(year_month, 4) || '-' || right(year_month, 2) END")

#: All columns but model_hits, which depends on the fitted model.
RECOMMENDATION_BACKTEST_SQL = f"""
WITH l AS (SELECT * FROM (SELECT {SQL_SHOP_ID.format(c='shop')} AS shop_id, product_id, {_SQL_MONTH} AS month FROM receipt_lines)
           WHERE shop_id IS NOT NULL AND product_id IS NOT NULL AND month IS NOT NULL),
owned AS (SELECT DISTINCT shop_id, product_id FROM l WHERE month < '2026-07'),
later AS (SELECT DISTINCT shop_id, product_id FROM l WHERE month >= '2026-07'),
amounts AS (SELECT product_id, count(*) AS amount FROM l WHERE month < '2026-07' GROUP BY 1),
shops AS (SELECT DISTINCT shop_id FROM owned),
candidates AS (
  SELECT shop_id, product_id, row_number() OVER (PARTITION BY shop_id ORDER BY amount DESC, product_id) AS place
  FROM shops CROSS JOIN amounts ANTI JOIN owned USING (shop_id, product_id))
SELECT shop_id, count(c.product_id) AS candidates, count(l.product_id) AS new_products,
       count(l.product_id) FILTER (WHERE place <= 10) AS popular_hits
FROM shops s LEFT JOIN candidates c USING (shop_id) LEFT JOIN later l USING (shop_id, product_id) GROUP BY 1
"""

ASSOCIATION_RULE_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, {_SQL_MONTH} AS month FROM receipt_lines),
early AS ({bk.ASSOCIATION_RULES_SQL.replace("FROM receipt_lines l", "FROM (SELECT * FROM dated WHERE month < '2026-07') l")}),
products AS ({CATALOG_LOAD_SQL}),
late AS (SELECT receipt_no, list(DISTINCT description) FILTER (WHERE description IS NOT NULL) AS items
         FROM dated JOIN products USING (product_id) WHERE month >= '2026-07' GROUP BY 1),
counted AS (
  SELECT e.antecedent, e.consequent, e.confidence, e.lift,
         (SELECT count(*) FROM late WHERE list_has_all(items, e.antecedent)) AS held,
         (SELECT count(*) FROM late WHERE list_has_all(items, e.antecedent || e.consequent)) AS together,
         (SELECT count(*) FROM late WHERE list_has_all(items, e.consequent)) AS follows
  FROM early e)
SELECT antecedent, consequent, confidence, lift, held, together / nullif(held, 0),
       together / nullif(held, 0) / (nullif(follows, 0) / (SELECT count(*) FROM late))
FROM counted
"""
