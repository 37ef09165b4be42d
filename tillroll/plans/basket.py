"""Runnable market-basket queries over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import backtest
from tillroll.operators import baskets as bk
from tillroll.operators.catalog import catalog_load
from tillroll.sources.tables import read_catalog, read_receipt_lines


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_receipt_lines(spark, root), catalog_load(read_catalog(spark, root))


def _baskets(spark: SparkSession, root: str, item: str = "description") -> DataFrame:
    lines, products = _inputs(spark, root)
    return bk.baskets(lines, products, item=item)


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """The sorted distinct leaf labels of every receipt number."""
    return _baskets(spark, root)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent sets of leaf labels (support 0.001), with count and id."""
    return bk.frequent_itemsets(_baskets(spark, root).checkpoint(eager=True), 0.001)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules of the frequent itemsets, with confidence, lift and id."""
    return bk.association_rules(_baskets(spark, root).checkpoint(eager=True), 0.001, 0.0)


def category_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent sets of top-level categories (support 0.01)."""
    return bk.frequent_itemsets(_baskets(spark, root, "category").checkpoint(eager=True), 0.01)


def shop_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent label sets mined within each shop label (support 0.01)."""
    return bk.shop_frequent_itemsets(*_inputs(spark, root), min_support=0.01)


def basket_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Labels each basket lacks that a rule of confidence 0.3 or more predicts."""
    held = _baskets(spark, root).checkpoint(eager=True)
    rules = bk.association_rules(held, 0.001, 0.0, ranked=False)
    return bk.basket_rule_matches(held, rules, 0.3)


def basket_rule_lift_matches(spark: SparkSession, root: str) -> DataFrame:
    """Cross-sell labels from rules of lift above 1 (confidence 0.3 or more), best lift."""
    held = _baskets(spark, root).checkpoint(eager=True)
    rules = bk.association_rules(held, 0.001, 0.0, ranked=False)
    return bk.basket_rule_matches(held, rules, 0.3, measure="lift", min_lift=1.0)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many receipts have each number of lines."""
    return bk.basket_size_distribution(read_receipt_lines(spark, root))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found together on at least two receipts."""
    return bk.product_pair_counts(read_receipt_lines(spark, root), 2)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories bought on the same receipt, with support and lift."""
    return bk.category_affinity(*_inputs(spark, root), min_baskets=2)


def shop_category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories bought together within each shop number, with lift."""
    return bk.category_affinity(*_inputs(spark, root), min_baskets=2, per_shop=True)


def sampled_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets of a 10% basket sample, counts scaled up."""
    return bk.sampled_frequent_itemsets(_baskets(spark, root).checkpoint(eager=True), 0.1, 0.001)


def association_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How rules mined from receipts before July 2026 hold on later ones."""
    return backtest.association_rule_backtest(*_inputs(spark, root))
