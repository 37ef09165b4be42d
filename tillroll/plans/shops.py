"""Runnable shop and rating queries over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ratings as rt
from tillroll.operators import similarity
from tillroll.operators.directory import delivery_gaps, shop_labels
from tillroll.sources.tables import read_receipt_lines


def shop_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines per exact shop label and product."""
    return rt.shop_product_counts(read_receipt_lines(spark, root))


def shop_totals(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines with a product per exact shop label."""
    return rt.shop_totals(rt.shop_product_counts(read_receipt_lines(spark, root)))


def shop_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its shop's lines, by shop number."""
    return rt.shop_product_ratings(read_receipt_lines(spark, root), "share")


def shop_product_ratings_mean(spark: SparkSession, root: str) -> DataFrame:
    """Ratings scaled by the shop's mean count per product."""
    return rt.shop_product_ratings(read_receipt_lines(spark, root), "mean")


def ratings_split(spark: SparkSession, root: str) -> DataFrame:
    """Share ratings tagged train or test by the seeded md5 split."""
    return rt.ratings_split(rt.shop_product_ratings(read_receipt_lines(spark, root), "share"))


def shop_label_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every shop label with its parsed number and a collision flag."""
    return rt.shop_label_ids(read_receipt_lines(spark, root))


def product_shop_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per product: shop numbers selling it and all its lines."""
    return rt.product_shop_reach(read_receipt_lines(spark, root))


def shop_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per shop number: receipts, lines, lines per receipt and products."""
    return rt.shop_basket_stats(read_receipt_lines(spark, root))


def similar_shops(spark: SparkSession, root: str) -> DataFrame:
    """The ten shops with the most similar product mix, per shop number."""
    return similarity.similar_shops(read_receipt_lines(spark, root))


def shop_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weeks and longer times in which a shop delivered no lines."""
    lines = read_receipt_lines(spark, root)
    return delivery_gaps(lines, shop_labels(lines))
