"""Runnable sales reports: each reads the tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog as cat
from tillroll.operators import product_range
from tillroll.operators import reports as rep
from tillroll.sources.tables import read_catalog, read_receipt_lines


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_receipt_lines(spark, root), cat.catalog_load(read_catalog(spark, root))


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalog reduced to one deterministic row per product, with its listings."""
    return cat.catalog_load(read_catalog(spark, root))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose catalog rows disagree, with listings and variants."""
    return cat.catalog_conflicts(read_catalog(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogued products with the most receipt lines."""
    return rep.top_products(*_inputs(spark, root))


def top_products_for_shop(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling catalogued products of the largest shop label."""
    return rep.top_products_for_shop(*_inputs(spark, root))


def busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines per hour as written in receipt_time, busiest first."""
    return rep.busiest_hours(read_receipt_lines(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The first three categories among the ten best-selling products."""
    return rep.top_categories(*_inputs(spark, root))


def top_products_per_shop(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling catalogued products of every shop label."""
    return rep.top_products_per_shop(*_inputs(spark, root))


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling catalogued products of every receipt month."""
    return rep.top_products_by_month(*_inputs(spark, root))


def busiest_hours_per_shop(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines per shop number and clock hour, valid times only."""
    return rep.busiest_hours_per_shop(read_receipt_lines(spark, root))


def receipts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts and lines per written hour."""
    return rep.receipts_per_hour(read_receipt_lines(spark, root))


def category_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines and distinct products sold per top-level category."""
    return rep.category_line_counts(*_inputs(spark, root))


def category_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines rolled up over the four catalog levels, with subtotals."""
    return rep.category_hierarchy_rollup(*_inputs(spark, root))


def net_sales_by_shop_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact net value, lines and returns per shop number and month."""
    return rep.net_sales_by_shop_month(read_receipt_lines(spark, root))


def shop_month_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each shop number's monthly lines as a share of its lines in that year."""
    return rep.shop_month_seasonality(read_receipt_lines(spark, root))


def hourly_basket_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per clock hour, the share of receipts holding each top-level category."""
    return rep.hourly_basket_mix(*_inputs(spark, root))


def product_range_review(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued product in class A, B or C by its share of sales value."""
    return product_range.product_range_review(*_inputs(spark, root))
