"""Runnable data-quality and approximate queries over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx as ap
from tillroll.operators import quality as qa
from tillroll.operators.repair import repair_lines
from tillroll.session import work_dir
from tillroll.sources.tables import read_catalog, read_receipt_lines


def receipt_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking each of the nine data rules, with the clean and failing lines as tables."""
    return qa.publish_validation(read_receipt_lines(spark, root), read_catalog(spark, root),
                                 work_dir(spark, "validation"))


def uncatalogued_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Products sold but missing from the catalog."""
    return qa.uncatalogued_product_lines(read_receipt_lines(spark, root),
                                         read_catalog(spark, root))


def receipt_number_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Receipt numbers used by more than one shop number."""
    return qa.receipt_number_reuse(read_receipt_lines(spark, root))


def duplicate_delivery_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct receipt line with its number of copies."""
    return qa.duplicate_delivery_removal(read_receipt_lines(spark, root))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per receipt month and how many arrived after month end plus 30 days."""
    return qa.late_lines(read_receipt_lines(spark, root), 30)


def malformed_receipt_times(spark: SparkSession, root: str) -> DataFrame:
    """Receipt times that are not valid clock times, with their volume."""
    return qa.malformed_receipt_times(read_receipt_lines(spark, root))


def returns_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines and value per product and receipt month."""
    return qa.returns_by_product(read_receipt_lines(spark, root))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Average line value under each promotion marker against unpromoted lines."""
    return qa.promotion_uplift(read_receipt_lines(spark, root))


def receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct products and net value per shop and receipt number."""
    return qa.receipt_totals(read_receipt_lines(spark, root))


def approx_distinct_receipts_per_shop(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receipts per shop label (HyperLogLog)."""
    return ap.approx_distinct_receipts_per_shop(read_receipt_lines(spark, root))


def approx_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of all lines, with their counts."""
    return ap.approx_product_counts(read_receipt_lines(spark, root), 0.01, 0.001)


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt sizes."""
    return ap.approx_basket_size_quantiles(read_receipt_lines(spark, root))


def approx_net_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile line value per shop."""
    return ap.approx_net_value_quantiles(read_receipt_lines(spark, root))


def receipt_line_repair(spark: SparkSession, root: str) -> DataFrame:
    """All lines, with missing shops, times and months taken from their receipts."""
    return repair_lines(read_receipt_lines(spark, root))
