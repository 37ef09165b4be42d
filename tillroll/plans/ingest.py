"""Runnable ingest queries: raw CSV and workbook uploads under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import csv_uploads as cu
from tillroll.sources import workbooks as wb
from tillroll.sources.tables import read_csv_uploads, read_workbook_uploads


def receipt_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipt lines parsed from every uploaded CSV file."""
    return cu.receipt_lines_from_csv(cu.parse_receipt_csv(read_csv_uploads(spark, root)))


def receipt_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CSV records that could not be parsed, with the reason."""
    return cu.quarantined_records(cu.parse_receipt_csv(read_csv_uploads(spark, root)))


def receipt_workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipt lines decoded from every uploaded workbook."""
    return wb.receipt_lines_from_workbooks(wb.decode_workbooks(read_workbook_uploads(spark, root)))


def unreadable_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded workbooks that could not be opened."""
    return wb.unreadable_workbooks(wb.decode_workbooks(read_workbook_uploads(spark, root)))


def workbook_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Cell kinds and the inferred type of each workbook column."""
    return wb.workbook_column_types(wb.decode_workbooks(read_workbook_uploads(spark, root)))
