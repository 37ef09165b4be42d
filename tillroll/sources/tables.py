"""Readers for the landed tables, normalised once to explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpoint_dir, fit_tasks

RECEIPT_LINE_FIELDS = [
    ("shop", T.StringType()),
    ("receipt_no", T.StringType()),
    ("receipt_time", T.StringType()),
    ("product_id", T.LongType()),
    ("promo_a", T.StringType()),
    ("promo_b", T.StringType()),
    ("net_value", T.DecimalType(18, 2)),
    ("year_month", T.StringType()),
]
RECEIPT_LINES_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RECEIPT_LINE_FIELDS]
    + [T.StructField("received_at", T.TimestampNTZType(), True),
       T.StructField("source_file", T.StringType(), True)])

CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("level1", T.StringType(), True),
    T.StructField("level2", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

UPLOAD_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampNTZType(), True),
    T.StructField("length", T.LongType(), True),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed receipt lines: one row per product line of a receipt.

    The session's tasks are fitted to the length of the table (see ``fit_tasks``).
    """
    checkpoint_dir(spark)  # analyses of the lines write intermediate results there
    lines = spark.read.parquet(table_path(root, "receipt_lines"))
    fit_tasks(spark, lines.count())
    return _conform(lines, RECEIPT_LINES_SCHEMA)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog as listed, duplicates and conflicts included."""
    return _conform(spark.read.parquet(table_path(root, "product_catalog")), CATALOG_SCHEMA)


def read_csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Raw receipt CSV uploads: path, modified_at, length, content (text)."""
    df = spark.read.parquet(table_path(root, "receipt_csv_files"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in UPLOAD_FILE_SCHEMA.fields],
                     F.col("content").cast("string"))


def read_workbook_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Raw spreadsheet uploads: path, modified_at, length, content (binary .xlsx)."""
    df = spark.read.parquet(table_path(root, "receipt_workbooks"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in UPLOAD_FILE_SCHEMA.fields],
                     F.col("content").cast("binary"))
