"""Runnable publishing queries: round trips, export files and the four jobs.

Each writes into a fresh folder under the session's checkpoint folder and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import joined
from tillroll.operators import baskets as bk
from tillroll.operators.catalog import CATALOG_LOAD_SQL, catalog_load
from tillroll.plans import jobs
from tillroll.session import work_dir
from tillroll.sources.incremental import IncrementalLoader
from tillroll.sources.sinks import (
    KeyedStore,
    read_csv_text,
    write_single_csv,
)
from tillroll.sources.tables import (
    read_catalog,
    read_csv_uploads,
    read_receipt_lines,
    read_workbook_uploads,
)

CATALOG_COLUMNS = ["product_id", "category", "level1", "level2", "description"]


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The catalog written as one CSV file and read back as text."""
    out = work_dir(spark, "catalog-csv")
    catalog = read_catalog(spark, root)
    write_single_csv(catalog, out, ["product_id"])
    return read_csv_text(spark, out, CATALOG_COLUMNS)


def keyed_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The catalog published twice to a keyed table by product_id, then read back."""
    store = KeyedStore(spark, work_dir(spark, "catalog-keyed"))
    catalog = read_catalog(spark, root)
    store.publish({"product_catalog": (catalog, ["product_id"])})
    store.publish({"product_catalog": (catalog, ["product_id"])})
    return store.read("product_catalog").select(*CATALOG_COLUMNS)


def _written_baskets(spark: SparkSession, root: str) -> DataFrame:
    return bk.baskets(read_receipt_lines(spark, root),
                      catalog_load(read_catalog(spark, root))).checkpoint(eager=True)


def itemsets_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets exported as one CSV file with comma-joined labels, read back."""
    out = work_dir(spark, "itemsets-csv")
    itemsets = bk.frequent_itemsets(_written_baskets(spark, root), 0.001)
    write_single_csv(itemsets.select("id", joined("items").alias("items"), "freq"), out, ["id"])
    return read_csv_text(spark, out, ["id", "items", "freq"])


def rules_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Association rules exported as one CSV file with comma-joined lists, read back."""
    out = work_dir(spark, "rules-csv")
    rules = bk.association_rules(_written_baskets(spark, root), 0.001, 0.0)
    flat = rules.select("id", joined("antecedent").alias("antecedent"),
                        joined("consequent").alias("consequent"), "confidence", "lift")
    write_single_csv(flat, out, ["id"])
    back = read_csv_text(spark, out, ["id", "antecedent", "consequent", "confidence", "lift"])
    return back.select("id", "antecedent", "consequent",
                       F.col("confidence").cast("double"), F.col("lift").cast("double"))


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three sales reports from uploaded CSV files."""
    return jobs.sales_report_job(spark, read_csv_uploads(spark, root), read_catalog(spark, root),
                                 work_dir(spark, "sales-report"))


def market_basket_job(spark: SparkSession, root: str) -> DataFrame:
    """Mine and publish itemsets and rules from uploaded CSV files."""
    return jobs.market_basket_job(spark, read_csv_uploads(spark, root),
                                  read_catalog(spark, root), work_dir(spark, "market-basket"))


def recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the recommender on uploaded workbooks and publish its lists."""
    return jobs.recommendation_job(spark, read_workbook_uploads(spark, root),
                                   work_dir(spark, "recommendation"))


def full_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish all seven result tables from landed lines in one commit."""
    return jobs.full_report_run(spark, read_receipt_lines(spark, root),
                                read_catalog(spark, root), work_dir(spark, "full-report"))


def unified_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines, CSV uploads and workbooks in one sales table."""
    return jobs.load_sales(read_receipt_lines(spark, root), read_csv_uploads(spark, root), read_workbook_uploads(spark, root),
                           read_catalog(spark, root), work_dir(spark, "sales")).read("sales")


def shop_directory_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per real shop, with its spellings brought together."""
    return jobs.load_shop_directory(read_receipt_lines(spark, root), work_dir(spark, "shops")).read("shops")


def shop_segments(spark: SparkSession, root: str) -> DataFrame:
    """Shops in four segments that sell alike, with their distance from the segment's product mix."""
    return jobs.load_shop_segments(read_receipt_lines(spark, root), work_dir(spark, "segments")).read("shop_segments")


def stock_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The latest month's lines per shop and product, next to what earlier months forecast."""
    return jobs.load_demand_forecast(read_receipt_lines(spark, root), work_dir(spark, "forecast")).read("tested")


def product_store_publish(spark: SparkSession, root: str) -> DataFrame:
    """Sales counts of all catalogued products, published to a store of ORC files and loaded back."""
    return jobs.publish_product_store(read_receipt_lines(spark, root), read_catalog(spark, root), "orc",
                                      {"path": work_dir(spark, "product-store")}, confirm_replace=True)


def incremental_receipt_load(spark: SparkSession, root: str) -> DataFrame:
    """Land all uploaded CSV files in three runs: half the files, the rest, nothing new."""
    loader = IncrementalLoader(spark, work_dir(spark, "landed"))
    uploads = read_csv_uploads(spark, root)
    half = -(-uploads.count() // 2)
    loader.load(uploads, max_files=half)
    loader.load(uploads)
    loader.load(uploads)
    return loader.read()


# SQL (DuckDB) stating the expected result, over the tables receipt_lines and product_catalog.
CSV_ROUNDTRIP_SQL = """
SELECT CAST(product_id AS VARCHAR) AS product_id, category, level1, level2, description
FROM product_catalog
"""

ITEMSETS_CSV_EXPORT_SQL = bk.FREQUENT_ITEMSETS_SQL.rstrip().replace(
    "SELECT row_number() OVER (ORDER BY freq DESC, items) - 1 AS id, items, freq FROM itemsets",
    "SELECT CAST(row_number() OVER (ORDER BY freq DESC, items) - 1 AS VARCHAR) AS id, "
    "array_to_string(items, ',') AS items, CAST(freq AS VARCHAR) AS freq FROM itemsets")

RULES_CSV_EXPORT_SQL = bk.ASSOCIATION_RULES_SQL.rstrip().replace(
    """SELECT row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) - 1 AS id,
       antecedent, consequent, confidence, lift FROM rules""",
    """SELECT CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) - 1
               AS VARCHAR) AS id,
       array_to_string(antecedent, ',') AS antecedent,
       array_to_string(consequent, ',') AS consequent, confidence, lift FROM rules""")

PRODUCT_STORE_SQL = f"""
SELECT product_id, (SELECT count(*) FROM receipt_lines l WHERE l.product_id = p.product_id) AS amount, description
FROM ({CATALOG_LOAD_SQL}) p
"""
