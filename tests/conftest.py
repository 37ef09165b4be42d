import os
import tempfile

import pytest
from receipt_samples import COLA, line

from tillroll.sources.tables import CATALOG_SCHEMA, RECEIPT_LINES_SCHEMA


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tests-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tests-run-")


@pytest.fixture()
def fixture_tables(spark):
    """The small hand-computed receipt fixture (shops, receipts and labels are made up)."""
    catalog = spark.createDataFrame([
        (1, "Drinks", "Drinks / Soft", "Drinks / Soft / Cola", COLA),
        (2, "Drinks", "Drinks / Soft", "Drinks / Soft / Cola", COLA),
        (3, "Bakery", "Bakery / Bread", "Bakery / Bread / Rolls", "Roll"),
        (4, "Snacks", "Snacks / Salty", "Snacks / Salty / Crisps", "Crisps"),
        (5, "Dairy", None, None, None),
    ], CATALOG_SCHEMA)
    lines = spark.createDataFrame([
        line("Shop1", "r1", "7:05", 1),
        line("Shop1", "r1", "7:05", 2),
        line("Shop1", "r1", "7:05", 3),
        line("Shop1", "r2", "7:40", 1),
        line("Shop1", "r2", "7:40", 1),
        line("Shop1", "r2", "7:40", 4),
        line("Shop2", "r3", "19:10", 1),
        line("Shop2", "r3", "19:10", 3),
        line("Shop2", "r1", "19:30", 3),
        line("Shop2", "r4", "19:45", 9),
        line(None, "r5", None, 5),
        line("Depot", "r6", "07:15", 4),
    ], RECEIPT_LINES_SCHEMA)
    return lines, catalog
