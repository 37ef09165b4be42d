"""Reports on a small made-up ledger, with results worked out by hand."""

from decimal import Decimal

import pytest
from receipt_samples import line

from tillroll.operators import baskets as bk
from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_load
from tillroll.sources.tables import CATALOG_SCHEMA, RECEIPT_LINES_SCHEMA


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([(1, "Drinks", None, None, "Cola"), (2, "Bakery", None, None, "Roll"),
                                  (3, None, None, None, "Bag")], CATALOG_SCHEMA)


@pytest.fixture()
def ledger(spark):
    # Made up: a repeated line, an unknown product, nulls, and times and months written wrongly.
    return spark.createDataFrame([
        line("Market 7", "r1", "7:05", 1, "4.00"), line("market 007", "r1", "07:59", 2, month="202501"),
        line("Market 7", "r1", "7:05", 1, "4.00"), line("Market 7", "r2", "24:00", 9, "2.00", "2025-1"),
        line(None, "r3", None, 9, "-3.00"), line("Depot", None, "7.05", 3, "5.00", "2025-02"),
        line("Market 8", "r4", "23:00", 2, "-1.50", "2025-02"), line("Market 8", "r4", "23:00", 1, "2.00", "2025-02"),
        line("Market 8", "r5", "23:00", None, None, "2025-02"), line("Market 8", None, "23:00", 2, "1.00", "2025-02"),
    ], RECEIPT_LINES_SCHEMA)


@pytest.fixture()
def baskets_of_four(spark):
    # Made up: two receipts with both categories, one with drinks, one without a category.
    rows = [("S 1", "a", 1), ("S 1", "a", 2), ("S 1", "b", 1), ("S 1", "b", 2), ("S 1", "b", 2),
            ("S 2", "c", 1), ("S 2", "d", 3), ("S 2", "e", 9)]
    return spark.createDataFrame([line(shop, receipt, "8:00", product) for shop, receipt, product in rows],
                                 RECEIPT_LINES_SCHEMA)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_top_products_by_month(ledger, catalog):
    assert _rows(rp.top_products_by_month(ledger, catalog_load(catalog), 2)) == {
        ("2025-01", 1, 1, 2), ("2025-01", 2, 2, 1), ("2025-02", 1, 2, 2), ("2025-02", 2, 1, 1)}


def test_category_pairs_and_sets(baskets_of_four, catalog):
    products = catalog_load(catalog)
    (pair,) = bk.category_affinity(baskets_of_four, products).collect()
    assert tuple(pair)[:4] == ("Bakery", "Drinks", 2, 0.5) and pair.lift == pytest.approx(4 / 3)
    assert _rows(bk.category_affinity(baskets_of_four, products, per_shop=True)) == {
        (1, "Bakery", "Drinks", 2, 1.0, 1.0)}
    held = bk.baskets(baskets_of_four, products, item="category")
    found = [(r.id, r["items"], r.freq) for r in bk.frequent_itemsets(held, 0.5).orderBy("id").collect()]
    assert found == [(0, ["Drinks"], 3), (1, ["Bakery"], 2), (2, ["Bakery", "Drinks"], 2)]


def test_rule_matches_by_lift(spark):
    held = spark.createDataFrame([("r1", ["a"]), ("r2", ["a", "b"]), ("r3", ["a", "b"]), ("r4", ["c"])],
                                 "receipt_no string, items array<string>")
    rules = bk.association_rules(held, 0.25, 0.0, ranked=False)
    (match,) = bk.basket_rule_matches(held, rules, 0.3, measure="lift", min_lift=1.0).collect()
    assert (match.receipt_no, match["item"], match.rules) == ("r1", "b", 1) and match.lift == pytest.approx(4 / 3)
