"""Sales reports on the hand-computed fixture and on edge cases."""

from pyspark.sql import functions as F

from receipt_samples import COLA, line
from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_conflicts, catalog_load
from tillroll.sources.tables import CATALOG_SCHEMA, RECEIPT_LINES_SCHEMA


def _pairs(df, a, b):
    return {r[a]: r[b] for r in df.collect()}


def test_top_products_counts_catalogued_lines(fixture_tables):
    lines, catalog = fixture_tables
    top = rp.top_products(lines, catalog_load(catalog))
    assert [(r.product_id, r.amount) for r in top.collect()] == [
        (1, 4), (3, 3), (4, 2), (2, 1), (5, 1)]
    assert _pairs(top, "product_id", "description")[5] is None


def test_top_products_ties_break_on_smaller_id(spark):
    catalog = spark.createDataFrame([(i, "C", None, None, f"p{i}") for i in range(1, 6)],
                                    CATALOG_SCHEMA)
    lines = spark.createDataFrame([line("S1", "r", "8:00", p) for p in (5, 4, 3, 2, 1, 5)],
                                  RECEIPT_LINES_SCHEMA)
    top = rp.top_products(lines, catalog_load(catalog), n=3)
    assert [r.product_id for r in top.collect()] == [5, 1, 2]


def test_duplicated_catalog_key_counts_once(spark):
    catalog = spark.createDataFrame([
        (1, "Drinks", None, None, "Cola"), (1, "Drinks", None, None, "Cola"),
        (1, "Aaa", None, None, "Other"), (2, None, None, None, "Water")], CATALOG_SCHEMA)
    lines = spark.createDataFrame([line("S1", "r", "8:00", 1)] * 3 + [line("S1", "r", "8:00", 2)],
                                  RECEIPT_LINES_SCHEMA)
    products = catalog_load(catalog)
    kept = {r.product_id: r for r in products.collect()}
    assert kept[1].category == "Aaa" and kept[1].listings == 3
    top = rp.top_products(lines, products)
    assert [(r.product_id, r.amount, r.description) for r in top.collect()] == [
        (1, 3, "Other"), (2, 1, "Water")]
    conflicts = catalog_conflicts(catalog).collect()
    assert [(r.product_id, r.listings, r.variants) for r in conflicts] == [(1, 3, 2)]


def test_busiest_hours_keeps_written_hours(fixture_tables):
    lines, _ = fixture_tables
    hours = _pairs(rp.busiest_hours(lines), "hour", "amount")
    assert hours == {"7": 6, "19": 4, "07": 1, None: 1}


def test_top_categories_ranks_by_best_product(fixture_tables):
    lines, catalog = fixture_tables
    cats = [r.category for r in rp.top_categories(lines, catalog_load(catalog)).collect()]
    assert cats == ["Drinks", "Bakery", "Snacks"]


def test_top_categories_fewer_than_n(spark):
    catalog = spark.createDataFrame([(1, "A", None, None, "x"), (2, "A", None, None, "y"),
                                     (3, None, None, None, "z")], CATALOG_SCHEMA)
    lines = spark.createDataFrame([line("S", "r", "8:00", p) for p in (1, 2, 3, 3)],
                                  RECEIPT_LINES_SCHEMA)
    assert [r.category for r in rp.top_categories(lines, catalog_load(catalog)).collect()] == ["A"]


def test_top_products_per_shop_matches_single_shop(fixture_tables):
    lines, catalog = fixture_tables
    products = catalog_load(catalog)
    per_shop = rp.top_products_per_shop(lines, products).where(F.col("shop") == "Shop1")
    single = rp.top_products_for_shop(lines, products, "Shop1")
    assert [(r.product_id, r.amount) for r in per_shop.orderBy("rank").collect()] == \
        [(r.product_id, r.amount) for r in single.collect()]


def test_unknown_shop_gives_no_rows(fixture_tables):
    lines, catalog = fixture_tables
    assert rp.top_products_for_shop(lines, catalog_load(catalog), "shop1").count() == 0


def test_hierarchy_rollup_sums_at_every_depth(fixture_tables):
    lines, catalog = fixture_tables
    rolled = rp.category_hierarchy_rollup(lines, catalog_load(catalog))
    totals = {r.depth: r.s for r in rolled.groupBy("depth").agg(F.sum("lines").alias("s"))
              .collect()}
    assert set(totals) == {0, 1, 2, 3, 4} and len(set(totals.values())) == 1
    assert totals[0] == 11
    # Product 5 has null levels below its category: a real group value at depth 4.
    depth4 = rolled.where((F.col("depth") == 4) & (F.col("category") == "Dairy")).collect()
    assert [(r.level1, r.description, r.lines) for r in depth4] == [(None, None, 1)]


def test_empty_lines_give_empty_reports(spark, fixture_tables):
    _, catalog = fixture_tables
    empty = spark.createDataFrame([], RECEIPT_LINES_SCHEMA)
    products = catalog_load(catalog)
    assert rp.top_products(empty, products).count() == 0
    assert rp.busiest_hours(empty).count() == 0
    assert rp.top_categories(empty, products).count() == 0


def test_reports_do_not_depend_on_partitioning(fixture_tables):
    lines, catalog = fixture_tables
    products = catalog_load(catalog)
    a = rp.top_products(lines, products).collect()
    b = rp.top_products(lines.repartition(7).orderBy(F.rand(3)), products).collect()
    assert a == b


def test_label_with_comma_kept(fixture_tables):
    lines, catalog = fixture_tables
    top = rp.top_products(lines, catalog_load(catalog))
    assert _pairs(top, "product_id", "description")[1] == COLA


def test_busiest_hours_from_timestamps(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 7, 5),), (dt.datetime(2025, 1, 1, 7, 59),),
                                (None,)], "receipt_time timestamp_ntz")
    assert {r.hour: r.amount for r in rp.busiest_hours(df).collect()} == {"7": 2, None: 1}


def test_seasonality_shares_add_up_per_year(spark):
    rows = [line("Shop 7", "a", "7:00", 1, month="2025-01"), line("shop 007", "b", "7:00", None, month="202501"),
            line("Shop 7", "c", "7:00", 1, month="2025-03"), line("Shop 7", "d", "7:00", 1, month="2026-01"),
            line("Depot", "e", "7:00", 1), line("Shop 8", "f", "7:00", 1, month="2025-13")]
    found = rp.shop_month_seasonality(spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(7, "2025-01", 2, 2 / 3), (7, "2025-03", 1, 1 / 3), (7, "2026-01", 1, 1.0)]
