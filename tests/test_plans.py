"""Plan shape: filters and columns reach the scan, no Python in relational plans."""

from tillroll.operators import baskets as bk
from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_load
from tillroll.sources.tables import read_catalog, read_receipt_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shop_filter_and_columns_are_pushed_to_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = rp.top_products_for_shop(read_receipt_lines(spark, root),
                                  catalog_load(read_catalog(spark, root)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(shop), EqualTo(shop,Market 1 Rynek Główny)" in plan
    assert "ReadSchema: struct<shop:string,product_id:bigint>" in plan


def test_relational_queries_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = read_receipt_lines(spark, root)
    products = catalog_load(read_catalog(spark, root))
    for df in (rp.top_products(lines, products), rp.busiest_hours(lines),
               rp.top_categories(lines, products), bk.baskets(lines, products),
               bk.product_pair_counts(lines), rp.top_products_per_shop(lines, products)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_group_top_n_limits_before_the_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = rp.top_products_per_shop(read_receipt_lines(spark, root),
                                  catalog_load(read_catalog(spark, root)))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
