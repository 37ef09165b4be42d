"""Publishing jobs from raw uploads, sampled itemsets and the recommender grid."""

import glob

from pyspark.sql import functions as F

from tillroll.operators import baskets as bk
from tillroll.operators.catalog import catalog_load
from tillroll.plans import jobs, recommend
from tillroll.sources.sinks import KeyedStore
from tillroll.sources.tables import  read_workbook_uploads


def _rows(df):
    return sorted(map(str, df.collect()))


def test_recommendation_job_counts_train_shops_and_products(spark, data_dir, scratch):
    out = f"{scratch}/recs"
    summary = {r.table_name: r.row_count for r in jobs.recommendation_job(
        spark, read_workbook_uploads(spark, f"{data_dir}/sf0.01"), out).collect()}
    store = KeyedStore(spark, f"{out}/tables")
    errors = store.read("errors").first()
    assert errors.pairs >= 0 and (errors.rmse is None or errors.rmse >= 0)
    assert summary["shoprecs"] == store.read("shoprecs").count() > 0
    assert summary["itemrecs"] == store.read("itemrecs").count() > 0
    assert store.read("quarantine").count() >= 0


def test_full_sample_equals_exact_itemsets(spark, fixture_tables):
    lines, catalog = fixture_tables
    held = bk.baskets(lines, catalog_load(catalog))
    sampled = bk.sampled_frequent_itemsets(held, 1.0, 0.4)
    exact = bk.frequent_itemsets(held, 0.4)
    assert _rows(sampled.select("id", "items", "freq")) == _rows(exact)
    assert sampled.where(F.col("freq") != F.col("sample_freq")).count() == 0


def test_parameter_grid_shares_pairs_and_baseline(spark, data_dir):
    grid = recommend.als_parameter_search(spark, f"{data_dir}/sf0.001").collect()
    assert sorted((r["rank"], r.reg) for r in grid) == \
        [(k, g) for k in (5, 10, 20) for g in (0.01, 0.1, 1.0)]
    assert len({r.pairs for r in grid}) == 1 and len({r.baseline_rmse for r in grid}) == 1
    assert all(r.rmse is None or r.rmse >= 0 for r in grid)
