"""Approximate summaries against exact answers and their stated error bounds."""

from pyspark.sql import functions as F

from tillroll.functions.columns import shop_number
from tillroll.operators import approx as ap
from tillroll.sources.tables import read_receipt_lines


def test_distinct_receipts_within_five_percent(spark, data_dir):
    lines = read_receipt_lines(spark, f"{data_dir}/sf0.01")
    exact = {r.shop: r.n for r in lines.where(F.col("shop").isNotNull()).groupBy("shop")
             .agg(F.count_distinct("receipt_no").alias("n")).collect()}
    approx = {r.shop: r.receipts for r in ap.approx_distinct_receipts_per_shop(lines).collect()}
    assert set(approx) == set(exact)
    for shop, n in exact.items():
        assert abs(approx[shop] - n) <= 0.05 * n


def test_heavy_hitters(spark, data_dir):
    lines = read_receipt_lines(spark, f"{data_dir}/sf0.01")
    known = lines.where(F.col("product_id").isNotNull())
    n = known.count()
    exact = {r.product_id: r.c for r in known.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r.lines for r in ap.approx_product_counts(lines, 0.01, 0.001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= (0.01 - 0.001) * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def _rank_ok(values, q, v, tol):
    values = sorted(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * len(values)
    return v in values and lo - tol <= target <= hi + tol


def test_basket_size_quantiles_within_rank_error(spark, data_dir):
    lines = read_receipt_lines(spark, f"{data_dir}/sf0.01")
    sizes = [r.c for r in lines.groupBy("receipt_no").agg(F.count(F.lit(1)).alias("c")).collect()]
    for r in ap.approx_basket_size_quantiles(lines).collect():
        assert _rank_ok(sizes, r.quantile, r.size, 0.01 * len(sizes))


def test_net_value_quantiles_within_rank_error(spark, data_dir):
    lines = read_receipt_lines(spark, f"{data_dir}/sf0.01")
    kept = (lines.select(shop_number("shop").alias("shop_id"), "net_value")
            .where(F.col("shop_id").isNotNull() & (F.col("net_value") > 0)))
    values = {}
    for r in kept.collect():
        values.setdefault(r.shop_id, []).append(r.net_value)
    got = ap.approx_net_value_quantiles(lines).collect()
    assert {r.shop_id for r in got} == set(values)
    for r in got:
        vals = values[r.shop_id]
        assert _rank_ok(vals, r.quantile, r.net_value, 0.01 * len(vals))
