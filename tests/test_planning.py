"""Shop segments and demand forecasts, on made-up sales and on the receipt tables."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from receipt_samples import line

from tillroll.operators import segments
from tillroll.operators.forecast import demand_signals, forecast_month
from tillroll.plans import jobs, shops
from tillroll.sources.tables import RECEIPT_LINES_SCHEMA, read_receipt_lines


def sold(spark, rows):
    """Lines of (shop, product, month, how many)."""
    return spark.createDataFrame([line(shop, "r", "7:05", product, month=month) for shop, product, month, n in rows for _ in range(n)],
                                 RECEIPT_LINES_SCHEMA)


def best_grouping(mixes, k, tries=200):
    """The smallest sum of squared distances that many random starts reach."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(tries):
        centres = mixes[rng.choice(len(mixes), k, replace=False)]
        for _ in range(30):
            gaps = ((mixes[:, None] - centres) ** 2).sum(2)
            own = gaps.argmin(1)
            centres = np.array([mixes[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
        costs.append(gaps.min(1).sum())
    return min(costs)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_no_shop_lies_nearer_to_another_segment(spark, data_dir, scratch, size):
    root = f"{data_dir}/{size}"
    store = jobs.load_shop_segments(read_receipt_lines(spark, root), scratch)
    found = store.read("shop_segments").toPandas().set_index("shop_id")
    mixes = shops.shop_product_ratings(spark, root).toPandas().pivot(index="shop_id", columns="product_id", values="rating").fillna(0)
    centres = mixes.groupby(found["segment"]).mean()
    published = store.read("segment_mixes").toPandas().pivot(index="segment", columns="product_id", values="share").fillna(0)
    assert np.allclose(centres, published[centres.columns])
    gaps = np.sqrt(((mixes.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(2))
    own = gaps[np.arange(len(mixes)), found["segment"].loc[mixes.index] - 1]
    assert list(centres.index) == [1, 2, 3, 4]
    assert np.allclose(own, found["distance"].loc[mixes.index])
    assert (own <= gaps.min(1) * (1 + 1e-6)).all()
    assert (own ** 2).sum() <= 1.1 * best_grouping(mixes.to_numpy(), 4)
    ranked = found.reset_index().groupby("segment")["shop_id"].agg(["count", "min"])
    assert sorted(zip(-ranked["count"], ranked["min"], strict=True)) == list(zip(-ranked["count"], ranked["min"], strict=True))


def test_equal_mixes_share_a_segment_and_size_plays_no_part(spark, scratch):
    lines = sold(spark, [("S1", 1, "2025-01", 1), ("S1", 2, "2025-01", 2), ("S2", 1, "2025-01", 3), ("S2", 2, "2025-01", 6),
                         ("S3", 2, "2025-01", 1), ("S4", 9, None, 5), ("none", 7, "2025-01", 1), ("S5", None, "2025-01", 1)])
    found = jobs.load_shop_segments(lines, f"{scratch}/a").read("shop_segments")
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0.0), (2, 1, 0.0), (3, 2, 0.0), (4, 3, 0.0)}
    two = {r.shop_id: r for r in jobs.load_shop_segments(lines, f"{scratch}/b", k=2).read("shop_segments").collect()}
    assert {i: r.segment for i, r in two.items()} == {1: 1, 2: 1, 3: 1, 4: 2}
    assert two[3].distance == pytest.approx((2 * (2 / 9) ** 2) ** 0.5)
    assert jobs.load_shop_segments(lines.limit(0), f"{scratch}/c").read("shop_segments").count() == 0


def test_centres_stay_short_with_many_products(spark, monkeypatch):
    widths = []

    class Measured(KMeans):
        def fit(self, points):
            widths.append(points.first().features.size)
            return super().fit(points)

    monkeypatch.setattr(segments, "KMeans", Measured)
    # Six made-up shops of two kinds: each sells 1,000 products of its own and 2,000 that its kind shares.
    rows = [(shop, p, 1 / 3000) for shop in range(6) for p in [*range(shop * 1000, shop * 1000 + 1000),
                                                               *range(10_000 + shop % 2 * 2000, 12_000 + shop % 2 * 2000)]]
    ratings = spark.createDataFrame(rows, "shop_id int, product_id long, rating double")
    found = {r.shop_id: r.segment for r in segments.segment_shops(ratings, 2, fits=2).collect()}
    assert found == {0: 1, 2: 1, 4: 1, 1: 2, 3: 2, 5: 2}
    assert max(widths) <= 2048


def test_forecast_learns_from_earlier_months_only(spark, data_dir):
    lines = read_receipt_lines(spark, f"{data_dir}/sf0.01")
    signals = demand_signals(lines)
    found = forecast_month(signals, signals.last).toPandas()
    error = {g: ((found[g] - found["actual"]) ** 2).sum() for g in ("forecast", "baseline")}
    assert error["forecast"] <= 1.05 * error["baseline"]
    assert (found["forecast"] >= 0).all() and np.isfinite(found["forecast"]).all()
    fewer = demand_signals(lines.where("year_month not in ('2026-12', '202612') or product_id % 2 = 0"))
    again = forecast_month(fewer, fewer.last).toPandas()
    both = found.merge(again, on=["shop_id", "product_id"], suffixes=("", "_again"))
    assert len(both) == len(found) == len(again)
    assert np.allclose(both["forecast"], both["forecast_again"]) and not (both["actual"] == both["actual_again"]).all()


def test_forecast_counts_months_without_lines(spark, scratch):
    lines = sold(spark, [("S1", 1, "2025-01", 2), ("S1", 1, "202504", 4), ("S1", 1, "2025-05", 3), ("S2", 1, "2025-05", 9),
                         ("S2", 2, "2025-04", 1), ("S1", 1, "2025-13", 5), ("S1", None, "2025-06", 1), ("none", 1, "2025-07", 1)])
    store = jobs.load_demand_forecast(lines, f"{scratch}/a")
    assert {tuple(r)[:4] for r in store.read("tested").collect()} == {(1, 1, 3, 1.5), (2, 2, 0, 0.25)}
    assert {(r.shop_id, r.product_id, r.month) for r in store.read("next_month").collect()} == {
        (1, 1, "2025-06"), (2, 1, "2025-06"), (2, 2, "2025-06")}
    errors = store.read("errors").first()
    assert (errors.month, errors.pairs) == ("2025-05", 2)
    assert errors.baseline_rmse == pytest.approx(((1.5 ** 2 + 0.25 ** 2) / 2) ** 0.5)


@pytest.mark.parametrize("rows", [[], [("S1", 1, "2025-01", 2)], [("S1", 1, "2025-01", 2), ("S1", 1, "2025-02", 1)]])
def test_forecast_of_short_histories(spark, scratch, rows):
    found = jobs.load_demand_forecast(sold(spark, rows), scratch).read("tested").collect()
    assert [tuple(r) for r in found] == ([(1, 1, 1, 2.0, 2.0)] if len(rows) == 2 else [])
