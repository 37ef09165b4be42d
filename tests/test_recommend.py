"""Recommender on planted shop clusters, checked against brute-force scoring."""

import json

import pytest
from pyspark.sql import functions as F

from receipt_samples import line
from tillroll.operators import ratings as rt
from tillroll.operators import recommend as rc
from tillroll.sources.tables import RECEIPT_LINES_SCHEMA

BIG = 5_000_000_000


@pytest.fixture(scope="module")
def planted(spark):
    """Two made-up groups of shops with opposite favourites, product ids above 32 bits."""
    rows = []
    for shop in range(1, 13):
        favourites = range(1, 9) if shop <= 6 else range(9, 17)
        for p in range(1, 17):
            n = 12 if p in favourites else 1
            rows += [line(f"Shop {shop}", f"r{shop}-{p}", "8:00", BIG + p)] * n
    lines = spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA)
    split = rt.ratings_split(rt.shop_product_ratings(lines, "mean")).checkpoint(eager=True)
    rec = rc.fit_recommender(split, rank=4, max_iter=15, reg=0.05)
    return lines, rec


def _factors(rec):
    f = {(r.kind, r.id): r.features for r in rc.factors(rec).collect()}
    shops = {i: v for (k, i), v in f.items() if k == "shop"}
    products = {i: v for (k, i), v in f.items() if k == "product"}
    return shops, products


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_factors_cover_train_ids(planted):
    _, rec = planted
    shops, products = _factors(rec)
    train = rec.train.collect()
    assert set(shops) == {r.shop_id for r in train}
    assert set(products) == {r.product_id for r in train}
    assert min(products) > 2**31


def test_predictions_are_dot_products(planted):
    _, rec = planted
    shops, products = _factors(rec)
    for r in rc.predictions(rec).collect():
        assert r.prediction == pytest.approx(_dot(shops[r.shop_id], products[r.product_id]),
                                             rel=1e-4, abs=1e-5)


def test_model_beats_mean_predictor_and_lists_differ(planted):
    _, rec = planted
    model = rc.rmse(rc.predictions(rec)).first()
    base = rc.mean_predictor_rmse(rec).first()
    assert model.pairs == base.pairs > 0
    assert model.rmse < base.rmse
    lists = {r.shop_id: [x["product_id"] for x in json.loads(r.products)]
             for r in rc.recommend_products(rec, 8).collect()}
    assert len({tuple(v) for v in lists.values()}) > 1
    hits = sum(1 for s, v in lists.items() for p in v[:4]
               if (p - BIG <= 8) == (s <= 6))
    assert hits >= 0.8 * 4 * len(lists)


def test_lists_are_sorted_and_complete(planted):
    _, rec = planted
    shops, products = _factors(rec)
    for r in rc.recommend_products(rec, 5).collect():
        recs = json.loads(r.products)
        assert len(recs) == min(5, len(products))
        scores = [x["rating"] for x in recs]
        assert scores == sorted(scores, reverse=True)
        assert len({x["product_id"] for x in recs}) == len(recs)
        best = sorted((_dot(shops[r.shop_id], v) for v in products.values()), reverse=True)
        assert scores == pytest.approx(best[:5], rel=1e-4, abs=1e-5)
    for r in rc.recommend_shops(rec, 20).collect():
        recs = json.loads(r.shops)
        assert len(recs) == len(shops)
        assert {x["shop_id"] for x in recs} == set(shops)


def test_ids_slice_matches_json(planted):
    _, rec = planted
    recs = rc.recommend_products(rec, 10)
    ids = {r.shop_id: r.ids for r in rc.recommendation_ids(recs, 2, 5).collect()}
    for r in recs.collect():
        expected = [str(x["product_id"]) for x in json.loads(r.products)][2:5]
        assert ids[r.shop_id] == ",".join(expected)
    assert all(r.ids == "" for r in rc.recommendation_ids(recs, 4, 4).collect())


@pytest.mark.parametrize("blocks", [{}, {"block_shops": 5, "block_items": 3}])
def test_excluding_owned_matches_brute_force(planted, blocks):
    lines, rec = planted
    shops, products = _factors(rec)
    # Only part of each shop's history counts as owned here, so candidates remain.
    owned = (rt.shop_id_counts(lines).where(F.col("product_id") % 3 == 0)
             .select("shop_id", "product_id"))
    owned_set = {(r.shop_id, r.product_id) for r in owned.collect()}
    got = {}
    for r in rc.recommendations_excluding_owned(rec, owned, 4, **blocks).collect():
        got.setdefault(r.shop_id, []).append((r.rank, r.product_id))
    for s, f in shops.items():
        ranked = sorted(((-_dot(f, v), p) for p, v in products.items()
                         if (s, p) not in owned_set))[:4]
        assert [p for _, p in sorted(got[s])] == [p for _, p in ranked]


def test_max_abs_score(planted):
    _, rec = planted
    shops, products = _factors(rec)
    brute = max(abs(_dot(a, b)) for a in shops.values() for b in products.values())
    assert rc.max_abs_score(rec) == pytest.approx(brute, rel=1e-4)


def test_shops_that_own_everything_get_nothing(planted):
    lines, rec = planted
    owned = rt.shop_id_counts(lines).where("shop_id != 3 or product_id % 4 = 0")
    untrained = owned.selectExpr("99 as shop_id", "product_id")
    found = rc.recommendations_excluding_owned(
        rec, owned.select("shop_id", "product_id").union(untrained), 20).collect()
    assert {r.shop_id for r in found} == {3}
    assert [r["rank"] for r in sorted(found, key=lambda r: -r.score)] == list(range(1, len(found) + 1))
    assert all((r.product_id % 4) != 0 for r in found)


def test_list_diversity_counts_ordered_lists(planted):
    _, rec = planted
    shops, products = _factors(rec)
    lists = {tuple(sorted(products, key=lambda p: -_dot(f, products[p]))[:3]) for f in shops.values()}
    assert rc.list_diversity(rec, 3) == (len(shops), len(lists))


def test_without_training_pairs_nothing_is_recommended(spark):
    rec = rc.fit_recommender(rt.ratings_split(rt.shop_product_ratings(spark.createDataFrame([], RECEIPT_LINES_SCHEMA))))
    for rows in (rc.factors(rec), rc.predictions(rec), rc.recommend_products(rec), rc.recommend_shops(rec),
                 rc.recommendations_excluding_owned(rec, rec.train)):
        assert rows.count() == 0
    assert tuple(rc.rmse(rc.predictions(rec)).first()) == (None, 0)
    assert rc.list_diversity(rec) == (0, 0) and rc.max_abs_score(rec) is None
