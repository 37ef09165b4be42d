"""Shop-product counts, ratings and the seeded split."""

import hashlib

from pyspark.sql import functions as F

from receipt_samples import line
from tillroll.functions.columns import shop_number
from tillroll.operators import ratings as rt
from tillroll.sources.tables import RECEIPT_LINES_SCHEMA


def test_share_ratings_match_hand_values(fixture_tables):
    lines, _ = fixture_tables
    got = {(r.shop_id, r.product_id): r.rating
           for r in rt.shop_product_ratings(lines, "share").collect()}
    assert got == {(1, 1): 0.5, (1, 2): 1 / 6, (1, 3): 1 / 6, (1, 4): 1 / 6,
                   (2, 1): 0.25, (2, 3): 0.5, (2, 9): 0.25}


def test_mean_ratings_average_one_and_keep_order(fixture_tables):
    lines, _ = fixture_tables
    mean = rt.shop_product_ratings(lines, "mean")
    per_shop = mean.groupBy("shop_id").agg(F.avg("rating").alias("m")).collect()
    assert all(abs(r.m - 1) < 1e-12 for r in per_shop)
    shares = {(r.shop_id, r.product_id): r.rating
              for r in rt.shop_product_ratings(lines, "share").collect()}
    means = {(r.shop_id, r.product_id): r.rating for r in mean.collect()}
    for (s, p), v in shares.items():
        for (s2, p2), v2 in shares.items():
            if s == s2 and v < v2:
                assert means[(s, p)] < means[(s2, p2)]


def test_shop_numbers_merge_spellings(spark):
    df = spark.createDataFrame([("Market 2 X",), ("Market 0002 Annex",), ("Depot",), (None,),
                                ("Shop 99999999999",), ("Shop1",), ("Shop01",)], "shop string")
    got = [r.n for r in df.select(shop_number("shop").alias("n")).collect()]
    assert got == [2, 2, None, None, None, 1, 1]


def test_counts_and_totals(fixture_tables):
    lines, _ = fixture_tables
    counts = rt.shop_product_counts(lines)
    assert counts.agg(F.sum("count")).first()[0] == 11
    totals = {r.shop: r.total for r in rt.shop_totals(counts).collect()}
    assert totals == {"Shop1": 6, "Shop2": 4, "Depot": 1}


def test_split_is_md5_bucket_and_partition_free(spark, fixture_tables):
    lines, _ = fixture_tables
    ratings = rt.shop_product_ratings(lines, "share")
    split = rt.ratings_split(ratings, 0.85, 42)
    for r in split.collect():
        digest = hashlib.md5(f"{r.shop_id}|{r.product_id}|42".encode()).hexdigest()
        bucket = int(digest[:8], 16) % 100
        assert r.fold == ("train" if bucket < 85 else "test")
    again = rt.ratings_split(ratings.repartition(5), 0.85, 42)
    assert sorted(split.collect()) == sorted(again.collect())
    assert split.count() == ratings.count()


def test_label_ids_flag_collisions(spark):
    lines = spark.createDataFrame([line("Shop1", "a", "8:00", 1), line("Shop01", "b", "8:00", 1),
                                   line("Depot", "c", "8:00", 1), line("Shop2", "d", "8:00", 1)],
                                  RECEIPT_LINES_SCHEMA)
    got = {r.shop: (r.shop_id, r.collides) for r in rt.shop_label_ids(lines).collect()}
    assert got == {"Shop1": (1, True), "Shop01": (1, True), "Depot": (None, False),
                   "Shop2": (2, False)}
