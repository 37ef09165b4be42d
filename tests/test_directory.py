"""Which labels name one shop, on made-up labels, and shops with a similar mix."""

import numpy as np
from receipt_samples import line

from tillroll.operators.directory import shop_directory, shop_labels
from tillroll.operators.similarity import similar_shops
from tillroll.sources.tables import RECEIPT_LINES_SCHEMA


def test_spellings_meet_and_shared_numbers_stay_apart(spark):
    counts = {"  MARKET 007": 1, "Market 7": 2, "market \t7 ": 2, "Market 2 Riverside": 1, "Market 0002 Annex": 1,
              "Depot": 1, "Depot 000": 1, "DEPOT 0": 1, "": 1, "Kiosk 99999999999": 1, None: 4}
    lines = spark.createDataFrame([line(shop, "r", "7:05", 1) for shop, n in counts.items() for _ in range(n)], RECEIPT_LINES_SCHEMA)
    found = {tuple(r) for r in shop_directory(shop_labels(lines)).collect()}
    assert found == {("Market 7", 7, 3, 5, False), ("Market 2 Riverside", 2, 1, 1, True), ("Market 0002 Annex", 2, 1, 1, True),
                     ("Depot", None, 1, 1, False), ("DEPOT 0", 0, 2, 2, False), ("", None, 1, 1, False),
                     ("Kiosk 99999999999", None, 1, 1, False)}


def test_similarity_ignores_size_and_lists_no_shop_without_a_shared_product(spark):
    sold = {"S1": [1, 2, 2], "S2": [1, 2, 2] * 3, "S3": [1], "S4": [9], "none": [1, 2]}
    lines = spark.createDataFrame([line(s, "r", "7:05", p) for s, products in sold.items() for p in products], RECEIPT_LINES_SCHEMA)
    expected = {(1, 1, 2, 1.0), (1, 2, 3, 0.447214), (2, 1, 1, 1.0), (2, 2, 3, 0.447214), (3, 1, 1, 0.447214), (3, 2, 2, 0.447214)}
    for block in (1, 256):
        assert {tuple(r) for r in similar_shops(lines, block=block).collect()} == expected
    assert {tuple(r) for r in similar_shops(lines, k=1).collect()} == {r for r in expected if r[1] == 1}


def most_joined(plan):
    """The most rows that a join of an executed plan has made."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return most_joined(plan.executedPlan())
    if "QueryStage" in name:
        return most_joined(plan.plan())
    made = plan.metrics().apply("numOutputRows").value() if "Join" in name else 0
    return max([made, *(most_joined(plan.children().apply(i)) for i in range(plan.children().size()))])


def test_shops_meet_in_blocks_and_not_once_per_shared_product(spark):
    # 60 made-up shops sell the same 40 products, and each shares one more with the next shop.
    counts = np.zeros((60, 100))
    for s in range(60):
        counts[s, :40] = [s * p % 3 + 1 for p in range(40)]
        counts[s, [40 + s, 40 + (s + 1) % 60]] = s % 5 + 1
    lines = spark.createDataFrame([line(f"S{s}", "r", "7:05", int(p)) for s, p in zip(*np.nonzero(counts), strict=True)
                                   for _ in range(int(counts[s, p]))], RECEIPT_LINES_SCHEMA)
    lengths = np.sqrt((counts ** 2).sum(1))
    cosines = np.round(counts @ counts.T / np.outer(lengths, lengths), 6)
    expected = {(s, rank, other, cosines[s, other]) for s in range(60)
                for rank, other in enumerate(sorted(set(range(60)) - {s}, key=lambda o: (-cosines[s, o], o))[:10], 1)}
    for block in (20, 256):
        found = similar_shops(lines, block=block)
        assert {tuple(r) for r in found.collect()} == expected
        assert most_joined(found._jdf.queryExecution().executedPlan()) <= 60 * 60
