"""Results stay exact when one shop, one receipt and one product each hold a third of the lines."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from receipt_samples import line
from tillroll.operators import baskets as bk
from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_load
from tillroll.sources.tables import CATALOG_SCHEMA, RECEIPT_LINES_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up lines: shop 'Hot 1', receipt 'R0' and product 1 each carry a third."""
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        part = i % 3
        shop = "Hot 1" if part == 0 else f"Shop {rng.randint(2, 30)}"
        receipt = "R0" if part == 1 else f"r{rng.randint(1, 600)}"
        product = 1 if part == 2 else rng.randint(2, 120)
        rows.append(line(shop, receipt, f"{rng.randint(6, 21)}:{rng.randint(10, 59)}", product))
    catalog = spark.createDataFrame(
        [(p, f"C{p % 5}", None, None, f"L{p % 40}") for p in range(1, 121)], CATALOG_SCHEMA)
    return rows, spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA).repartition(6), catalog


def test_top_products_per_shop_under_skew(skewed):
    rows, lines, catalog = skewed
    counts = Counter((r[0], r[3]) for r in rows)
    expected = {}
    for shop in {r[0] for r in rows}:
        ranked = sorted(((-c, p) for (s, p), c in counts.items() if s == shop))[:10]
        expected[shop] = [p for _, p in ranked]
    got = defaultdict(list)
    for r in rp.top_products_per_shop(lines, catalog_load(catalog)).orderBy("shop", "rank") \
            .collect():
        got[r.shop].append(r.product_id)
    assert dict(got) == expected


def test_pairs_of_the_hot_receipt_are_exact(skewed):
    rows, lines, _ = skewed
    per_receipt = defaultdict(set)
    for r in rows:
        per_receipt[r[1]].add(r[3])
    expected = Counter()
    for prods in per_receipt.values():
        expected.update(itertools.combinations(sorted(prods), 2))
    expected = {k: v for k, v in expected.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.receipts
           for r in bk.product_pair_counts(lines, 2, block=8).collect()}
    assert got == expected


@pytest.fixture()
def joins_by_shuffle(spark):
    """No join broadcasts a table, and small partitions stay apart."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def most_in_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
