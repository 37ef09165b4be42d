"""Baskets, itemsets, rules and pair counts against brute-force versions."""

import itertools
import math
import random

from pyspark.sql import functions as F

from receipt_samples import COLA, line
from tillroll.operators import baskets as bk
from tillroll.operators.catalog import catalog_load
from tillroll.sources.tables import RECEIPT_LINES_SCHEMA


def _brute_itemsets(baskets, need):
    counts = {}
    for items in baskets:
        for k in range(1, len(items) + 1):
            for sub in itertools.combinations(sorted(items), k):
                counts[sub] = counts.get(sub, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}


def test_fixture_baskets(fixture_tables):
    lines, catalog = fixture_tables
    got = {r.receipt_no: r.items for r in bk.baskets(lines, catalog_load(catalog)).collect()}
    assert got == {"r1": [COLA, "Roll"], "r2": [COLA, "Crisps"], "r3": [COLA, "Roll"],
                   "r5": [], "r6": ["Crisps"]}


def test_fixture_itemsets_and_rules(fixture_tables):
    lines, catalog = fixture_tables
    held = bk.baskets(lines, catalog_load(catalog))
    itemsets, rules = bk.mine(held, 0.4, 0.0)
    got = [(r.id, tuple(r.items), r.freq) for r in itemsets.orderBy("id").collect()]
    assert got == [(0, (COLA,), 3), (1, (COLA, "Roll"), 2), (2, ("Crisps",), 2),
                   (3, ("Roll",), 2)]
    got_rules = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift)
                 for r in rules.collect()}
    assert set(got_rules) == {(("Roll",), (COLA,)), ((COLA,), ("Roll",))}
    assert math.isclose(got_rules[(("Roll",), (COLA,))][0], 1.0)
    assert math.isclose(got_rules[(("Roll",), (COLA,))][1], 5 / 3)
    assert math.isclose(got_rules[((COLA,), ("Roll",))][0], 2 / 3)
    assert math.isclose(got_rules[((COLA,), ("Roll",))][1], 5 / 3)


def test_itemsets_match_brute_force(spark):
    # Made-up random baskets, some labels with spaces, commas and non-ASCII letters.
    rng = random.Random(7)
    labels = ["a", "b", "c", "d", "e", "Ä", "a b", "z,1"]
    baskets = [sorted(set(rng.sample(labels, rng.randint(0, 5)))) for _ in range(120)]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)],
                               "receipt_no string, items array<string>")
    itemsets, rules = bk.mine(df, 0.05, 0.0)
    need = math.ceil(0.05 * len(baskets))
    expected = _brute_itemsets(baskets, need)
    got = {tuple(r.items): r.freq for r in itemsets.collect()}
    assert got == expected
    ids = sorted(r.id for r in itemsets.collect())
    assert ids == list(range(len(expected)))
    ordered = [(r.freq, r.items) for r in itemsets.orderBy("id").collect()]
    assert ordered == sorted(ordered, key=lambda t: (-t[0], t[1]))
    # a set of k labels gives k rules at confidence 0
    n_rules = sum(len(s) for s in expected if len(s) >= 2)
    assert rules.count() == n_rules
    for r in rules.collect():
        whole = tuple(sorted(r.antecedent + r.consequent))
        conf = expected[whole] / expected[tuple(r.antecedent)]
        assert math.isclose(r.confidence, conf)
        assert math.isclose(r.lift, conf / (expected[tuple(r.consequent)] / len(baskets)))


def test_exact_min_count_at_integer_boundary(spark):
    # 0.001 * 3000 is 3.0000000000000004 in floating point; the count needed is 3.
    assert bk.min_count(0.001, 3000) == 3
    assert bk.min_count(0.001, 14743) == 15


def test_pair_counts_match_brute_force_with_chunked_receipts(spark):
    # Made-up receipts; the first is large enough to be cut into chunks.
    rng = random.Random(3)
    rows, receipts = [], {}
    for r in range(40):
        size = 30 if r == 0 else rng.randint(1, 6)
        prods = [rng.randint(1, 40) for _ in range(size)]
        receipts[f"r{r}"] = set(prods)
        rows += [line("S", f"r{r}", "8:00", p) for p in prods]
    rows.append(line("S", None, "8:00", 1))
    lines = spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA)
    expected = {}
    for prods in receipts.values():
        for a, b in itertools.combinations(sorted(prods), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    expected = {k: v for k, v in expected.items() if v >= 2}
    for block in (4, 256):
        got = {(r.product_a, r.product_b): r.receipts
               for r in bk.product_pair_counts(lines, 2, block=block).collect()}
        assert got == expected


def test_rule_matches(spark):
    held = spark.createDataFrame([("r1", ["a"]), ("r2", ["a", "b"]), ("r3", ["a", "c"]),
                                  ("r4", ["a", "b", "c"]), ("r5", [])],
                                 "receipt_no string, items array<string>")
    _, rules = bk.mine(held, 0.2, 0.0)
    got = {(r.receipt_no, r.item): (round(r.confidence, 6), r.rules)
           for r in bk.basket_rule_matches(held, rules, 0.3).collect()}
    # a -> b and a -> c have confidence 2/4; b -> c, c -> b, {a,b} -> c and
    # {a,c} -> b have 1/2, so r2 gets c from three rules and r3 gets b from three.
    assert got == {("r1", "b"): (0.5, 1), ("r1", "c"): (0.5, 1),
                   ("r2", "c"): (0.5, 3), ("r3", "b"): (0.5, 3)}


def test_shop_itemsets_use_each_shops_threshold(spark, fixture_tables):
    _, catalog = fixture_tables
    rows = [line("Big", f"b{i}", "8:00", p) for i in range(50) for p in (1, 3)]
    rows += [line("Big", f"c{i}", "8:00", 4) for i in range(50)]
    rows += [line("Tiny", "t1", "8:00", 3), line("Tiny", "t1", "8:00", 4)]
    lines = spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA)
    got = {(r.shop, tuple(r.items)): r.freq
           for r in bk.shop_frequent_itemsets(lines, catalog_load(catalog), 0.3).collect()}
    assert got == {("Big", (COLA,)): 50, ("Big", ("Roll",)): 50, ("Big", (COLA, "Roll")): 50,
                   ("Big", ("Crisps",)): 50, ("Tiny", ("Crisps",)): 1, ("Tiny", ("Roll",)): 1,
                   ("Tiny", ("Crisps", "Roll")): 1}


def test_equal_baskets_are_mined_once(spark, monkeypatch):
    # 3,001 made-up baskets, of which only five differ. The rows that grow are counted.
    kinds = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["a", "b"]), (2, ["b", "c"]), (3, [])], "kind int, items array<string>")
    held = (spark.range(3000).selectExpr("id % 4 AS kind").join(kinds, "kind").select("items")
            .union(spark.createDataFrame([(["b", "c", "rare"],)], "items array<string>")).checkpoint())
    frames = type(held)
    grown, write = [], frames.checkpoint

    def counted(df, *args, **options):
        written = write(df, *args, **options)
        if "rest" in written.columns:
            grown.append(written.count())
        return written

    monkeypatch.setattr(frames, "checkpoint", counted)
    itemsets, n = bk.mine_itemsets(held, 0.01)
    baskets = [r.items for r in held.collect()]
    assert {tuple(r.items): r.freq for r in itemsets.collect()} == _brute_itemsets(baskets, math.ceil(0.01 * n))
    assert grown and max(grown) <= 8


def test_sets_grow_only_in_baskets_that_can_hold_a_longer_one(spark, monkeypatch):
    # 200 made-up baskets: "a" is frequent with each other label, and no two of those are together.
    rng = random.Random(3)
    baskets = [["a", *sorted(rng.sample([f"x{i:02}" for i in range(30)], 6))] for _ in range(200)]
    held = spark.createDataFrame([(b,) for b in baskets], "items array<string>").checkpoint()
    frames = type(held)
    grown, write = [], frames.checkpoint

    def counted(df, *args, **options):
        written = write(df, *args, **options)
        if "rest" in written.columns:
            grown.append(written.count())
        return written

    monkeypatch.setattr(frames, "checkpoint", counted)
    itemsets, _ = bk.mine_itemsets(held, 0.1)
    expected = _brute_itemsets(baskets, 20)
    assert {tuple(r.items): r.freq for r in itemsets.collect()} == expected
    assert len(expected) == 61
    assert grown and max(grown) <= len(baskets)


def test_itemsets_are_the_same_where_sets_are_too_many_to_share(spark, monkeypatch):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(0, 6))) for _ in range(150)]
    held = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    monkeypatch.setattr(bk, "BROADCAST_SETS", 0)
    itemsets, _ = bk.mine_itemsets(held, 0.05)
    assert {tuple(r.items): r.freq for r in itemsets.collect()} == _brute_itemsets(baskets, 8)


def test_basket_size_distribution_laws(fixture_tables):
    lines, _ = fixture_tables
    dist = bk.basket_size_distribution(lines)
    assert dist.agg(F.sum("lines")).first()[0] == lines.count()
    assert dist.agg(F.sum("receipts")).first()[0] == lines.select("receipt_no").distinct().count()
