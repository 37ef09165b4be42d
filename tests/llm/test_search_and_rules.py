"""Top-k search, url rules, chat texts and components against brute force on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.chat import format_chats
from tillroll.llm.components import component_roots
from tillroll.llm.top_k import top_k
from tillroll.llm.url_filter import Rule, judge_urls


@pytest.mark.parametrize("shard_rows,query_rows", [(8192, 2048), (70, 9)])
def test_top_k_equals_brute_force(spark, shard_rows, query_rows):
    random = np.random.default_rng(1)
    rows = [(i, random.integers(-20, 20, 12).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]
    extra = [(0, rows[0][1]), (None, rows[1][1]), (999, None), (1000, [3]), (1020, [])]
    vectors = spark.createDataFrame(rows + extra, "vec_id long, vector array<long>")
    found = top_k(vectors.withColumn("id", F.lit("x")), F.expr("id % 20 = 0"), 7,
                  shard_rows=shard_rows, query_rows=query_rows).collect()
    full = {i: np.array((v + [0] * 12)[:12]) for i, v in [*rows, *extra[3:]]}
    expected = []
    for q in (i for i in full if i % 20 == 0):
        best = sorted((-int(v @ full[q]), i) for i, v in full.items() if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_k_of_few_rows(spark):
    schema = "vec_id long, vector array<long>"
    assert top_k(spark.createDataFrame([], schema), F.expr("id = 1"), 3).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [2 ** 19, 5])], schema)
    assert [tuple(r) for r in top_k(two, F.expr("id = 1"), 3).collect()] == [(1, 1, 2, 2 ** 19 + 10)]


def test_longest_url_rule_wins(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "deep.example.net", "/en/x"), Rule("allow", "org", "/fr/")]
    urls = {
        "http://a.example.net/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.deep.EXAMPLE.net/en/x/y#z": ("b.deep.example.net", "/en/x/y", "deep.example.net/en/x", "block"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://kennet/": ("kennet", "/", None, "allow"),
        "ftp://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "x.org/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "")],
                                  "page_id long, url string, host string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        assert tuple(r)[1:] == list(urls.values())[r.page_id]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chats: b and c are snapshots of a; d equals a; e shares only the first turn.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")]
    rows = [(k, i, *t) for k, n in (("a", 3), ("b", 2), ("c", 1), ("d", 3)) for i, t in enumerate(turns[:n])]
    rows += [("e", 0, "user", "Hi"), ("e", 1, "assistant", None), ("e", 1, "assistant", None),
             (None, 0, "user", "Hi"), ("f", None, None, "only")]
    chats = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in format_chats(chats, "<", ">").collect()}
    assert found == {"a": (3, 2, "<user\nHi><assistant\nHello><user\nBye>"),
                     "e": (2, 1, "<user\nHi><assistant\n>"), "f": (1, 1, "<\nonly>")}


def test_long_conversations_are_compared_across_blocks(spark):
    rows = [(k, i, "user", f"t{i}") for k, n in ((1, 700), (2, 600), (3, 512), (4, 1)) for i in range(n)]
    rows.append((5, 600, "user", "t600"))
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = format_chats(chats, turns_per_row=256).groupBy("conv_id").agg(F.sum("n_turns").alias("n")).collect()
    assert sorted(map(tuple, found)) == [(1, 700), (5, 1)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(400, 450)] + [(7, 7), (900, 901), (901, 900)]
    links += [(None, 3), (3, None)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert roots == {i: 1 for i in range(2, 61)} | {i: 400 for i in [*range(401, 450), 500]} | {901: 900}
