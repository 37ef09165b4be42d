"""Passages, url rules, chats and sections on random made-up rows, against plain versions; empty tables."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm import token_files
from tillroll.llm.chat import format_chats
from tillroll.llm.language import identify_languages, learn_languages
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.page_templates import extract_texts
from tillroll.llm.phrase_index import contamination
from tillroll.llm.token_spans import section_token_counts
from tillroll.llm.url_filter import Rule, judge_urls

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("size", [1, 3, 13])
def test_contamination_equals_comparing_every_place(spark, size):
    r = random.Random(size)
    texts = [" ".join(r.choices(["a", "B", "c-d", "é", "12", "\x00"], k=r.choice([0, 1, 5, 60]))) for _ in range(80)]
    docs, items = list(enumerate(texts[:50])), list(enumerate(texts[50:] + [None, "a"]))
    expected = set()
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, passage in items:
            test = _words(passage)
            n = min(size, len(test))
            windows = {tuple(test[k:k + n]) for k in range(len(test) - n + 1)} if n else set()
            places = [k for k in range(len(words) - n + 1) if tuple(words[k:k + n]) in windows]
            hit |= {k + j for k in places for j in range(n)}
            found |= {str(item)} if places else set()
        expected.add((i, len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    rows = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), size=size)
    assert {(x.doc_id, x.n_words, x.n_hit, tuple(x["items"]), x.contaminated) for x in rows.collect()} == expected


def test_url_verdicts_equal_trying_every_rule(spark):
    r = random.Random(1)
    hosts, paths = ["net", "a.net", "b.a.net", "xa.net", "org", "", "A.NET", "net.org"], ["", "/", "/en", "/en/", "/en/x", "/EN/"]
    rules = [Rule(r.choice(["block", "allow"]), h, p) for h in ("net", "a.net", "b.a.net", "org") for p in ("/", "/en/", "/en/x")]
    rules = r.sample(rules, 8)
    urls = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?u=/en/", "#/")] + [None, "", "a.net/en/", "://"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(found) == len(urls)
    for row in found:
        fits = [x for x in rules if (row.host == x.host or row.host.endswith("." + x.host)) and row.path.startswith(x.path)]
        best = max(fits, key=lambda x: (len(x.host), len(x.path)), default=None)
        assert row.rule == (best and best.host + best.path), urls[row.page_id]
        assert row.verdict == (best.verdict if best else "allow")


def test_chats_equal_comparing_all_pairs(spark):
    r = random.Random(4)
    logs = [[(r.choice("ua"), r.choice("xy")) for _ in range(r.choice([1, 2, 5]))] for _ in range(60)]
    rows = [(i, n, *turn) for i, log in enumerate(logs) for n, turn in enumerate(log)]
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "<", ">").collect()
    maximal = {i for i, log in enumerate(logs) if log not in logs[:i]
               and not any(len(other) > len(log) and other[:len(log)] == log for other in logs)}
    assert {x.conv_id: (x.text, x.n_copies) for x in found} == {
        i: ("".join(f"<{role}\n{text}>" for role, text in logs[i]), logs.count(logs[i])) for i in maximal}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert section_token_counts(docs, BYTES).count() == 0
    assert identify_languages(docs, learn_languages(docs)).count() == 0
    assert extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert near_duplicates(docs).count() == 0


def test_texts_do_not_change_their_neighbours(spark):
    docs = spark.createDataFrame([(1, "abc abd", "x"), (2, "xyz xyw", "y")] * 9, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    alone = model.predict([" abx"])
    assert np.allclose(model.predict(["xyz", " abx", "abc"])[1][1], alone[1][0], rtol=0, atol=1e-15)


def test_a_nul_character_is_part_of_its_word(spark):
    rows = spark.createDataFrame([(1, "a\x00b c"), (2, "a b c"), (3, "\x00"), (4, "A\x00B  c")], "doc_id long, text string")
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(rows, width=2).collect()}
    assert found == {1: (1, 1), 2: (2, 2), 3: (1, 3), 4: (1, 1)}


def test_a_document_longer_than_a_block_comes_back_whole(spark, scratch):
    text = "one two three " * 3
    docs = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, f"{scratch}/whole", BYTES, end_id=2)
    blocks = spark.read.parquet(f"{scratch}/whole").collect()
    ids = np.concatenate([token_files.decode_block(b) for row in blocks for b in row.blocks])
    halves = [token_files.encode_block(ids[:5]), token_files.encode_block(ids[5:])]
    merged = spark.createDataFrame([(0, 0, [1, 2], [len(ids) - 2, 2], halves)],
                                   "part long, first long, docs array<long>, sizes array<long>, blocks array<binary>")
    merged.write.parquet(f"{scratch}/halves")
    rows = [{tuple(r) for r in token_files.read_token_files(spark, f"{scratch}/{name}").collect()} for name in ("whole", "halves")]
    assert rows[0] == rows[1] and len(rows[0]) == 2


def test_the_pipeline_keeps_clean_documents_and_their_columns(spark, scratch):
    r = random.Random(2)
    kinds = {"aa": "ka to mi re su no".split(), "bb": "sch ung ber ein lich".split()}

    def text(lang, n=60):
        return " ".join("".join(r.choices(kinds[lang], k=4)) for _ in range(n))
    # Columns of the input may have the names that the stages use for their own.
    docs = [(i, text(k), k, i * 0.5, f"r{i}", None) for i, k in enumerate(["aa", "bb"] * 30)]
    docs += [(100, docs[3][1], "bb", 0.0, "copy", None), (101, docs[4][1] + " end", "aa", 0.0, "near copy", None), (102, "12 !", None, 0.0, "no letters", None)]
    schema = "doc_id long, text string, lang string, score double, `row` string, ids string"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i", docs[7][1])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == ["doc_id", "text", "lang", "score", "row", "ids"]
        rows.write.parquet(f"{scratch}/{name}")
        rows = spark.read.parquet(f"{scratch}/{name}")
    kept = [d for d in docs[:60] if d[0] != 7]
    assert sorted(map(tuple, rows.collect())) == kept
    tokens = corpus_pipeline.run(spark, scratch)
    assert sorted((x.doc_id, x.decoded) for x in tokens.select("doc_id", "decoded").collect())[0][0] == 0
    assert tokens.count() == len(kept)
