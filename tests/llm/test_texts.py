"""Near duplicates, contamination, languages and page texts on made-up rows, against brute force."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.batches import words
from tillroll.llm.language import codewords, identify_languages, learn_languages
from tillroll.llm.near_duplicates import linked_groups, near_duplicates
from tillroll.llm.page_templates import extract_texts, main_text
from tillroll.llm.phrase_index import _LETTERS, Phrases, _runs, contamination, find_passages, write_index

DOCS = "doc_id long, text string, n_shingles string"


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = len(words)
    return {tuple(words[i:i + width]) for i in range(n - width + 1)} if n >= width else {tuple(words)} if n else set()


def _groups(docs, width):
    sets = {i: _shingles(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _copies():
    """Families of texts, each member made from an earlier one by changing some words."""
    r = random.Random(3)
    texts = []
    for _ in range(8):
        family = [[f"w{r.randrange(3000)}" for _ in range(r.choice([30, 90, 300]))]]
        for _ in range(r.choice([1, 12, 25])):
            words = list(r.choice(family))
            for _ in range(r.randrange(1 + len(words) // 15)):
                words[r.randrange(len(words))] = f"w{r.randrange(3000)}"
            family.append(words)
        texts += [" ".join(w) for w in family]
    return texts + ["One", "one", "ONE two", "one\ttwo ", "", "  ", None, texts[0].upper(), "é" * 70_000, "é" * 70_000]


def test_near_duplicates_equal_brute_force(spark):
    docs = list(enumerate(_copies()))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS)
    for width, blocks in ((2, 1000), (5, 1000), (2, 9)):
        found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame, width, block_docs=blocks).collect()}
        assert found == _groups(docs, width)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_signature_pruning_keeps_links():
    docs = [t or "" for t in _copies()]
    found = linked_groups(pa.array(docs), 2, 80, 1e-6)
    assert [int(i) for i in found] == [g[1] for g in _groups(list(enumerate(docs)), 2).values()]


def test_contamination_counts_words_in_passages(spark):
    passage = [f"p{i}" for i in range(20)]
    docs = [(1, " ".join(["x", *passage, "y"]).upper()), (2, " ".join(passage[:12])), (3, "a-b! c"),
            (4, " ".join(passage[3:16] + ["z"] * 300)), (5, None), (6, ""), (7, "c a b c a b"),
            (8, " ".join(passage[:13] + passage[:13]))]
    items = [(1, " ".join(passage)), (2, "A, b"), (3, None), (4, "..."), (5, "a b"), (10, "a b")]
    frame = spark.createDataFrame([(*d, "") for d in docs], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in contamination(frame, tests).collect()}
    short = ["10", "2", "5"]
    assert found == {1: (22, 20, ["1"], True), 2: (12, 0, [], False), 3: (3, 2, short, True),
                     4: (313, 13, ["1"], False), 5: (0, 0, [], False), 6: (0, 0, [], False),
                     7: (6, 4, short, True), 8: (26, 26, ["1"], True)}
    assert contamination(frame, tests.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(frame.limit(0), tests).count() == 0


def test_passages_are_found_with_gaps_and_in_parts(spark, scratch):
    docs = spark.createDataFrame([(1, "one two or three four"), (2, "four three two one"), (3, "one two three")],
                                 "doc_id long, text string")
    write_index(docs, f"{scratch}/index")
    items = spark.createDataFrame([("a", "one two three"), ("b", "three four")], "item_id string, text string")
    for size in (1 << 26, 5):
        exact = find_passages(spark, f"{scratch}/index", items, 13, pass_bytes=size)
        assert sorted(map(tuple, exact.collect())) == [(1, "b", 3, 5), (3, "a", 0, 3)]
    near = find_passages(spark, f"{scratch}/index", items, 13, slop=1)
    assert (1, "a") in {(r.doc_id, r.item_id) for r in near.collect()}


def test_gaps_do_not_reach_into_other_documents(spark, scratch):
    docs = spark.createDataFrame([(1, "x a"), (2, "a b"), (3, "b")], "doc_id long, text string").coalesce(1)
    write_index(docs, f"{scratch}/index")
    items = spark.createDataFrame([("i", "a b"), ("j", "x b")], "item_id string, text string")
    near = find_passages(spark, f"{scratch}/index", items, 13, slop=1)
    assert [tuple(r) for r in near.collect()] == [(2, "i", 0, 2)]


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(5)
    # Made-up languages: each joins syllables of its own.
    kinds = {"aa": "ka to mi re su".split(), "bb": "sch ung ber ein lich".split(), "cc": "eau oux ier ment que".split()}
    rows = [(i, " ".join("".join(r.choices(kinds[k], k=3)) for _ in range(r.choice([3, 40]))), k, 1)
            for i, k in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = learn_languages(docs.where("doc_id < 90"))
    found = identify_languages(docs.where("doc_id >= 90"), model).collect()
    assert len(found) == 90 and sum(x.lang_pred == x.lang for x in found) >= 88
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x")], "doc_id long, text string")
    got = {x.doc_id: x for x in identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].ambiguous
    nothing = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {x.lang_pred for x in identify_languages(docs, nothing).collect()} == {"und"}


def test_codewords_differ():
    for n in (1, 2, 4, 5, 12, 40):
        codes = codewords(n)
        assert len({tuple(c) for c in codes}) == n if n > 1 else codes.shape == (1, 0)


def test_articles_are_extracted_by_template(spark):
    # Made-up pages of two hosts: one marks its article, the other only has class names.
    def one(i):
        return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><nav><a href='/{i}'>Menu {i}</a></nav>"
                f"<article><header><h1>Head {i}</h1></header><p>First &amp; <b>bold</b>\n text {i}<br>on<p>Second {i}"
                f"<aside>Buy {i}</aside><p>Share this</article><footer>&copy; {i}</footer></body></html>")

    def two(i):
        return (f"<body><div class=top>Site {i}</div><div class='body c{i}'><script>x('</div>')</script>Long text of page {i}"
                f"</div><div class='comments'><p>{'Reader says. ' * 50}</p></div><form>Name {i}</form>")
    rows = [(i, f"http://one.org/{i}", one(i)) for i in range(25)] + [(100 + i, f"http://two.org/{i}", two(i)) for i in range(3)]
    rows += [(200, None, None), (201, "x", ""), (202, "http://cut.org/", "<article><p>Cut of"), (203, "http://cut.org/", "<p>A&#233;")]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head 3\nFirst & bold text 3 on\nSecond 3"
    assert found[101] == "Long text of page 1"
    assert (found[200], found[201], found[202]) == ("", "", "Cut of") and len(found) == len(rows)


def test_articles_are_kept_whole(spark):
    # Made-up pages: sections of an article, and lists that outweigh its paragraphs.
    def page(i):
        return (f"<article><h1>Head {i}</h1><p>Lead {i}</p><section class='a'>{f'Long text {i}. ' * 9}</section>"
                f"<section class='b'><p>End {i}</p></section><ul><li>{f'Item {i} ' * 50}</ul></article>")
    rows = [(i, f"http://one.org/{i}", page(i)) for i in range(3)]
    rows += [(9, "http://two.org/", "<body><h1>Head</h1><div class='a'><p>Short.</p></div><div class='b'>Much longer than that</div></body>")]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].split("\n") == ["Head 1", "Lead 1", ("Long text 1. " * 9).strip(), "End 1", ("Item 1 " * 50).strip()]
    assert found[9] == "Head\nShort.\nMuch longer than that"


def test_containers_around_the_article_are_kept():
    # Made-up pages whose wrappers are named after what stands beside the article.
    pages = {
        "<body class='right-sidebar'><nav>Menu</nav><p>Text</p><div class='sidebar'>Beside</div></body>": "Text",
        "<main class='has-comments'><p>Text</p><div class='comments'><p>Reader</p></div></main>": "Text",
        "<body><a href='#t'>Skip to the main content</a><form><div class='menu'>Menu</div><h1>Head</h1><p>Text</p></form>": "Head\nText",
        "<div class='page with-sidebar'><article><p>Text</p></article></div><div class='comments'><p>Reader</p></div>": "Text",
        "<article><div class='entry-header'><h1>Head</h1></div><p>Text</p><div class='share'>Share</div></article>": "Head\nText",
        "<article><div class='promo-banner'><h1>Head</h1></div><p>Text</p></article>": "Head\nText",
        "<body><nav>The menu of the whole site</nav><footer>The footer of the whole site</footer></body>": "",
    }
    for html, text in pages.items():
        assert main_text(f"<html>{html}</html>") == text


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages: copies of one article, and versions that differ in a counter.
    text = "<article><h1>Head</h1><p>The only article of this host, many times</p>"
    rows = [(i, f"http://one.org/?q={i}", text) for i in range(25)] + [(100 + i, None, text) for i in range(25)]
    rows += [(200 + i, f"http://two.org/?q={i}", f"{text}<p>Read {i}") for i in range(25)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Head\nThe only article of this host, many times"
    assert {found[i] for i in (*range(25), *range(100, 125))} == {whole}
    assert found[207] == f"{whole}\nRead 7"


def test_templates_do_not_depend_on_the_number_of_pages(spark):
    # Made-up pages with the same notice inside each article, and an empty one.
    rows = [(100 * n + i, f"http://{n}.org/{i}", f"<article><p>This is text {i}</p><div class='x'>For all readers</div></article>")
            for n in (2, 19, 20) for i in range(n)] + [(0, "http://19.org/", "")]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"This is text {i % 100}" if i else "" for i, _, _ in rows}


def test_self_closed_icons_end_where_they_stand():
    icon = "<svg class='icon' viewBox=\"0 0 1 1\"/>"
    assert main_text(f"<nav>{icon}Menu</nav><article><svg><text>Drawn</text></svg><p>Te{icon}xt</p></article>") == "Text"


def test_documents_that_share_an_id_are_judged_by_their_texts(spark, scratch):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    docs = spark.createDataFrame([(3, b), (7, a), (7, b), (-2, c), (5, c), (9, a), (7, a), (8, None)], "doc_id long, text string")
    kept = corpus_pipeline.deduplicated(spark, docs, scratch)
    assert {tuple(r) for r in kept.collect()} == {(3, b), (7, a), (-2, c), (8, None)} and kept.count() == 4
    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.decontaminated(spark, docs, scratch)
    assert sorted(r.doc_id for r in clean.collect()) == [-2, 5, 7, 7, 8, 9]


def test_a_template_tells_menus_and_comments_without_telling_names(spark):
    # Made-up pages: the menu is the same everywhere, and readers' answers repeat one pattern.
    def page(i):
        answers = "".join(f"<div class='r'><h4>Reader {i} {k}</h4><p>I liked {i} and {k}</p></div>" for k in range(i % 4))
        return (f"<body><div class='t'><p>Start of the site</p><p>All our shops</p></div><div class='b'><h1>Head {i}</h1><p>{f'Text of {i}. ' * 20}</p>"
                f"<h2>Background</h2><p>More on {i}</p></div><div class='q'>{answers}</div></body>")
    rows = [(i, f"http://one.org/{i}", page(i)) for i in range(8)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join([f"Head {i}", (f"Text of {i}. " * 20).strip(), "Background", f"More on {i}"]) for i in range(8)}
    assert "Start of the site" in main_text(page(3)) and "I liked" in main_text(page(3))


def test_shared_headings_stay_in_their_articles(spark):
    rows = [(i, f"http://one.org/{i}", f"<article><h2>Background</h2><p>About {i}</p><h2>Outlook</h2><p>Later {i}</p></article>") for i in range(2)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Background\nAbout {i}\nOutlook\nLater {i}" for i in range(2)}


def test_stray_quotes_and_deep_nesting():
    assert main_text("<article><p class=\"a\"\">Te<b title='>'>x</b>t</p><p id=it's>More</p></article>") == "Text\nMore"
    tracemalloc.start()
    assert main_text("<div>" * 100_000 + "<p>Deep text</p>" + "</section></div>" * 100_000) == "Deep text"
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_passages_of_frequent_words_take_bounded_memory():
    r = random.Random(7)
    # Made-up texts of ten words only, so that every phrase has many places to look at.
    texts = pa.array([" ".join(r.choices("abcdefghij", k=500)) for _ in range(20)] + ["", None, "a", "b c"])
    hashes, at = words(texts, _LETTERS)
    places = np.argsort(hashes, kind="stable").astype(np.uint32)
    tracemalloc.start()
    phrases = Phrases(texts, 13)
    number, start, doc = phrases.find(*_runs(hashes[places]), places, at, 0)
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
    joined = " ".join(t or "" for t in texts.to_pylist()).split()
    found = Counter(phrases.owner[number].tolist())
    assert found == {**dict.fromkeys(range(20), 488), 22: joined.count("a"), 23: sum(
        t.count("b c") for t in texts.to_pylist() if t)}
    assert all(at[d] <= s < at[d + 1] for s, d in zip(start.tolist(), doc.tolist(), strict=True))
