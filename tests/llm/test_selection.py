"""Filter orders, resampling and licence notices on made-up rows, against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

from tillroll.llm.filter_audit import audit_filters
from tillroll.llm.license_scan import NOTICES, scan_licenses
from tillroll.llm.resampling import importance_sample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(n, seed=5):
    """Made-up texts with copies, symbols, capitals, very short and very long ones."""
    r = random.Random(seed)
    vocabulary = ["alpha", "Beta", "GAMMA", "été", "x1", "tab\tbed", "a#b", "nul\x00l", "end.", "o", "日本"]
    vocabulary += [f"w{i}" for i in range(200)]
    texts = [None, "", " \n ", "###", "A"]
    while len(texts) < n:
        size = r.choice([3, 19, 20, 49, 50, 80, 3000])
        texts.append(r.choice(texts[-20:]) if r.random() < 0.3 else
                     " ".join(r.choices(vocabulary[:r.choice([11, 211])], k=size)))
    return texts


def _failures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {c for c, bad in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if bad}


def test_filter_audit_equals_running_the_filters_in_every_order(spark):
    docs = [(i, t, ["a", "b", None][i % 3 if i % 2 else 0]) for i, t in enumerate(_texts(120))]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)]
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    least = {}
    for i, t, _ in docs:
        least.setdefault(t or "", i)
    failed = {i: _failures(t) | ({"E"} if least[t or ""] < i else set()) for i, t, _ in docs}
    want, total = {}, Counter()
    for part in ("a", "b", ""):
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, _, p in docs if (p or "") == part}
            gone = set()
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in failed[i]}
                redundant = {i for i in gone if f in failed[i]}
                left, gone = left - removed, gone | removed
                want[part, order, step] = (len(left), len(removed), len(redundant),
                                           sum(failed[i] == {f} for i in left | gone),
                                           len(removed & good), len(removed & toxic))
                total[part, f] += len(removed)
    found = audit_filters(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, failed string"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 3 * 600
    for r in found:
        assert tuple(r[3:9]) == want[r.part, r.filter_order, r.step], r
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_odd_tables(spark):
    docs = "doc_id long, text string, source string"
    labels = spark.createDataFrame([(1, None, None), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], docs), labels).count() == 0
    # A repeated row is no copy of itself, and rows without an id are copies of nothing.
    rows = spark.createDataFrame([(1, "t", "s"), (1, "t", "s"), (2, "t", "s"), (None, "t", "s")], docs)
    first = audit_filters(rows, labels).where("filter_order = 'EABCD' and step <= 2").orderBy("step").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in first] == [(3, 1, 0), (0, 3, 2)]


def _sample(docs, target, longest, buckets, percent=10, least_words=20):
    def features(text):
        words = WORDS.findall(_lower(text))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    s, t = (Counter(b for x in texts for b in features(x)[0]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = s.total(), t.total()
    rows = []
    for i, text in docs:
        found, words = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    ranked = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(ranked[:percent * len(ranked) // 100], 1)}
    return {r[:4] + (rank.get(r[0]),) for r in rows}


def test_importance_sample_equals_counting_every_feature(spark):
    docs = list(enumerate(_texts(150)))
    target = ["alpha Beta w1 w2 w3", None, "w1 w2 GAMMA été", ""]
    rows = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 97)):
        found = importance_sample(rows, wanted, longest=longest, buckets=buckets)
        assert {tuple(r) for r in found.collect()} == _sample(docs, target, longest, buckets)
    empty = importance_sample(rows.limit(0), wanted.limit(0))
    assert empty.columns == ["doc_id", "n_features", "weight", "score", "rank"] and empty.count() == 0
    assert importance_sample(rows, wanted.limit(0)).count() == 150


def test_licenses_stand_where_their_phrases_do(spark):
    r = random.Random(8)
    pieces = [*PHRASES, "under the MIT, licence", "(Apache License), Version 2.0", "CC-BY-NC 4", "mit license", "2", "K"]
    texts = [None, "", "cc by", "under the mit license"] + [
        r.choice([" ", "\n", ". "]).join(r.choices([*pieces, *(f"w{i}" for i in range(9))], k=r.choice([2, 8, 2000])))
        for _ in range(60)]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, places int")
    found = {x.doc_id: x for x in scan_licenses(rows, PHRASES).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(_lower(text))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = sorted(at for at, _ in places)
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert found[i].score == bool(places)
    assert scan_licenses(rows.limit(0), PHRASES).count() == 0


def test_whole_notices_are_found_with_a_word_changed_outside_their_key(spark):
    texts = [n.text.upper() for n in NOTICES] + ["released under terms of the mozilla public license v 2 0", "the gnu project"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x.labels for x in scan_licenses(rows, PHRASES).collect()}
    assert [found[i] for i in range(len(texts))] == [n.label for n in NOTICES] + ["mpl-2", ""]
