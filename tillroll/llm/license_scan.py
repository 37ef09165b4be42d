"""Licence notices in files, found through a positional index of their rarest words.

Every notice is posted under its words with the highest inverse document frequency in the corpus.
Where such a word occurs in a file, its postings tell which notices may stand there and where
they would start. A notice counts if enough of its rare words stand in their relative places, and
if its key phrase follows word for word.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice in lower case; ``key`` is the part that must stand word for word."""

    label: str
    text: str
    key: str


#: Sentences by which well-known licences are declared.
NOTICES = [
    Notice("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("apache-2", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]


def _words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; characters beyond ASCII are letters."""
    # The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII letter.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_weights(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, float]:
    """The inverse document frequency of some words over all of ``docs``."""
    held = F.array_intersect(_words(F.col(text_col)), F.array(*map(F.lit, vocabulary)))
    counts = {r.word: r.n for r in docs.select(F.explode(F.array_append(held, "")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}  # one row per word of the notices
    return {w: log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _posted(notice: Notice, weights: dict[str, float], exact: bool, rare: int) -> tuple[Column, list[tuple[str, int]]]:
    """A notice as a struct, and the words that it is posted under with their places."""
    words, key = notice.text.split(), notice.key.split()
    at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    ranked = sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))[:rare]
    total = sum(weights[words[i]] for i in ranked)
    held = F.array(*(F.struct(F.lit(words[i]).alias("word"), F.lit(i).alias("at"),
                              F.lit(weights[words[i]] / total).alias("weight")) for i in ranked))
    shape = F.struct(F.lit(notice.label).alias("label"), F.lit(exact).alias("exact"), held.alias("rare"),
                     F.array(*map(F.lit, key)).alias("key"), F.lit(at).alias("key_at"))
    return shape, [(words[i], i) for i in ranked[:1 if exact else 3]]


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: list[Notice] = NOTICES,
                  share: float = 0.6, rare: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that every whole text declares.

    ``phrases`` maps exact phrases to labels. Per document: ``n_words``; ``n_base``, the places
    where phrases stand, with the ``first_word`` and ``last_word`` they start at (from 0, null if
    none); ``base_labels``, their labels; ``labels``, these and those of the notices found; and
    ``score``, the best share of rare words in place (1 for phrases, 0 if nothing is found). A
    notice needs one of its three rarest words, ``share`` of the weight of its ``rare`` rarest
    ones, and its key phrase. Null texts have no words, and repeated rows stay. Other columns
    are not read.
    """
    wanted = [(Notice(label, phrase, phrase), True) for phrase, label in phrases.items()] + [(n, False) for n in notices]
    weights = word_weights(docs, sorted({w for n, _ in wanted for w in n.text.split()}), text_col)
    shapes, postings = [], {}
    for number, (notice, exact) in enumerate(wanted):
        shape, posted = _posted(notice, weights, exact, rare)
        shapes.append(shape)
        for word, at in posted:
            postings.setdefault(word, []).append(F.struct(F.lit(number).alias("number"), F.lit(at).alias("at")))
    shapes = F.array(*shapes)
    index = F.create_map(*(x for word, held in postings.items() for x in (F.lit(word), F.array(*held))))
    looked_up = F.array(*map(F.lit, postings))

    def places(words: Column) -> Column:
        spots = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), F.struct(w.alias("word"), i.alias("i")))),
                         lambda s: s.isNotNull())
        starts = F.flatten(F.transform(spots, lambda s: F.transform(
            F.element_at(index, s.word), lambda p: F.struct(F.get(shapes, p.number).alias("notice"), (s.i - p.at).alias("start")))))
        found = F.filter(starts, lambda s: (s.start + s.notice.key_at >= 0) & (
            F.slice(words, F.greatest(s.start + s.notice.key_at, F.lit(0)) + 1, F.size(s.notice.key)) == s.notice.key))
        return F.transform(found, lambda s: F.struct(
            s.notice.label.alias("label"), s.notice.exact.alias("exact"), s.start.cast("long").alias("start"),
            F.aggregate(s.notice.rare, F.lit(0.0), lambda total, r: total + F.when(
                F.get(words, s.start + r.at) == r.word, r.weight).otherwise(0.0)).alias("share")))

    none = F.array().cast("array<struct<label:string,exact:boolean,start:bigint,share:double>>")
    # One-element arrays bind the words to a name, so that they are cut once.
    scanned = F.transform(F.array(_words(F.col(text_col))), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, looked_up), places(words)).otherwise(none).alias("places")))
    rows = docs.select(F.col(id_col), F.inline(scanned))
    exact = F.filter("places", lambda p: p.exact)
    held = F.filter("places", lambda p: p.exact | (p.share >= share))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found.label)), ",")

    return rows.select(
        id_col, "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(exact.start).alias("first_word"),
        F.array_max(exact.start).alias("last_word"), labels(exact).alias("base_labels"), labels(held).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform(held, lambda p: F.when(p.exact, 1.0).otherwise(p.share))), F.lit(0.0)),
                F.lit(1.0)).alias("score"))
