"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier per bit tells from character n-grams on
which side of the bit a text's language lies. The language is the one whose codeword costs the
least loss over all bits, so that some wrong bits are made good by the others. A text whose two
best codewords cost nearly the same is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks, mixed
from tillroll.session import ship_package

UNKNOWN = "und"
_BUCKETS = 1 << 13
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
#: How sharply the loss of a bit falls with the mean log-odds of a text's n-grams, and how many
#: undecided n-grams are added to each text, so that a few letters don't look certain.
_SHARPNESS, _UNDECIDED = 10.0, 4


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the two- and three-letter runs of all texts, and the text of each.

    Letters count in lower case. Whatever lies between words counts as one blank.
    """
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _LETTER[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (owner[1:] == owner[:-1])
    value = np.where(letter, chars, 32)[keep].astype(np.uint64)
    owner = owner[keep]
    if len(value) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = value[:-1] << np.uint64(21) | value[1:]
    three = two[:-1] << np.uint64(21) | value[2:]
    pair, triple = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
    hashed = mixed(np.concatenate([two[pair], three[triple]])) % np.uint64(_BUCKETS)
    return hashed.astype(np.int64), np.concatenate([owner[:-1][pair], owner[:-2][triple]])


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` languages, far apart from each other.

    Up to five languages get every way to split them in two; more get the best of some random
    codes of 8 bits per doubling.
    """
    if n <= 5:
        splits = np.arange(1, max(1 << (n - 1), 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    random = np.random.default_rng(n)
    codes = [random.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n))))) for _ in range(50)]
    codes = [c[:, np.abs(c.sum(axis=0)) < n] for c in codes]
    return min(codes, key=lambda c: (c @ c.T - np.eye(n) * c.shape[1]).max() / c.shape[1])


@dataclass
class LanguageModel:
    """Languages, their codewords, and each bit's log-odds for every n-gram bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language numbers (-1: no letters), scores, and the lead over the second best."""
        n = len(texts)
        best, score, lead = np.full(n, -1), np.zeros(n), np.zeros(n)
        grams, owner = ngrams(texts)
        seen = np.bincount(owner, minlength=n)
        # A single letter without neighbours has no n-gram; it is scored as an even text.
        known = np.flatnonzero((seen > 0) | [any(map(str.isalpha, t)) for t in texts])
        if not len(known) or not self.languages:
            return best, score, lead
        odds = np.stack([np.bincount(owner, w[grams], n) for w in self.weights] or [np.zeros(n)], axis=1)
        odds = (odds / (seen + _UNDECIDED)[:, None])[known]
        codes = self.codes if self.codes.shape[1] else np.ones((len(self.languages), 1))
        loss = np.logaddexp(0, -_SHARPNESS * odds[:, None, :] * codes).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best[known], score[known] = chance.argmax(axis=1), chance.max(axis=1)
        second = np.sort(chance, axis=1)[:, -2] if len(self.languages) > 1 else 0
        lead[known] = score[known] - second
        return best, score, lead


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_docs: int = 20_000) -> LanguageModel:
    """Fit on about ``sample_docs`` texts of each language at most, chosen by their hash.

    Rows with a null text or language teach nothing. N-grams are counted on the executors; one
    count per language and bucket reaches the driver. Each language weighs the same.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, _BUCKETS)))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, sample_docs / totals[k])))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            texts, langs = batch.columns
            for a, b in chunks(texts):
                grams, owner = ngrams(texts.slice(a, b - a).to_pylist())
                lang = np.array([languages.index(x) for x in langs.slice(a, b - a).to_pylist()])
                counts += np.bincount(lang[owner] * _BUCKETS + grams, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["cell", "n"])

    cells = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.reshape(-1)[cells["cell"]] = cells["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(weights).reshape(-1, _BUCKETS))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       least_lead: float = 0.05) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Only whole texts are read. A text that is null or has no letters is ``und`` with score 0.
    ``ambiguous`` marks texts whose best language leads the next by less than ``least_lead``.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    added = ["lang_pred", "score", "ambiguous"]
    kept = [c for c in docs.columns if c not in added]
    names = np.array([*model.languages, UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(kept.index(text_col))
            for a, b in chunks(column):
                best, score, lead = model.predict([t or "" for t in column.slice(a, b - a).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns, pa.array(names[best], pa.string()), pa.array(score),
                     pa.array((best >= 0) & (lead < least_lead))], [*kept, *added])

    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType())])
    return docs.select(*kept).mapInArrow(identify, schema)


def held_out(id_col: Column) -> Column:
    """A fixed quarter of all ids, kept out of training."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))
