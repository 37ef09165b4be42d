"""Token ids, spans and files against the tokenizers library and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tillroll.llm.lexicon import Lexicon, compile_words, encode_and_decode
from tillroll.llm.pieces import PieceEncoder, byte_alphabet
from tillroll.llm.range_coder import decode_block, encode_block
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.token_spans import section_token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    r = random.Random(2)
    parts = ["don't", "'s", "''s", " 're", "'", "\n", "\n\n", "\t", " ", "  ", "word", "Über", "İ", "Σ", "“x”", "12", "½", "!!",
             "\u00a0", "<|endoftext|>", "中文", "e\u0301", "\x1c", "'ve'd", "😀", "\r\n", "\u2adc", "\x00"]
    texts = ["".join(r.choices(parts, k=r.randrange(12))) for _ in range(800)]
    return texts + ["".join(chr(i) + "a " for i in range(k, k + 64)) for k in range(0, 0x3000, 64)] + ["", "a" * 50_000]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_the_library(path):
    texts, library = _texts(), Tokenizer.from_file(path)
    encoder = PieceEncoder(path, lowered=path == WORDS, cached=100)
    for part in (texts[:400], texts[400:], texts[:400]):
        ids, *spans, at = encoder.encode(part, spans=path == BYTES)
        for i, text in enumerate(part):
            expected = library.encode(text, add_special_tokens=False)
            here = slice(at[i], at[i + 1])
            assert ids[here].tolist() == expected.ids
            if spans:
                assert list(zip(*(s[here].tolist() for s in spans), strict=True)) == expected.offsets


def test_tokens_that_no_merge_reaches_stay_out(tmp_path):
    # "abc" is listed as "ab" and "c", but "b" and "c" always join first.
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("bc", "a")]
    vocabulary = {t: i for i, t in enumerate([*byte_alphabet().values(), *("".join(m) for m in merges)])}
    library = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.save(f"{tmp_path}/small.json")
    r = random.Random(3)
    texts = ["abc", *("".join(r.choices("aabbcc ", k=r.randrange(1, 20))) for _ in range(500))]
    ids, at = PieceEncoder(f"{tmp_path}/small.json").encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)] == [library.encode(t).ids for t in texts]


def test_lexicon_shares_suffixes_and_finds_its_words(tmp_path):
    words = sorted({a + b for a in ("walk", "talk", "stalk") for b in ("", "s", "ed", "ing", "ers")} | {"é"})
    parts = compile_words(words)
    assert len(parts["final"]) < 25 and len(parts["keys"]) < 40
    encoder = PieceEncoder(WORDS, lowered=True)
    Lexicon.save(f"{tmp_path}/words.npy", words, encoder)
    lexicon = Lexicon(f"{tmp_path}/words.npy")
    asked = [*words, "wal", "walking's", "walkx", "x", "ings"]
    split, _ = encoder.split([" ".join(asked)])
    found = lexicon.find(split, np.arange(len(split.starts)))
    names = split.strings(np.arange(len(split.starts)))
    assert [words.index(n) if n in words else -1 for n in names] == found.tolist()


def test_documents_encode_and_decode_like_the_library(spark):
    texts = [*_texts()[:300], None, "the the the"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(WORDS)
    found = {r.doc_id: r for r in encode_and_decode(docs, WORDS, lexicon_size=50).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(docs.limit(0), WORDS).count() == 0


def test_section_counts_add_up(spark):
    docs = spark.createDataFrame([(1, "one\n\n\ntwo three\n"), (2, ""), (3, None), (4, "é\né")], "doc_id long, text string")
    rows = sorted(map(tuple, section_token_counts(docs, BYTES).collect()))
    library = Tokenizer.from_file(BYTES)
    for i, text in ((1, "one\n\n\ntwo three\n"), (4, "é\né")):
        own = [r for r in rows if r[0] == i]
        assert sum(r[4] for r in own) == len(library.encode(text).ids)
        assert "".join(text[r[2]:r[3]] for r in own) == text and all(text[r[2]:r[3]].count("\n") <= 1 for r in own)
    assert [r for r in rows if r[0] in (2, 3)] == [(2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0)]
    assert sum(r[5] for r in rows if r[0] == 1) > 0


def test_blocks_round_trip_and_tell_damage():
    r = np.random.default_rng(0)
    for ids in ([], [5], [7] * 1000, r.integers(0, 50257, 40_000), np.minimum(r.zipf(1.3, 90_000), 50_000),
                np.tile(r.integers(0, 50257, 77), 500)):
        ids = np.array(ids, np.uint32)
        block = encode_block(ids)
        assert decode_block(block).tolist() == ids.tolist()
    assert len(block) < len(ids) / 2
    with pytest.raises(ValueError):
        decode_block(block[:-40] + bytes(40))


def test_token_files_keep_id_order(spark, scratch):
    texts = dict(enumerate(_texts()[:500])) | {900: None}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").repartition(7)
    write_token_files(docs, f"{scratch}/files", BYTES, end_id=2)
    library, at = Tokenizer.from_file(BYTES), 0
    for r in read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect():
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    write_token_files(docs.limit(0), f"{scratch}/none", BYTES, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
