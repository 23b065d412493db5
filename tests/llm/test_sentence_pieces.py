"""Ids and texts against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import sentence_pieces

MODEL = sentence_pieces.read_model()
CODEC = sentence_pieces.PieceCodec(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def check(texts):
    ids, first = CODEC.encode(pa.array(texts, pa.string()))
    lists = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
    assert lists == [LIBRARY.encode(x or "") for x in texts]
    assert CODEC.decode(ids, first) == [LIBRARY.decode(x) for x in lists]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" ▁\nabeinst.é")), max_size=60)))
def test_any_text(texts):
    check(texts)


def test_long_and_repetitive_texts():
    rng = random.Random(3)
    check([None, "", " ", " " * 999, "a" * 20_000, "ab" * 5_000, "the " * 9_000, "".join(rng.choices("abcdeins", k=9_000)),
           "".join(rng.choices(" aehinrst", k=50_000)), "▁x ▁▁", "<s> </s> <unk> <0x41>", "\0\x01"])


def test_very_long_words():
    rng = random.Random(5)
    check(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)), "".join(rng.choices(["der", "die", "und", "schaft", "lich"], k=30_000)),
           "".join(rng.choices("的一是不了人我", k=20_000)), "".join(rng.choices("ab", k=20_000)), "".join(rng.choices("aaaaaaaeint", k=20_000)),
           "".join(rng.choices(["aaa", "ing", "tion", "é", "==", "0"], k=20_000))])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 31999), max_size=12) | st.lists(st.integers(3, 258), max_size=12))
def test_decoding_any_ids(ids):
    import numpy as np
    assert CODEC.decode(np.array(ids, np.int64), np.array([0, len(ids)])) == [LIBRARY.decode(ids)]


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello  wörld", "x"), (2, None, "y")], "doc_id long, text string, ids string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["Hello  wörld", ""]
    assert [r.ids for r in rows] == [LIBRARY.encode("Hello  wörld"), []]
    assert sentence_pieces.round_trip_digests(docs.limit(0), MODEL).count() == 0


def test_digests(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = ["Hello  wörld \U0001f600", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sentence_pieces.round_trip_digests(docs, MODEL).collect():
        ids = LIBRARY.encode(texts[row.doc_id] or "")
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(LIBRARY.decode(ids)))


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        sentence_pieces.PieceCodec(b"")
