"""Scores of texts: base scores against plain counting, the model's against base scores on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import bilinear_scores
from pricelake.llm.bilinear_scores import FREQUENT, LogBilinear, count_words, score_texts, vocabulary

SCHEMA = "doc_id bigint, text string, known string"


def plain_words(text: str | None) -> list[str | None]:
    lowered = (text or "").encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
    return [*lowered.split(), None]


@pytest.fixture(scope="module")
def texts():
    """Made-up word sequences: after every word only two others can follow."""
    random, out = np.random.default_rng(3), []
    for _ in range(4000):
        word, words = int(random.integers(40)), []
        for _ in range(int(random.integers(5, 120))):
            words.append(f"w{word}" if word else f"rare{random.integers(300)}")
            word = (3 * word + 1 + int(random.integers(2))) % 40
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("lookup", [bilinear_scores.LOOKUP, 100])
def test_scores(spark, texts, lookup, monkeypatch):
    monkeypatch.setattr(bilinear_scores, "LOOKUP", lookup)  # words outside the lookup table go through the join
    odd = [None, "", " \t\n", "A a\0b A\0B É é", "new word x", "W1 w4"]
    rows = list(enumerate(texts + odd)) + [(0, texts[0]), (None, texts[1])]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    got = score_texts(df, F.col("doc_id") % 5 == 1).collect()
    counts = Counter(w for i, t in rows if i is None or i % 5 != 1 for w in plain_words(t))
    whole = sum(counts.values())
    share = math.log10(whole + 0.5 * (len(counts) + 1))
    expected = sorted((-1 if i is None else i, len(plain_words(t)), sum(w in counts for w in plain_words(t)),
                       round(sum(math.log10(counts[w] + 0.5) - share for w in plain_words(t)), 6)) for i, t in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6))
                  for r in got) == expected
    assert {r["train_tokens"] for r in got} == {whole}
    held = [r for r in got if r["held_out"] and r["doc_id"] < len(texts)]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0.2  # knowing the two followers of each word would give about 1.3


def test_probabilities_add_up(spark, texts):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    vocab = vocabulary(count_words(df))
    model, random = LogBilinear.start(np.full(LogBilinear.UNITS, 1 / LogBilinear.UNITS)), np.random.default_rng(0)
    model.values += random.normal(0, 0.5, len(model.values)).astype(np.float32)
    first = np.arange(0, 4 * LogBilinear.UNITS + 1, 4)
    same = np.tile([5, 7, 9], (LogBilinear.UNITS, 1))
    units = np.column_stack([same, np.arange(LogBilinear.UNITS)]).ravel()
    assert np.exp(model.log_probabilities(units, first)[3::4]).sum() == pytest.approx(1, abs=1e-5)
    shared = vocab.units >= FREQUENT
    totals = np.bincount(vocab.units[shared], vocab.counts[shared] + 0.5, len(vocab.unit_totals)) + 0.5
    assert np.allclose(totals[FREQUENT:], vocab.unit_totals[FREQUENT:])  # with one new word for each ending


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    row, = score_texts(df, F.lit(True)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert math.isfinite(row["score"]) and score_texts(df.limit(0), F.lit(False)).count() == 0
