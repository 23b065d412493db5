"""Round trips through packed rows, and the packing against a plain best-fit search."""

import random

import numpy as np
import tiktoken

from pricelake.llm import token_packs as tp

RANKS = tp.read_ranks()
CODER = tiktoken.Encoding("bytes", pat_str=tp.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def plain_best_fit(sizes, length):
    rows = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in rows if length - sum(r) >= size]
        if fits:
            max(fits, key=sum).append(size)
        else:
            rows.append([size])
    return sorted(sorted(r) for r in rows)


def test_best_fit_equals_plain_search():
    rng = random.Random(9)
    for length in (1, 2, 7, 64):
        for _ in range(60):
            sizes = np.array([rng.randint(1, length) for _ in range(rng.randint(0, 60))], int)
            rows = tp.best_fit(sizes, length)
            assert sorted(x for r in rows for x in r) == list(range(len(sizes)))
            assert sorted(sum(sizes[r]) for r in rows) == sorted(map(sum, plain_best_fit(sizes.tolist(), length)))


def test_long_white_space_is_one_word():
    coder = tp.Coder(RANKS)
    for text in ("a" + " " * 12_000 + "b", "a" + "\n" * 12_000 + "b", " \n" * 9_000 + "'s" + "\t" * 11_000, "\u00a0" + " " * 10_000 + "x"):
        assert coder.encode(text) == CODER.encode_ordinary(text)
    for text in ("a" + " " * 1_000_000 + "b", " " * 1_000_000):
        assert b"".join(map(coder.words.decode_single_token_bytes, coder.encode(text))) == text.encode()


def test_rows_without_an_id_are_packed(spark):
    rows = tp.pack(spark.createDataFrame([(None, "a b"), (3, None)], "doc_id long, text string"), RANKS, 16).collect()
    assert sorted((x is None, x) for r in rows for x in r.doc_ids)[-1] == (True, None) and sum(len(r.doc_ids) for r in rows) == 2


def test_documents_survive_packing(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "beta", "Ünï", "9", "\n"], k=rng.choice([0, 3, 40, 900]))) for _ in range(50)]
    texts += [None, "", "x" * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = [r.asDict() for r in tp.pack(docs, RANKS, 256).collect()]
    found = tp.unpack(rows)
    assert {i: x.tolist() for i, x in found.items()} == {i: [*CODER.encode_ordinary(t or ""), 50256] for i, t in enumerate(texts)}
    for row in rows:
        ends, positions = row["segment_ends"], np.frombuffer(row["positions"], np.uint16)
        assert len(row["ids"]) == 512 and ends[-1] <= 256
        assert all(positions[a:b].tolist() == list(range(b - a)) for a, b in zip(ends, ends[1:]))
        assert set(np.frombuffer(row["ids"], np.uint16)[ends[-1]:].tolist()) <= {50256}
    assert tp.pack(docs.limit(0), RANKS).count() == 0
