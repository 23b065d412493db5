"""Classes against all pairs compared in plain Python."""

import random

import numpy as np

from pricelake.llm import near_duplicates as nd


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: runs(t) for i, t in texts.items()}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and texts[a] is not None and (texts[a] == texts[b] or both and both >= 0.8 * len(sets[a] | sets[b])):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in texts}


def corpus(rng):
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(120, 400))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.choice([0, 1, 2, len(copy) // 30])):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", "", None, None, "!!", "three short words", "Three short  words!", "x " * 5000]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_classes_equal_comparison_of_all_pairs(spark):
    texts = corpus(random.Random(12))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()}
    plain = {i: None if t is None else t.replace("!", "") if t != "!!" else t for i, t in texts.items()}
    assert found == expected(plain)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_similar_texts_behind_a_pivot_that_matches_nobody(spark):
    rng = random.Random(3)
    texts = {i: t for i, t in corpus(rng).items() if t and len(t) > 100}
    alone = max(texts) + 1
    texts[alone] = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # One bucket holds all; the text that is like no other shares more buckets and becomes its pivot.
    bands = spark.createDataFrame([(i, [0, 1, 2] if i == alone else [0, 1 + i % 2] if i < 2 else [0]) for i in texts],
                                  "doc_id long, bands array<long>")
    roots = {r.node: r.root for r in nd.similar_classes(docs, bands, 0.8).collect()}
    assert {i: roots.get(i, i) for i in texts} == expected(texts)


def test_runs_count_once_however_often_they_occur(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(200)) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts + [f"{t} {t}" for t in texts])), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()} == {i: i % 12 for i in range(24)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_classes(docs).count() == 0
    assert nd.drop_near_duplicates(docs).count() == 0


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    weights = rng.integers(1, 5, (2, 300))
    ids = [np.arange(0, 300), np.arange(100, 400)]
    dense = np.zeros((2, 400))
    for row, (own, weight) in enumerate(zip(ids, weights)):
        dense[row, own] = weight
    overlap = np.minimum(*dense).sum() / np.maximum(*dense).sum()
    out = nd.signatures(hashes[np.concatenate(ids)], np.repeat([0, 1], 300), weights.reshape(-1), 2, 4000)
    assert abs((out[0] == out[1]).mean() - overlap) < 0.03


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7), (100, 101)]
    rows = nd.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}
    assert len(rows) == 64
