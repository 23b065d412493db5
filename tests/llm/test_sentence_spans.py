"""Removed sentences against a plain search, and passages planted in other texts."""

import random

import numpy as np
import pyarrow as pa

from pricelake.llm import sentence_spans as ss
from pricelake.llm import text_blocks as tb


def prose(rng, n):
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) + rng.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(n)]
    return " ".join(words)


def parts(text):
    """Sentences of one text as (start, end) bytes with their words, and the runs' ends."""
    data, offsets = tb.flat_bytes(pa.array([text], pa.string()))
    words, begin, first = ss.sentences(data, offsets)
    limit, starts = np.append(begin, len(words.start)), np.append(words.start[begin], len(data))
    plain = [tuple(words.hash[limit[i]:limit[i + 1]]) for i in range(len(begin))]
    return plain, ss.run_ends(words, begin, first).tolist(), starts.tolist(), data.tobytes()


def expected(texts):
    seen, out = set(), {}
    for i, text in texts:
        plain, ends, starts, data = parts(text)
        gone = set()
        for a, b in enumerate(ends):
            if b:
                assert b - a >= ss.RUN and sum(map(len, plain[a:b])) >= ss.RUN_WORDS
                key = tuple(w for s in plain[a:b] for w in s)
                gone |= set(range(a, b)) if key in seen else set()
                seen.add(key)
        kept = b"".join(data[starts[k]:starts[k + 1]] for k in range(len(plain)) if k not in gone)
        out[i] = (text if text is None else (data[:starts[0]] + kept).decode(), len(plain), len(gone))
    return out


def test_equals_plain_search(spark):
    rng = random.Random(3)
    passages = [prose(rng, 60) for _ in range(4)]
    texts = [" ".join(prose(rng, rng.randint(0, 90)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(4)) for _ in range(60)]
    texts += [None, "", "...", texts[0], "the same words " * 900, "  Ä. é! " + passages[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, places string").repartition(5)
    found = ss.remove_repeated_spans(docs)
    assert found.columns == [*docs.columns, "spans"]
    assert {r.doc_id: (r.text, r.spans.n_sentences, r.spans.n_removed) for r in found.collect()} == expected(rows)
    assert ss.remove_repeated_spans(docs.limit(0)).count() == 0


def test_passages_of_fifty_words_are_cut_and_clean_texts_stay(spark):
    rng = random.Random(7)
    rows = []
    for i in range(0, 80, 2):
        passage = prose(rng, 55).replace(".", "") if i % 4 else prose(rng, 55)
        rows += [(i, f"{prose(rng, 83)} {passage} {prose(rng, 70)}"), (i + 1, f"{prose(rng, 41)} {passage} {prose(rng, 33)}")]
    found = ss.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((r.spans.n_removed > 0) == (r.doc_id % 2 == 1) for r in found)


def test_repeated_rows_count_as_one(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    rows = [(1, f"{prose(rng, 40)} {passage}"), (2, f"{passage} {prose(rng, 40)}"), (3, prose(rng, 80))]
    for parts in (1, 6):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows + rows, parts), "doc_id long, text string")
        found = [(r.doc_id, r.text, r.spans.n_sentences, r.spans.n_removed) for r in ss.remove_repeated_spans(docs).collect()]
        assert sorted(found) == sorted(2 * [(i, *result) for i, result in expected(rows).items()])


def test_rows_without_an_id_and_a_column_of_the_same_name(spark):
    passage = prose(random.Random(4), 80)
    docs = spark.createDataFrame([(1, passage, 7), (None, passage, 8), (2, passage, 9)], "doc_id long, text string, spans int")
    found = {r.spans: (r.text, r.spans_.n_removed > 0) for r in ss.remove_repeated_spans(docs).collect()}
    assert found[7] == found[8] == (passage, False) and found[9][1]
