"""Removed bytes against a plain search over all strings, and the merge against sorting."""

import hashlib
import random
import re

from pricelake.llm import suffix_merge as sm
from pricelake.session import settings


def expected(texts, length=sm.LENGTH):
    seen, out = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[i] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def test_merge_of_runs_equals_sorting():
    rng = random.Random(1)
    for count in (0, 1, 2, 5, 9):
        runs = [[bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 30))] for _ in range(count)]
        coded = []
        for number, run in enumerate(runs):
            order, shared = sm.sorted_run(run)
            coded.append(iter([(int(n), run[i], 100 * number + i) for i, n in zip(order, shared)]))
        merged = list(sm.merge_runs(coded))
        texts = [runs[label // 100][label % 100] for _, label in merged]
        assert texts == sorted(x for run in runs for x in run)
        assert [n for n, _ in merged] == [sm.shared_prefix(a, b, 0) for a, b in zip([b"", *texts], texts)]


def test_equals_plain_search(spark):
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [prose(rng.randint(90, 400)) for _ in range(8)]
    texts = ["".join(rng.choice([prose(rng.randint(0, 250)), rng.choice(passages), rng.choice(passages)[:rng.randint(60, 140)]])
                     for _ in range(rng.randint(1, 5))) for _ in range(120)]
    texts += [None, "", "x", "a" * 99, "a" * 100, "a" * 101, "ab" * 700, "abc " * 300, texts[3], texts[3], texts[4], "short", "short"]
    texts += [passages[0][:50] + c + passages[0][50:] for c in "xyz"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, places string").repartition(6)
    found = {r.doc_id: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for r in sm.remove_repeats(docs).collect()}
    assert found == expected(rows)
    assert sm.remove_repeats(docs.limit(0)).count() == 0


def test_quote_of_a_text_whose_copies_lie_in_other_partitions(spark):
    rng = random.Random(5)
    text, frame = ("".join(rng.choices("abcdefgh ", k=n)) for n in (600, 300))
    rows = [(1, text), (50, text), (60, frame[:150] + text[200:420] + frame[150:])]
    parts = spark.sparkContext.parallelize([rows[:1], rows[1:]], 2).flatMap(list)
    found = sm.remove_repeats(spark.createDataFrame(parts, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for r in found} == expected(rows)


def test_repeated_rows_count_as_one(spark):
    rng = random.Random(6)
    text, other = ("".join(rng.choices("abcdefgh ", k=n)) for n in (500, 200))
    rows = [(1, text), (2, other + text[100:350]), (3, text)]
    for parts in (1, 6):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows + rows, parts), "doc_id long, text string")
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in sm.remove_repeats(docs).collect()]
        assert sorted(found) == sorted(2 * [(i, *result) for i, result in expected(rows).items()])


def test_rows_without_an_id_keep_their_text(spark):
    text = "".join(random.Random(7).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(None, text), (1, text), (None, None), (2, "x" + text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in sm.remove_repeats(docs).collect())
    assert found == [(0, 0, 0), (0, 400, 0), (1, 400, 0), (2, 401, 400)]


def test_texts_are_shuffled_once(spark):
    text = "".join(random.Random(8).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(1, text), (2, "x" + text), (3, text)], "doc_id long, text string")
    with settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = sm.find_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)) == 2
