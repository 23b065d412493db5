"""Statistics against plain Python, and learned rules on held-out rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelake.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "b", "Ä", " ", "  ", "\n", "\t", "\x0b", "#", "<|"], k=rng.randint(0, 200)))
             for _ in range(300)]
    texts += [None, "", " \n ", "x", "a a a a", "\n\na\na\n", "word " * 20_000, "a b   c \x85 d \U0001f600"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).collect()
    for row in rows:
        assert tuple(row.s[c] for c in quality_rules.COUNTS) == expected(texts[row.doc_id]), repr(texts[row.doc_id][:300])


def sample(rng, bad):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
    return " ".join(w + rng.choice(["###", "$$$"]) for w in words) if bad else " ".join(words)


def test_rules_separate_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, sample(rng, i % 4 == 0), int(i % 4 > 0), "x") for i in range(600)]
    rows += [(600, None, None, "y"), (601, "", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, verdict string")
    rules = quality_rules.learn(docs, docs.where("doc_id < 300 or doc_id >= 600"))
    assert rules
    out = quality_rules.judge(docs, rules, "result").where("doc_id between 300 and 599").collect()
    assert sum(r.result.kept == (r.quality == 1) for r in out) >= 0.98 * len(out)
    kept = quality_rules.keep_good(docs, docs)
    assert kept.columns == docs.columns and kept.where("doc_id >= 600").count() == 0


@pytest.mark.parametrize("condition", ["false", "quality = 1"])
def test_without_both_kinds_of_labels_base_rules_decide(spark, condition):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, sample(rng, i < 2), int(i > 1)) for i in range(6)], "doc_id long, text string, quality int")
    assert quality_rules.learn(docs, docs.where(condition)) == []
    assert quality_rules.keep_good(docs, docs.where(condition)).count() == 6
    assert quality_rules.keep_good(docs.limit(0), docs).count() == 0
