"""Runs of words, compared with a search over all periods and stretches."""

from __future__ import annotations

import numpy as np
import pytest

from pricelake.llm.periodic_runs import collapse_runs, lyndon_lengths, run_report, runs_of


def plain_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, smallest period first; longer ones for the same stretch are multiples."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(2 * period, min_length):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def test_longest_lyndon_strings():
    random = np.random.default_rng(1)
    for _ in range(300):
        words = random.integers(0, 3, random.integers(1, 14))
        lyndon = [max(k for k in range(1, len(words) - i + 1)
                      if all(list(words[i:i + k]) < list(words[j:i + k]) for j in range(i + 1, i + k)))
                  for i in range(len(words))]
        assert lyndon_lengths(words).tolist() == lyndon


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_all_runs_are_found(min_length):
    random = np.random.default_rng(min_length)
    for _ in range(300):
        texts = []
        for _ in range(random.integers(1, 4)):
            root = random.integers(0, random.integers(1, 5), random.integers(1, 12))
            texts.append(np.concatenate([random.integers(0, 3, random.integers(0, 9)), np.resize(root, random.integers(0, 60)),
                                         random.integers(0, 3, random.integers(0, 9))]))
        first = np.cumsum([0, *map(len, texts)])
        expected = [(s + at, e + at, p) for text, at in zip(texts, first) for s, e, p in plain_runs(text.tolist(), min_length)]
        assert [tuple(r) for r in runs_of(np.concatenate(texts), first, min_length).tolist()] == expected


def test_texts_collapse_to_the_first_period(spark):
    docs = spark.createDataFrame(
        [(1, "x  a b c " + "a b\tc " * 4 + "y", "r"), (None, None, "r"), (2, "", "r"), (2, " \n", "r"), (3, "w " * 30000, None),
         (3, "w " * 30000, None)], "doc_id bigint, text string, runs string")
    rows = collapse_runs(docs).select("doc_id", "runs", "runs_", "collapsed").collect()
    assert [(r["doc_id"], r["runs"], [tuple(x) for x in r["runs_"]], r["collapsed"]) for r in rows] == [
        (1, "r", [(1, 15, 3)], "x a b c y"), (None, "r", [], ""), (2, "r", [], ""), (2, "r", [], ""),
        (3, None, [(0, 30000, 1)], "w"), (3, None, [(0, 30000, 1)], "w")]


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "- " + "b c " * 10 + "- " + "d e " * 10), (2, "a b")], "doc_id bigint, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (3, 13, 20, 2, 10000)
    assert second[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
