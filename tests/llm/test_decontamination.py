"""Window hits against a plain search over all windows."""

import hashlib
import random
import re

import pytest

from pricelake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    ids.add(item_id)
    return len(own), len(hit), sorted(str(x) for x in ids if x is not None)


@pytest.mark.parametrize("least", [1, 4, 12])
@pytest.mark.parametrize("block_words", [60, 10_000])
def test_hits_equal_a_plain_search(spark, least, block_words):
    rng = random.Random(least)
    vocabulary = ["a", "The", "über", "x9", "naïve", "b", "c"]
    items = [(i % 9, " ".join(rng.choices(vocabulary, k=rng.randint(least, 25)))) for i in range(12)]
    items += [(None, "odd words without any id in this list of twelve words here"), (50, None), (51, " -- ")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [f"before, {item} -- after" for _, item in items if item] + [None, "", "!", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_windows(docs, table, "result", block_words=block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id != len(texts) - 1:
            assert (row.result.n_words, row.result.n_hit, sorted(row.result.item_ids)) == expected(row.text, items)


def test_removal_keeps_clean_documents_and_columns(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = ["clean text", f"{'long start ' * 9}Ä, {item}. End.", item, None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, found long")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items).select(docs.columns).collect()}
    assert out == {0: "clean text", 1: f"{'long start ' * 9}Ä, . End.", 3: None, 4: ""}
    assert decontamination.remove_contamination(docs, items.limit(0)).count() == 5
    assert decontamination.remove_contamination(docs.limit(0), items).count() == 0


def test_report_lists_items_in_text_order(spark, tmp_path):
    text = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, text), (10, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = decontamination.contamination_report(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (10, 10, 2, True)
    assert row.items_sha256 == hashlib.sha256(b"10,9").hexdigest()
