"""The curve itself, and shards of small tables."""

from itertools import product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pricelake.llm import curve_shards as cs


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    path = sorted(product(range(2 ** bits), repeat=dimensions), key=lambda x: cs.curve_place(x, bits))
    assert sorted(cs.curve_place(x, bits) for x in path) == list(range(len(path)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


@pytest.mark.parametrize("rows", [0, 5, 24, 1003])
def test_shards_are_even_and_gapless(spark, monkeypatch, rows):
    monkeypatch.setattr(cs, "ROWS_PER_TASK", 50)
    docs = spark.range(rows).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("src"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 37 % 1000).alias("n_chars"), F.lit("x").alias("slot"), F.lit(None).cast("string").alias("lang"))
    found = cs.curve_shards(docs, ["source", "n_chars", "lang"], 24).collect()
    assert sorted(r.doc_id for r in found) == list(range(rows))
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in range(24)}
    sizes = [len(x) for x in shards.values()]
    assert max(sizes) - min(sizes) <= 1 and all(x == list(range(len(x))) for x in shards.values())
    order = [r.curve for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order)


def test_files_cover_narrow_ranges_of_each_column(spark, tmp_path):
    docs = spark.range(4096).select(F.col("id").alias("doc_id"), (F.col("id") * 2731 % 4096).alias("a"), (F.col("id") * 1237 % 4093).alias("b"))
    sharded = cs.curve_shards(docs, ["a", "b"], 16)
    spans = sharded.groupBy("shard").agg(F.max("a") - F.min("a"), F.max("b") - F.min("b")).collect()
    assert sum(r[1] * r[2] for r in spans) < 2.5 * 4096 ** 2 and max(max(r[1:]) for r in spans) < 2500
    cs.write_shards(sharded, f"{tmp_path}/out", 32)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4096


@pytest.mark.parametrize("total", [7, 200_000_000, 3 * 10 ** 12])
def test_shards_of_very_many_rows(spark, total):
    starts = [-(-s * total // 24) if s * total % 24 else s * total // 24 for s in range(24)]
    places = sorted({0, total - 1, total // 2, total // 3 * 2, *(p for s in starts for p in (s - 1, s) if 0 <= p < total)})
    df = spark.createDataFrame([(p,) for p in places], "place long").select("place", *cs.shard_and_slot("place", 24, total)).toDF("place", "shard", "slot")
    for r in df.collect():
        first = r.shard * total // 24
        assert first <= r.place < (r.shard + 1) * total // 24 and r.slot == r.place - first


def test_report_describes_every_text(spark, tmp_path):
    """Sizes and checksums worked out in Python."""
    texts = ["Ünï text", None, "", "plain"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in cs.shard_report(spark, str(tmp_path)).collect()}
    assert found == {i: (len((t or "").encode()) + 8, crc32((t or "").encode()), "rows", None) for i, t in enumerate(texts)}
