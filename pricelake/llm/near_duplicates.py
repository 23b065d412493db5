"""Near-duplicate documents: dart signatures, banded joins, exact similarity.

A document is the set of its runs of ``SHINGLE`` words, each with weight one however often it
occurs, as in the similarity that is checked.  Every unit of weight is a region at which the same
darts are thrown in every document; a dart has a coordinate and an arrival time.  Time is cut into intervals that double
in length, and a document takes darts interval by interval until each coordinate has one.  The
earliest dart per coordinate is the signature: two documents agree in a coordinate with a
probability equal to their similarity, and large documents need no more darts than
small ones.

Documents that agree in a whole band of coordinates share a bucket.  Bucket members are not
compared in pairs, but with one pivot per bucket, the member that shares most buckets with others.
Members that still share a bucket with another class are then joined on their rarest runs: similar
texts share one among the few that may differ, so this finds every link that is left.  A link needs
a similarity (shared runs over all runs, exact) of at least ``threshold``; classes are the connected
components.

Buckets, links and candidates grow with the corpus, so their joins with large tables always sort
and merge; a plan that broadcasts them on small inputs would say nothing about large ones.

Defined results: equal texts are always in one class; null texts are alone in theirs; texts of
fewer than ``SHINGLE`` words have all their words as one run; texts without words match only
equal texts.  A class is named after its smallest ``doc_id``.  Rows without an id are not
compared, and have no class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import text_blocks as tb
from pricelake.session import materialize

SHINGLE = 5
BANDS, ROWS = 25, 6
#: The first dart interval ends at 2 ** FIRST_INTERVAL; each later one is as long as all before it.
FIRST_INTERVAL = -24
UNTHROWN = np.uint64(2 ** 64 - 1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of a block, and where each text's runs start."""
    words = tb.words(*tb.flat_bytes(texts))
    first, last = words.first[:-1], words.first[1:]
    counts = np.where(last > first, np.maximum(last - first - SHINGLE + 1, 1), 0)
    ends = np.cumsum(counts)
    start = np.repeat(first - (ends - counts), counts) + np.arange(counts.sum())
    end = np.minimum(start + SHINGLE, np.repeat(last, counts))
    return tb.range_hashes(tb.prefix_hashes(words.hash), start, end), np.concatenate([[0], ends])


def distinct_counts(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values per text in rising order, their texts, and how often each occurs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)])
    return hashes[new], text[new], np.diff(np.append(new, len(hashes)))


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative Poisson probabilities, up to where they reach 1."""
    k = np.arange(1, int(rate + 12 * rate ** 0.5 + 20))
    return np.cumsum(np.exp(-rate + np.concatenate([[0], np.cumsum(np.log(rate / k))])))


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest dart of each text at each of ``size`` coordinates; ``weights`` are whole numbers."""
    unit = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    regions = tb.mix(np.repeat(hashes, weights) + unit.astype(np.uint64) * np.uint64(tb.BASE))
    text = np.repeat(text, weights)
    earliest = np.full(texts * size, UNTHROWN)
    interval = 0
    while len(regions):
        width = 2.0 ** (FIRST_INTERVAL + max(0, interval - 1))
        seeds = tb.mix(regions + np.uint64((interval + 1) * 0xA24BAED4963EE407 % 2 ** 64))
        darts = np.searchsorted(poisson_steps(size * width), seeds / 2.0 ** 64, "right")
        hit = np.flatnonzero(darts)
        darts = darts[hit]
        number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = tb.mix(np.repeat(seeds[hit], darts) ^ (number + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        place = np.repeat(text[hit], darts) * size + (tb.mix(dart) % np.uint64(size)).astype(np.int64)
        # The interval comes first, then the time within it, so the smallest number is the earliest dart.
        np.minimum.at(earliest, place, np.uint64(interval << 57) | (dart >> np.uint64(7)))
        open_ = (earliest.reshape(texts, size) == UNTHROWN).any(1)[text]
        regions, text = regions[open_], text[open_]
        interval += 1
    return earliest.reshape(texts, size)


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document with words: one key per band of its signature."""
    for batch in tb.blocks(batches, block_bytes=tb.BLOCK_BYTES // 2):
        hashes, text, _ = distinct_counts(*shingles(batch["text"]))
        earliest = signatures(hashes, text, np.ones(len(hashes), np.int64), batch.num_rows, BANDS * ROWS)
        keys = np.zeros((batch.num_rows, BANDS), np.uint64)
        for row in range(ROWS):
            keys = tb.mix(keys + earliest[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
        full = np.unique(text)
        lists = pa.ListArray.from_arrays(np.arange(0, len(full) * BANDS + 1, BANDS, dtype=np.int32),
                                         pa.array(keys[full].reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(full)), lists], ["doc_id", "bands"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingle hashes of each document."""
    for batch in tb.blocks(batches):
        hashes, text, _ = distinct_counts(*shingles(batch["text"]))
        first = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(first, pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "runs"])


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``); the root is the smallest node.

    Large-star and small-star steps in turn hang nodes onto ever smaller neighbours until
    nothing changes.  Each step groups and joins the links; none gathers a node's neighbours.
    """
    def star(links: DataFrame, large: bool) -> DataFrame:
        down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
        around = down.union(down.select("v", "u")) if large else down
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = around.join(least, "u")
        out = moved.where("v > u" if large else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return (out if large else out.union(least.select("u", "m"))).where("a != b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = materialize(links.select("a", "b").distinct(), "links")
    before = None
    while (now := state(links)) != before:
        before, links = now, materialize(star(star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def shared_buckets(bands: DataFrame) -> DataFrame:
    """(``bucket``, ``doc_id``, ``weight``) of all buckets with several documents.

    ``weight`` counts a document's neighbours over all its buckets."""
    members = bands.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(sizes.hint("merge"), "bucket"), "buckets")
    return shared.drop("n").join(shared.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id")


def verified(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar."""
    common = F.size(F.array_intersect("runs", "other"))
    return materialize(
        pairs.hint("merge").join(runs.withColumnRenamed("doc_id", "a"), "a").hint("merge")
        .join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("other")), "b")
        .where(common >= threshold * (F.size("runs") + F.size("other") - common)).select("a", "b"), "links")


def rare_run_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``root`` that hold all similar ones of the documents in ``sets``.

    Runs have one order for all documents: those within one class first, then by frequency.  The first
    run that two similar texts share comes early in both, as only runs that the other lacks precede it:
    at most ``1 - threshold`` of a text's runs, and ``(1 - threshold) / (1 + threshold)`` of the smaller's."""
    each = sets.select("doc_id", "root", F.explode("runs").alias("run"))
    mixed = each.groupBy("run").agg(F.count("*").alias("n"), F.min("root").alias("r1"), F.max("root").alias("r2")).where(
        "r1 != r2").select("run", "n")
    ranked = each.join(mixed.hint("merge"), "run").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "run"))).alias("mixed"))
    early = materialize(
        sets.select("doc_id", "root", F.size("runs").alias("size")).join(ranked.hint("merge"), "doc_id")
        .select("doc_id", "root", "size", (F.col("size") - F.size("mixed")).alias("before"), F.posexplode("mixed").alias("at", "of"))
        .select("doc_id", "root", "size", F.col("of.run").alias("run"), (F.col("before") + F.col("at")).alias("rank"))
        .where(F.col("rank") <= (1 - threshold) * F.col("size") + 1e-6), "early")
    smaller = early.where(F.col("rank") <= (1 - threshold) / (1 + threshold) * F.col("size") + 1e-6).select(
        "run", F.col("doc_id").alias("a"), F.col("root").alias("a_root"), F.col("size").alias("a_size"),
        F.col("rank").alias("a_rank"))
    # Behind the first run that two texts share, both must have as many runs left as similar texts share.
    left = F.least(F.col("size") - F.col("rank"), F.col("a_size") - F.col("a_rank"))
    return smaller.hint("merge").join(early, "run").where(
        (F.col("root") != F.col("a_root")) & (F.col("a_size") <= F.col("size"))
        & (left >= threshold / (1 + threshold) * (F.col("size") + F.col("a_size")) - 1e-6)).select(
        F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def similar_classes(docs: DataFrame, bands: DataFrame, threshold: float) -> DataFrame:
    """(``node``, ``root``): classes of the documents in ``bands`` that have similar ones among them."""
    members = materialize(shared_buckets(bands), "members")
    runs = materialize(docs.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
                       .mapInArrow(shingle_sets, "doc_id bigint, runs array<bigint>"), "runs")
    pivots = members.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("low"))).alias("p")).select(
        "bucket", (-F.col("p.low")).alias("pivot"))
    pairs = members.join(pivots, "bucket").where("doc_id != pivot").select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
    roots = connected_components(verified(pairs, runs, threshold))
    members = materialize(members.select("bucket", "doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                          .withColumn("root", F.coalesce("root", "doc_id")), "members")
    several = members.groupBy("bucket").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 != r2")
    rest = members.join(several.hint("merge"), "bucket").select("doc_id", "root").distinct()
    sets = materialize(runs.join(rest.hint("merge"), "doc_id"), "rest")
    found = verified(rare_run_pairs(sets, threshold), runs, threshold)
    # The links left are few and join whole classes, so only the classes' roots are looked at again.
    known = members.select("doc_id", "root").distinct()
    between = found.join(known.select(F.col("doc_id").alias("a"), F.col("root").alias("ra")), "a").join(
        known.select(F.col("doc_id").alias("b"), F.col("root").alias("rb")), "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return known.join(joined, "root", "left").select(F.col("doc_id").alias("node"), F.coalesce("new_root", "root").alias("root"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near duplicates."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    # Copies are settled first, so that a text with very many of them makes no large bucket.
    digest = F.coalesce(F.unhex(F.sha2("text", 256)), F.col("doc_id").cast("string").cast("binary"))
    copies = materialize(docs.select("doc_id", digest.alias("digest")), "copies")
    firsts = materialize(copies.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "firsts")
    later = copies.join(firsts, "digest").where("doc_id != first_id").select("doc_id", "first_id")
    bands = materialize(docs.mapInArrow(band_keys, "doc_id bigint, bands array<bigint>"), "bands")
    roots = similar_classes(docs, bands.join(later, "doc_id", "left_anti"), threshold).withColumnRenamed("node", "first_id")
    return (copies.join(firsts, "digest").join(roots, "first_id", "left")
            .select("doc_id", F.coalesce("root", "first_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id of each class, and rows without an id."""
    extra = near_duplicate_classes(docs, threshold).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))
