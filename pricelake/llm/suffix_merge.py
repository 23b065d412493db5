"""Exact substring deduplication with a distributed merge sort of suffixes.

Every byte covered by a ``LENGTH``-byte string that also starts earlier (smaller ``doc_id``, or the
same document further left) is removed.  Strings are judged on the input.

Not every suffix has to be sorted.  Each string has one *anchor*: the place in it whose next
``GRAM`` bytes hash lowest.  Equal strings have the same anchor, so it is enough to sort the
suffixes that start at anchors, each with the bytes in front of it that its strings reach back to.

1. Anchors are ruled out by an exchange of hashes.  Equal strings agree in ``MARGIN`` bytes on one side of
   their anchor at least, so an anchor is left out if its bytes with those on either side occur only once.
2. Tasks sort the remaining suffixes of their texts and send them as front-coded runs: the length
   of the prefix shared with the suffix before, and the rest.  Suffixes that are equal in full
   within a task go on as one; the later ones are settled there.
3. A loser tree merges the runs of one slice.  It keeps the common prefix of every suffix with
   the last winner and compares only behind it.  The prefixes come out with the merged order.
4. Strings are equal if the suffixes around their anchors share enough bytes, by those prefixes,
   and the bytes before the anchors agree.  All but the first are removed.

Copies of a whole text are settled by their digest before step 1.

Defined results: rows without an id keep their text and match nothing; null and empty texts have no bytes; texts shorter than ``LENGTH`` keep all theirs;
rows with equal ``doc_id`` and text count as one, and each of them gets its result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import text_blocks as tb
from pricelake.llm.key_exchange import groups, repeated_parts, slice_count, slice_of
from pricelake.llm.sentence_spans import sliding_min
from pricelake.session import materialize

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM  # bytes that a string may have before its anchor
MARGIN = REACH // 2  # every string has as many on one side of its anchor's bytes
PLACE_BITS = np.uint64(31)
RUN_SCHEMA = ("slice int, settled boolean, shared binary, tails binary, sizes array<int>, fronts binary, "
              "docs array<bigint>, anchors array<bigint>, first array<int>, last array<int>")
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All anchors of a block in rising order: place, first and last string start, hash of the gram."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return (*(np.empty(0, np.int64),) * 3, np.empty(0, np.uint64))
    at = np.arange(len(data) - GRAM + 1)
    hashes = tb.range_hashes(tb.prefix_hashes(tb.BYTE_VALUES[data]), at, at + GRAM)
    lowest = sliding_min((hashes >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64), REACH + 1)
    place = (lowest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(n + 1, np.int8)  # string starts that stay within their text
    long = np.diff(offsets) >= LENGTH
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - LENGTH + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    place = place[start]
    new = np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1))[:len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    # Anchors have low hashes by choice; mixed again, they spread over all slices.
    return place[first], start[first], start[last], tb.mix(hashes[place[first]])


def anchor_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two keys for each anchor: its bytes with ``MARGIN`` more in front, and behind; 0 where no string has them."""
    place, first, last, _ = anchors(data, offsets)
    prefix = tb.prefix_hashes(tb.BYTE_VALUES[data])
    keys = np.zeros((len(place), 2), np.uint64)
    for side, chosen, before in ((0, place - first >= MARGIN, MARGIN), (1, place - last <= MARGIN, 0)):
        at = place[chosen] - before
        keys[chosen, side] = tb.mix(tb.range_hashes(prefix, at, at + GRAM + MARGIN) + np.uint64(side))
    return keys.ravel(), 2 * np.searchsorted(first, offsets)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of (prefix shared with the one before, suffix, label).

    Yields each suffix's prefix shared with the one yielded before it, and its label.  Players are
    compared by their prefix shared with the last winner first: the longer one is the smaller
    suffix, and only a tie needs bytes, from there on."""
    over = (-1, b"", -1)
    size = 1 << max(1, (len(runs) - 1).bit_length())
    players = [next(run, over) for run in runs] + [over] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes the one it shares with the winner."""
        (x, left, label), (y, right, other) = players[a], players[b]
        if x != y or x < 0:
            return (a, b) if x >= y else (b, a)
        both = shared_prefix(left, right, x)
        if left[both:] <= right[both:]:
            players[b] = (both, right, other)
            return a, b
        players[a] = (both, left, label)
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    champion = winners[1]
    while players[champion][0] >= 0:
        yield players[champion][0], players[champion][2]
        players[champion] = next(runs[champion], over)
        node = (champion + size) // 2
        while node:
            champion, losers[node] = play(champion, losers[node])
            node //= 2


def sorted_run(suffixes: list[bytes]) -> tuple[list[int], np.ndarray]:
    """Order of the suffixes, and each one's prefix shared with the one before."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    shared, before = np.zeros(len(order), np.uint8), b""
    for i, at in enumerate(order):
        shared[i] = shared_prefix(before, suffixes[at], 0)
        before = suffixes[at]
    return order, shared


def send_runs(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the suffixes at the anchors that ``places`` lists, one per block and slice."""
    for batch in tb.blocks(batches):
        data, offsets = tb.flat_bytes(batch["text"])
        place, start, end, hashes = anchors(data, offsets)
        base = np.searchsorted(start, offsets)
        listed = pc.fill_null(batch["places"], [])
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
        chosen = base[text] + listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64) // 2
        new = np.diff(chosen, prepend=-1) > 0  # both keys of an anchor may be listed
        text, chosen = text[new], chosen[new]
        doc, raw = batch["doc_id"].to_numpy()[text], data.tobytes()
        place, start, end, zero = place[chosen], start[chosen], end[chosen], offsets[text]
        part = slice_of(hashes[chosen], slices)
        fronts = [raw[a:b].rjust(REACH, b"\0") for a, b in zip(start.tolist(), place.tolist())]
        suffixes = [raw[a:b] for a, b in zip(place.tolist(), (end + LENGTH).tolist())]
        seen: dict[tuple[bytes, bytes, int], int] = {}
        settled = np.zeros(len(chosen), bool)
        for i in np.lexsort((place - zero, doc)).tolist():
            key = fronts[i], suffixes[i], int(place[i] - start[i])
            settled[i] = seen.setdefault(key, i) != i
        for done in (False, True):
            order, begin = groups(np.where(settled == done, part, -1), np.arange(len(part)))
            for rows in np.split(order, begin[1:]):
                if not len(rows) or settled[rows[0]] != done:
                    continue
                ranks, shared = ([], np.empty(0, np.uint8)) if done else sorted_run([suffixes[i] for i in rows])
                rows = rows if done else rows[ranks]
                tails = [] if done else [suffixes[i][n:] for i, n in zip(rows, shared.tolist())]
                yield pa.RecordBatch.from_pylist([{
                    "slice": int(part[rows[0]]), "settled": done, "shared": shared.tobytes(), "tails": b"".join(tails),
                    "sizes": [len(x) for x in tails], "fronts": b"" if done else b"".join(fronts[i] for i in rows),
                    "docs": doc[rows], "anchors": (place - zero)[rows], "first": (place - end)[rows],
                    "last": (place - start)[rows]}], RUN_ARROW)


RUN_ARROW = pa.schema([
    ("slice", pa.int32()), ("settled", pa.bool_()), ("shared", pa.binary()), ("tails", pa.binary()),
    ("sizes", pa.list_(pa.int32())), ("fronts", pa.binary()), ("docs", pa.list_(pa.int64())),
    ("anchors", pa.list_(pa.int64())), ("first", pa.list_(pa.int32())), ("last", pa.list_(pa.int32()))])


def read_run(row: dict, label: int) -> Iterator[tuple[int, bytes, int]]:
    """Suffixes of a front-coded run, numbered from ``label``."""
    suffix, at = b"", 0
    for shared, size in zip(row["shared"], row["sizes"]):
        suffix = suffix[:shared] + row["tails"][at:at + size]
        yield shared, suffix, label
        at, label = at + size, label + 1


def later_strings(shared: np.ndarray, fronts: np.ndarray, doc: np.ndarray, anchor: np.ndarray, first: np.ndarray,
                  last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of suffixes in merged order: which have strings that start earlier elsewhere, and how far
    before the anchor the first and the last of those begin.

    ``fronts`` holds the bytes before each anchor, nearest last.  Going back byte by byte, suffixes
    stay in one class while the bytes in front of them agree."""
    n = len(doc)
    age = np.empty(n, np.int64)
    age[np.lexsort((anchor, doc))] = np.arange(n)
    front = np.zeros(n, np.int64)
    nearest, farthest = np.full(n, LENGTH), np.full(n, -1)
    for back in range(REACH + 1):
        if back:
            _, front = np.unique(front << 8 | fronts[:, REACH - back], return_inverse=True)
        rows = np.flatnonzero((first <= back) & (back <= last))
        behind = np.cumsum(shared < LENGTH - back)[rows]
        order, begin = groups(behind * np.int64(n + 1) + front[rows], age[rows])
        later = np.ones(len(rows), bool)
        later[begin] = False
        rows = rows[order[later]]
        nearest[rows] = np.minimum(nearest[rows], back)
        farthest[rows] = back
    found = np.flatnonzero(farthest >= 0)
    return found, farthest[found], nearest[found]


def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all runs that came to this task and return the removed spans."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    for row in (r for r in rows if r["settled"]):
        at = np.array(row["anchors"])
        yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.array(at - row["last"]),
                                          pa.array(at - row["first"] + LENGTH)], ["doc_id", "start", "end"])
    rows = [r for r in rows if not r["settled"]]
    if rows:
        labels = np.cumsum([0, *(len(r["docs"]) for r in rows)]).tolist()
        merged = np.array(list(merge_runs([read_run(r, label) for r, label in zip(rows, labels)])), np.int64)
        shared, order = merged.T
        fronts = np.frombuffer(b"".join(r["fronts"] for r in rows), np.uint8).reshape(-1, REACH)[order]
        doc, anchor, first, last = (np.array([x for r in rows for x in r[c]], np.int64)[order]
                                    for c in ("docs", "anchors", "first", "last"))
        found, far, near = later_strings(shared, fronts, doc, anchor, first, last)
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(anchor[found] - far),
                                          pa.array(anchor[found] - near + LENGTH)], ["doc_id", "start", "end"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``: flattened, sorted, disjoint byte ranges to remove.

    ``text`` stays only where there are spans; ``n_bytes`` and ``digest`` (SHA-256) tell of the whole text."""
    slices = slice_count(docs)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = materialize(docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = materialize(digests.where(F.col("n_bytes") >= LENGTH).join(firsts, "digest").where("doc_id != first_id").select(
        "doc_id", F.lit(True).alias("copy")).distinct(), "copies")
    # All three joins below deal the same columns of the same rows by doc_id, so Spark shuffles the texts once.
    docs = docs.where("doc_id is not null")
    places = repeated_parts(docs.join(copies, "doc_id", "left_anti"), anchor_keys, later_only=False)
    spans = (docs.join(places, "doc_id").dropDuplicates(["doc_id"])
             .mapInArrow(lambda batches: send_runs(batches, slices), RUN_SCHEMA).repartition("slice")
             .mapInArrow(merge_slices, SPAN_SCHEMA).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    return digests.join(copies, "doc_id", "left").join(docs.join(spans, "doc_id").dropDuplicates(["doc_id"]), "doc_id", "left")


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains of each text: counts, digest and the bytes themselves where spans were cut."""
    for batch in tb.blocks(batches):
        rows = []
        for row in batch.to_pylist():
            removed, count, kept, digest = 0, 0, None, row["digest"]
            if row["copy"]:
                removed, count, kept = row["n_bytes"], 1, b""
            elif row["spans"]:
                raw, done, parts = row["text"].encode(), 0, []
                for span in row["spans"]:
                    if span["start"] > done or not count:
                        count += 1
                        parts.append(raw[done:span["start"]])
                    done = max(done, span["end"])
                kept = b"".join([*parts, raw[done:]])
                removed = len(raw) - len(kept)
            rows.append({"doc_id": row["doc_id"], "n_bytes": row["n_bytes"], "n_removed": removed, "n_spans": count,
                         "kept": kept, "kept_sha256": digest if kept is None else hashlib.sha256(kept).hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept", pa.binary()), ("kept_sha256", pa.string())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: sizes, ``kept`` (the remaining bytes; null where nothing went) and their digest."""
    return find_repeats(docs).mapInArrow(
        cut_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and the digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet")).drop("kept")
