"""Runs in the words of a text: stretches that repeat with a smallest period, as far as they reach.

Every run holds a repeat whose words form a Lyndon string, a *root*: one that sorts before all its own
endings, under some order of the words or under the reverse order.  So the longest Lyndon string at each
word, under both orders, gives all candidates.

1. Words that no repeated string of ``min_length / 2`` words covers are set aside: a run has none.
2. ``lyndon_lengths`` groups what is left by Baier's method, the first phase of a suffix sorter.  A
   group holds the suffixes that begin with one and the same longest Lyndon string.
3. Each root is extended to both sides as far as the words one period apart are equal, by the longest
   common extensions (``Extensions``).

Words are compared themselves, not by hashes that could collide.  Time grows like the number of words, times its
logarithm for the extensions.

Defined results: null, empty and blank texts have no words and no runs; rows are treated one by one, so
repeated rows and null ids do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm import text_blocks as tb

MIN_LENGTH = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon string that starts at each word; words below 0 separate texts.

    Groups are taken from the greatest down.  A suffix right before members of the group at hand
    extends its own string by theirs, once for each member that follows it directly."""
    size = len(words)
    before, after = list(range(-1, size)), list(range(1, size + 2))  # neighbours among the suffixes not taken yet
    order = np.argsort(words, kind="stable")
    order = order[np.searchsorted(words[order], 0):]
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, starts[1:])] if len(order) else []
    group = np.full(size + 1, -1)
    group[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    group = group.tolist()
    length, below = [1] * len(members), list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    result = [0] * size
    current = len(members) - 1
    while current >= 0:
        step = length[current]
        followed: list[list[int]] = []
        last = -2
        for i in members[current]:
            if group[i] == current:
                result[i] = step
                left, right = before[i], after[i]
                before[right], after[left] = left, right
                if left == last:
                    followed[-1][1] += 1
                elif group[left] >= 0:
                    followed.append([left, 1])
                    last = left
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in followed:
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            suffixes = moved[times, old]
            members.append(suffixes)
            for i in suffixes:
                group[i] = new
            length.append(length[old] + times * step)
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
        members[current] = None
        current = below[current]
    return np.array(result, np.int64)


class Extensions:
    """Longest common extensions: equal strings of 1, 2, 4, ... words have equal numbers."""

    def __init__(self, words: np.ndarray):
        self.levels, step = [words.astype(np.int64)], 1
        while 2 * step < len(words):
            level = self.levels[-1]
            pairs, numbers = np.unique(level[:-step] * (len(words) + 1) + level[step:], return_inverse=True)
            if len(pairs) == len(numbers):
                break
            self.levels.append(numbers)
            step *= 2

    def match(self, one: np.ndarray, two: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``one`` on equal those from ``two`` on; or those in front of them."""
        total = np.zeros(len(one), np.int64)
        for power in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[power], 1 << power
            a, b = (one + total, two + total) if forward else (one - total - step, two - total - step)
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(level))
            total += step * (inside & (level[a * inside] == level[b * inside]))
        return total


def repeated_stretches(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches covered by strings of ``size`` words that their text has twice.

    ``first`` holds each text's first word and the end.  A rare hash collision only makes a stretch longer."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = tb.prefix_hashes(tb.mix(words.astype(np.uint64) + np.uint64(1)))
    start = np.flatnonzero(text[:len(words) - size + 1] == text[size - 1:])
    keys = tb.range_hashes(hashes, start, start + size) ^ tb.mix(text[start].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = start[order[np.append(same, False) | np.append(False, same)]] if len(start) else start
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    covered = np.cumsum(change[:-1]) > 0
    begins = covered & np.append(True, ~covered[:-1] | (text[1:] != text[:-1]))
    ends = covered & np.append(~covered[1:] | (text[1:] != text[:-1]), True)
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def runs_of(words: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """(start, end, period) of every run, in order; positions count over all texts."""
    begins, ends = repeated_stretches(words, first, min_length // 2)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    sizes = ends - begins + 1  # each stretch is followed by a separator
    place = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    separators = np.cumsum(sizes) - 1
    _, dense = np.unique(words[place % len(words)], return_inverse=True)
    marked = dense.astype(np.int64)
    marked[separators] = marked.max() + 1 + np.arange(len(separators))
    _, marked = np.unique(marked, return_inverse=True)
    extensions = Extensions(marked)
    found = []
    for ordered in (dense, dense.max() - dense):
        ordered = ordered.copy()
        ordered[separators] = -1
        period = lyndon_lengths(ordered)
        root = np.flatnonzero(period)
        next_one = root + period[root]
        root = root[(marked[next_one] == marked[root]) | (marked[root - 1] == marked[next_one - 1])]
        period = period[root]
        start = root - extensions.match(root, root + period, False)
        end = root + period + extensions.match(root, root + period, True)
        run = end - start >= np.maximum(2 * period, min_length)
        found.append(np.column_stack([place[start[run]], place[end[run] - 1] + 1, period[run]]))
    return np.unique(np.concatenate(found), axis=0)


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``: the words joined by one space, without a run's repeats.

    A run has at least ``min_length`` words and two periods.  Of each run the first period stays, unless
    another run drops it.  Columns with these names are kept and the new ones get underscores."""
    names = [tb.free_name(docs, "runs"), tb.free_name(docs, "collapsed")]
    schema = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, text):
            split = [(value or b"").split() for value in batch[text].cast(pa.large_binary()).to_pylist()]
            first = np.cumsum([0, *map(len, split)])
            numbers = defaultdict(count().__next__)
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, first[-1])
            found = runs_of(words, first, min_length)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            text_of = np.searchsorted(first, found[:, 0], "right") - 1
            for d in np.unique(text_of):
                split[d] = [word for word, stays in zip(split[d], kept[first[d]:first[d + 1]].tolist()) if stays]
            runs = pa.StructArray.from_arrays(
                [pa.array(found[:, 0] - first[text_of]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                fields=list(schema))
            offsets = np.searchsorted(text_of, np.arange(len(split) + 1)).astype(np.int32)
            collapsed = pa.array(map(b" ".join, split), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), runs), collapsed],
                                             [*batch.schema.names, *names])

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(find, f"{out}, `{names[0]}` {RUNS}, `{names[1]}` string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
