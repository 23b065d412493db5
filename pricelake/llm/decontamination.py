"""Benchmark decontamination with a generalised suffix automaton of the test items.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.  A *window*
is ``window`` consecutive words of an item; an item with fewer words (but at least one) is a
single window.  A document word inside an occurrence of any window is *hit*.

The items' word sequences go into one automaton per block of ``block_words`` words, which
bounds what is broadcast.  More items mean more blocks, each a further step over the same
documents.  Tasks stream a document's words through the automaton and keep the length of the
longest match that ends at each word.  Stretches whose word triples never occur in any item
cannot hold a window; they are skipped by a vectorised test first.

Defined results: a null or empty text has no words and no hits; null or empty items have no
windows; repeated items count once per ``item_id``; items without an id still mark words, but
are not listed or counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import text_blocks as tb

FOUND = "spans array<bigint>, item_ids array<string>, n_words bigint, n_hit bigint"


class ItemAutomaton:
    """Suffix automaton of several word sequences that knows which items hold each window."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if len(words)]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.sizes = sorted({min(window, len(words)) for _, words in items})
        self.holders: dict[int, dict[int, set[str | None]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for _, state, length in self._walk(words.tolist()):
                if length >= size:
                    self.holders.setdefault(self._suffix(state, size), {}).setdefault(size, set()).add(item)
        self.gram = min([3, *self.sizes])
        self.grams = tb.HashFilter(np.concatenate(
            [np.empty(0, np.uint64), *(gram_hashes(words, self.gram) for _, words in items)]))

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` followed by ``word``, cloned where it also stands for longer strings."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its index, and the state and length of the longest match ending there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield i, state, length

    def _suffix(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Every window occurrence in ``words``: start, end, and the items that hold it."""
        for i, state, length in self._walk(words):
            for size in self.sizes:
                if length < size:
                    break
                if found := self.holders.get(self._suffix(state, size), {}).get(size):
                    yield i + 1 - size, i + 1, found

    def scan(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Window occurrences in a block of documents: document, start and end word, items."""
        if not self.sizes or len(words) < self.gram:
            return
        known = self.grams.find(gram_hashes(words, self.gram))
        for back in range(1, self.gram):  # a gram may not run into the next document
            at = first[1:-1] - back
            known[at[(at >= 0) & (at < len(known))]] = False
        starts, ends = tb.runs(known)
        long = ends - starts + self.gram - 1 >= self.sizes[0]
        for start, end in zip(starts[long].tolist(), (ends[long] + self.gram - 1).tolist()):
            document = int(np.searchsorted(first, start, "right")) - 1
            for a, b, items in self.windows(words[start:end].tolist()):
                yield document, start + a, start + b, items


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    start = np.arange(max(0, len(words) - size + 1))
    return tb.range_hashes(tb.prefix_hashes(words), start, start + size)


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Stream the items to the driver as hashed words, at most ``block_words`` (or one item) at a time."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        hashes = tb.words(*tb.flat_bytes(pa.array([row.text], pa.string()))).hash
        if block and size + len(hashes) > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id, hashes))
        size += len(hashes)
    yield block


def find_windows(docs: DataFrame, items: DataFrame, name: str = "found", window: int = 10,
                 block_words: int = 500_000) -> DataFrame:
    """Add the struct column ``name``: ``spans`` (start and end byte of each maximal run of hit
    words, flattened, in order), ``item_ids`` (sorted), ``n_words`` and ``n_hit``."""
    found = docs.withColumn(name, F.expr(f"from_json('{{}}', '{FOUND}')"))
    for block in item_blocks(items, block_words):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        found = found.mapInArrow(partial(_mark, automaton=automaton, name=name), found.schema)
    return found


def _mark(batches: Iterator[pa.RecordBatch], automaton: Broadcast, name: str) -> Iterator[pa.RecordBatch]:
    """Merge one block of items' hits into those of earlier blocks."""
    for batch in tb.blocks(batches):
        data, offsets = tb.flat_bytes(batch["text"])
        words = tb.words(data, offsets)
        hit = np.zeros(len(words.start), bool)
        earlier = batch[name].to_pylist()
        ids = [set(x["item_ids"] or ()) for x in earlier]
        for document, x in enumerate(earlier):
            for start, end in zip(*((x["spans"] or [])[i::2] for i in (0, 1))):
                a, b = np.searchsorted(words.start, [offsets[document] + start, offsets[document] + end])
                hit[a:b] = True
        for document, start, end, items in automaton.value.scan(words.hash, words.first):
            hit[start:end] = True
            ids[document] |= items
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
        found = []
        for document, (a, b, hits) in enumerate(zip(words.first[:-1], words.first[1:], n_hit.tolist())):
            starts, ends = tb.runs(hit[a:b]) if hits else ((), ())
            spans = [int(x - offsets[document]) for s, e in zip(starts, ends)
                     for x in (words.start[a + s], words.end[a + e - 1])]
            found.append({"spans": spans, "item_ids": sorted(ids[document] - {None}), "n_words": int(b - a), "n_hit": hits})
        at = batch.schema.get_field_index(name)
        yield batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type))


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut every run of hit words out of the texts; drop documents of which more than
    ``max_coverage`` is hit.  Documents without hits pass unchanged, and all columns stay."""
    name = tb.free_name(docs, "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch["text"].to_pylist(), batch.schema.get_field_index("text")
            for i, found in enumerate(batch[name].to_pylist()):
                if found["n_hit"]:
                    raw = texts[i].encode()
                    edges = [0, *found["spans"], len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    found = find_windows(docs, items, name, window)
    kept = found.where(F.col(name)["n_hit"] <= max_coverage * F.col(name)["n_words"])
    return kept.mapInArrow(cut, kept.schema).drop(name)


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_windows(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
