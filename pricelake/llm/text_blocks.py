"""Arrow helpers: bounded blocks of texts as flat byte arrays, and hashed words in them.

Every operator that leaves Spark's own expressions works on such blocks.  A block holds
whole texts and, unless a single text is longer, no more than ``BLOCK_BYTES`` bytes, so a
task's memory does not depend on how many rows its partition has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose rows' ``sizes`` (null: 0) add up to at most ``limit``, or single rows."""
    totals = np.concatenate([[0], np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds at most ``block_bytes`` (or one row)."""
    for batch in batches:
        yield from slices(batch, pc.binary_length(batch[column]), block_bytes)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by underscores if ``df`` has such a column already."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text starts (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bytes() -> np.ndarray:
    """Byte table of plain words: A-Z lower-cased, digits and non-ASCII kept, the rest 0."""
    table = np.zeros(256, np.uint8)
    for first, last in ((48, 57), (97, 122), (128, 255)):
        table[first:last + 1] = np.arange(first, last + 1)
    table[65:91] = np.arange(97, 123)
    return table


WORD_BYTES = word_bytes()


class Words(NamedTuple):
    """Words of a block in reading order; ``first[d]`` is the index of text ``d``'s first word."""
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(2)
def powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, for ``2 ** bits`` exponents."""
    out = np.ones(1 << bits, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums of values weighted by powers of ``BASE``; see ``range_hashes``."""
    out = np.zeros(len(values) + 1, np.uint64)
    weights = powers(BASE, max(20, len(values).bit_length()))
    np.cumsum(values * weights[:len(values)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the value ranges [start, end); equal ranges hash alike wherever they lie."""
    inverse = powers(pow(BASE, -1, 1 << 64), max(20, len(prefix).bit_length()))
    return mix((prefix[end] - prefix[start]) * inverse[start]
               + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES) -> Words:
    """Find and hash the words: runs of bytes that ``table`` maps to something other than 0."""
    mapped = table[data]
    inside = mapped != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = range_hashes(prefix_hashes(BYTE_VALUES[mapped]), start, end)
    return Words(start, end, np.searchsorted(start, offsets), hashes)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


class HashFilter:
    """Membership of 64-bit hashes in a fixed set: a small bitmap first, then a sorted search."""

    def __init__(self, members: np.ndarray, bits: int = 22):
        self.members, self.shift = np.unique(members), np.uint64(64 - bits)
        self.bitmap = np.zeros(1 << bits, bool)
        self.bitmap[(self.members >> self.shift).astype(np.int64)] = True

    def __contains__(self, value) -> bool:
        return bool(self.find(np.array([value], np.uint64))[0])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = self.bitmap[(hashes >> self.shift).astype(np.int64)]
        at = np.flatnonzero(found)
        if len(at):
            near = np.searchsorted(self.members, hashes[at])
            near[near == len(self.members)] = 0
            found[at] = self.members[near] == hashes[at]
        return found
