"""Token ids packed into rows of a fixed length, for training without padding waste.

Texts become ids of a byte-level vocabulary, each followed by the end id.  Documents longer than
a row are cut into full rows and a rest, so no id is lost.  The pieces of a block are packed by
best fit, longest first: each goes into the open row with the least room that still holds it,
which a segment tree over the possible amounts of room finds in logarithmic time.

A packed row has the id matrix row (``ids``, little-endian 16-bit, or 32-bit for vocabularies of more
than 65,536 ids, filled up with the end id), the cumulative segment lengths (``segment_ends``, from 0), and
``positions``, which start anew with every segment.  ``doc_ids`` and ``doc_starts`` tell which ids of
which document a segment holds; ``unpack`` puts the documents together again.

Defined results: null and empty texts consist of the end id alone.  Rows without an id are packed too, with
a null in ``doc_ids``.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import text_blocks as tb

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's training text was cut into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of which the word pattern can't take any amount at once.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
BLOCK_BYTES = 8 << 20
PACKS = pa.schema([("ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()),
                   ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))])
PACK_SCHEMA = "ids binary, segment_ends array<int>, positions binary, doc_ids array<bigint>, doc_starts array<bigint>"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary file's byte sequences and ids; by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


class Coder:
    """Byte-level ids of whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """White space is one word, but for its last character if a word follows; long ones are cut out that way first."""
        ids, done = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self.words.encode_ordinary(text[done:space.start()]) + self.spaces.encode_ordinary(text[space.start():end])
            done = end
        return ids + self.words.encode_ordinary(text[done:])


class RoomTree:
    """Segment tree over the room in open rows: finds the smallest sufficient room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.rows[room])
        while node := node // 2:
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._mark(room)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        row = self.rows[room].pop()
        self._mark(room)
        return room, row


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers; every piece is at most ``length`` long."""
    tree, rows = RoomTree(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        room, row = tree.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            tree.put(room - size, row)
    return rows


def pack_block(ids: np.ndarray, first: np.ndarray, docs: np.ndarray, length: int, end_id: int, kind: type) -> Iterator[dict]:
    """Packed rows of one block of documents, whose ids lie one after another."""
    sizes = np.diff(first)
    counts = -(-sizes // length)
    doc = np.repeat(np.arange(len(docs)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    size = np.minimum(length, sizes[doc] - start)
    for pieces in best_fit(size, length):
        row, positions = np.full(length, end_id, kind), np.zeros(length, kind)
        ends = np.concatenate([[0], np.cumsum(size[pieces])])
        for piece, a, b in zip(pieces, ends, ends[1:]):
            at = first[doc[piece]] + start[piece]
            row[a:b], positions[a:b] = ids[at:at + b - a], np.arange(b - a)
        yield {"ids": row.tobytes(), "segment_ends": ends, "positions": positions.tobytes(),
               "doc_ids": docs[doc[pieces]], "doc_starts": start[pieces]}


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048) -> DataFrame:
    """Packed rows of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end_id = max(ranks.values()) + 1
    kind = np.uint16 if end_id < 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in tb.blocks(batches, block_bytes=BLOCK_BYTES):
            lists = [np.array([*coder.encode(x or ""), end_id], kind) for x in batch["text"].to_pylist()]
            first = np.cumsum([0, *map(len, lists)])
            rows = pack_block(np.concatenate(lists), first, np.array(batch["doc_id"].to_pylist(), object), length, end_id, kind)
            yield pa.RecordBatch.from_pylist(list(rows), PACKS)

    return docs.select("doc_id", "text").mapInArrow(run, PACK_SCHEMA)


def unpack(rows: list[dict], kind: type = np.uint16) -> dict[int, np.ndarray]:
    """The ids of each document in packed rows, with the end id."""
    parts: dict[int, list[tuple[int, np.ndarray]]] = {}
    for row in rows:
        ids = np.frombuffer(row["ids"], kind)
        for doc, start, a, b in zip(row["doc_ids"], row["doc_starts"], row["segment_ends"], row["segment_ends"][1:]):
            parts.setdefault(doc, []).append((start, ids[a:b]))
    return {doc: np.concatenate([x for _, x in sorted(found, key=lambda p: p[0])]) for doc, found in parts.items()}


def token_packs(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed rows of 2,048 ids."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), read_ranks())
