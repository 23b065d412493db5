"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A block's texts are cut before each run of spaces, since no piece reaches across such a cut,
and only distinct words are encoded.  Long words are also cut wherever no piece that occurs in them
reaches across.  Their characters lie in one flat array.  Each round finds
the best-ranked pair of every word with a segmented minimum, merges it leftmost first in all
words at once, and closes the gaps; words without a mergeable pair leave the array.  In long words a pair
only has to be the best for as far as the longest piece reaches: a merge further off can't touch it first.

Ids equal those of the sentencepiece library for BPE models with byte fallback and without
normalisation rules, user-defined or unused pieces; other models are refused.

Defined results: null and empty texts have no ids; no ids decode to an empty text; bytes that
form no valid UTF-8 decode to U+FFFD each.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.llm import text_blocks as tb
from pricelake.llm.sentence_spans import sliding_min

SPACE = "▁"
NONE = np.iinfo(np.int32).max
BLOCK_IDS = 1 << 19  # decoded at a time
LONG_WORD = 256  # bytes
MODEL_FILE = "piece_bpe_32k.model"
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def take_ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Indices start[0]..end[0]-1, start[1]..end[1]-1, ... in one array."""
    sizes = end - start
    before = np.cumsum(sizes) - sizes
    return np.repeat(start - before, sizes) + np.arange(sizes.sum())


class PieceCodec:
    """Vocabulary tables of a SentencePiece model, with encoding and decoding of whole blocks."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, rules, kinds = proto.trainer_spec, proto.normalizer_spec, [p.type for p in proto.pieces]
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or {4, 5} & set(kinds) or any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")
        self.size = len(kinds)
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if kinds[i] == 1}
        ranks = {s: r for r, s in enumerate(sorted({-proto.pieces[i].score for i in normal.values()}))}
        self.rank = np.full(self.size, NONE, np.int32)
        self.rank[list(normal.values())] = [ranks[-proto.pieces[i].score] for i in normal.values()]
        self.character = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        self.character[ord(" ")] = self.character[ord(SPACE)]
        self._build_pairs(normal)
        spelled = [np.frombuffer(p.replace(SPACE, " ").encode(), np.uint8) for p in normal]
        self.piece_sizes = sorted({len(p) for p in spelled} - {1})
        self.reach = max(map(len, normal))
        self.piece_hashes = tb.HashFilter(np.concatenate([
            tb.range_hashes(tb.prefix_hashes(tb.BYTE_VALUES[p]), np.array([0]), np.array([len(p)])) for p in spelled]))
        self.bytes = np.zeros(256, np.int64)
        texts = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        for i, kind in enumerate(kinds):
            if kind == 6:
                self.bytes[int(proto.pieces[i].piece[3:5], 16)] = i
                texts[i] = bytes([int(proto.pieces[i].piece[3:5], 16)])
            elif kind != 1:
                texts[i] = " ⁇ ".encode() if kind == 2 else b""
        self.starts_word = np.array([k == 1 and p.piece.startswith(SPACE) for k, p in zip(kinds, proto.pieces)])
        self.text_ends = np.cumsum([len(x) for x in texts])
        self.text_starts = self.text_ends - [len(x) for x in texts]
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def _build_pairs(self, normal: dict[str, int]) -> None:
        """Sorted keys of all pairs of symbols that form a piece, and that piece."""
        def symbol(text: str) -> int | None:
            return normal.get(text, int(self.character[ord(text)]) if len(text) == 1 else None)

        pairs = [(a, b, i) for piece, i in normal.items() for k in range(1, len(piece))
                 if (a := symbol(piece[:k])) is not None and (b := symbol(piece[k:])) is not None]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = self._key(left, right)
        order = np.argsort(keys)
        self.pair_keys, self.merged = np.append(keys[order], -1), np.append(merged[order], 0)
        # A piece may merge everywhere in a word at once if all that it can grow into ranks lower.
        counts = np.bincount(self.rank[self.rank < NONE])
        self.at_once = (self.rank < NONE) & (counts[np.minimum(self.rank, len(counts) - 1)] == 1)
        for part in (left, right):
            inner = part < self.size
            early = self.rank[merged[inner]] <= self.rank[part[inner]]
            self.at_once[part[inner][early]] = False

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self.size + 0x110000) + right

    def _pairs(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol: the piece it forms with the next one of its word, and that piece's rank."""
        keys = self._key(symbols[:-1], symbols[1:])
        at = np.searchsorted(self.pair_keys[:-1], keys)
        found = (self.pair_keys[at] == keys) & (words[:-1] == words[1:])
        piece = np.where(found, self.merged[at], 0)
        return np.append(piece, 0), np.append(np.where(found, self.rank[piece], NONE), NONE)

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no pair remains; ``words`` numbers each symbol's word in rising order."""
        done = []
        while len(symbols):
            piece, rank = self._pairs(symbols, words)
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            sizes = np.diff(np.append(starts, len(words)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NONE
            done.append((symbols[over], words[over]))
            if sizes.max() > LONG_WORD:
                edge = np.full(self.reach, NONE, np.int32)
                nearby = sliding_min(np.concatenate([edge, rank, edge]), 2 * self.reach + 1)[:len(rank)]
                best = np.where(np.repeat(sizes > LONG_WORD, sizes), nearby, best)
            chosen = (rank == best) & (rank < NONE)
            at = np.flatnonzero(chosen)
            if not len(at):
                break
            # Of overlapping equal pairs every second one merges, counted from the left.
            run_start = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            run_sizes = np.diff(np.append(run_start, len(at)))
            place = np.arange(len(at)) - np.repeat(run_start, run_sizes)
            leftmost = (np.diff(words[at], prepend=-1) > 0) | (np.diff(at, prepend=-self.reach - 1) > self.reach)
            head = at[run_start]  # a run that goes on to the left of what was chosen has to wait
            whole = (head == 0) | (rank[head - 1] != rank[head]) | (words[head - 1] != words[head])
            at = at[np.where(self.at_once[piece[at]], place % 2 == 0, leftmost) & np.repeat(whole, run_sizes)]
            symbols[at] = piece[at]
            left = ~over
            left[at + 1] = False
            symbols, words = symbols[left], words[left]
        symbols, words = (np.concatenate(x) for x in zip(*done)) if done else (symbols, words)
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as byte ranges, and where each word's ids start."""
        at = take_ranges(start, end)
        raw = data[at]
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        words = np.repeat(np.arange(len(start)), end - start)[(raw & 0xC0) != 0x80]
        symbols, words = self.merge(self.character[points], words)
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            raws = [chr(x).encode() for x in (symbols[unknown] - self.size).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(x) for x in raws]
            spelled = np.repeat(symbols >= self.size, sizes)
            symbols, words = np.repeat(symbols, sizes), np.repeat(words, sizes)
            symbols[spelled] = self.bytes[np.frombuffer(b"".join(raws), np.uint8)]
        return symbols, np.searchsorted(words, np.arange(len(start) + 1))

    def _cuts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places within long words across which no piece of the vocabulary lies, so none is ever merged there."""
        long = end - start > LONG_WORD
        at = take_ranges(start[long], end[long])
        raw = data[at]
        prefix, covered = tb.prefix_hashes(tb.BYTE_VALUES[raw]), np.zeros(len(raw) + 1, np.int64)
        for size in self.piece_sizes:
            first = np.arange(max(0, len(raw) - size + 1))
            found = first[self.piece_hashes.find(tb.range_hashes(prefix, first, first + size))]
            covered[found + 1] += 1
            covered[found + size] -= 1
        return at[(np.cumsum(covered[:-1]) == 0) & ((raw & 0xC0) != 0x80)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        filled = pc.greater(pc.binary_length(texts), 0)
        texts = pc.if_else(filled, pc.binary_join_element_wise("", texts, " "), texts)
        data, offsets = tb.flat_bytes(texts)
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[offsets < len(data)]] = True
        start = np.flatnonzero(begins)
        cuts = self._cuts(data, start, np.append(start[1:], len(data)))
        if len(cuts):
            start = np.union1d(start, cuts)
        end = np.append(start[1:], len(data))
        codes, distinct = pd.factorize(tb.range_hashes(tb.prefix_hashes(tb.BYTE_VALUES[data]), start, end))
        sample = np.empty(len(distinct), np.int64)
        sample[codes] = np.arange(len(codes))
        ids, first = self._encode_words(data, start[sample], end[sample])
        ends = np.concatenate([[0], np.cumsum(np.diff(first)[codes])])
        return ids[take_ranges(first[codes], first[codes + 1])], ends[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each range of ids."""
        start, end = self.text_starts[ids], self.text_ends[ids]
        spelled = np.flatnonzero(start < end)  # control pieces have no text
        heads = np.append(spelled, len(ids))[np.searchsorted(spelled, first[:-1])]
        heads = heads[heads < first[1:]]
        heads = heads[self.starts_word[ids[heads]]]
        start[heads] += 1  # the space that encoding put in front
        raw = self.texts[take_ranges(start, end)].tobytes()
        at = np.concatenate([[0], np.cumsum(end - start)])[first].tolist()
        return [raw[a:b].decode("utf-8", "each_byte") for a, b in zip(at, at[1:])]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, name: str = "ids") -> DataFrame:
    """Add the ids of ``text`` as an array column, replacing a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in tb.blocks(batches):
            ids, first = codec.encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield batch.append_column(name, lists)

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, model: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of an array column of ids, replacing a column of that name."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in (x for b in batches for x in tb.slices(b, pc.list_value_length(b[ids]), BLOCK_IDS)):
            lists = pc.fill_null(batch[ids], [])
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), first.astype(np.int64))
            yield batch.append_column(name, pa.array(texts, pa.string()))

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(name, T.StringType())]))


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids, and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in tb.blocks(batches):
            ids, first = codec.encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pc.cast(pa.array(ids), pa.string()))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(first), pa.int64()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in pc.binary_join(lists, ",")]),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in codec.decode(ids, first)])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return round_trip_digests(spark.read.parquet(f"{tables}/documents.parquet"), read_model())
