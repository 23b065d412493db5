"""Find hashed parts that occur in several places of a corpus.

Every text becomes a sequence of 64-bit keys.  Each block of texts settles its own repeats and
sends only the first place of each key on, with a note whether it was repeated there, so a part
that most documents share does not pile up in one task.  Keys travel as arrays, one row per block and bucket; a bucket is a slice of the
key space, and each shuffle partition gets several.  Answers go back the same way, by slices
of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricelake.llm import text_blocks as tb

KeysOf = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
COLUMNS = ["bucket", "settled", "keys", "docs", "places", "shared"]
SCHEMA = "bucket int, settled boolean, keys array<bigint>, docs array<bigint>, places array<int>, shared array<boolean>"
ARROW = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("keys", pa.list_(pa.int64())),
                   ("docs", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("shared", pa.list_(pa.bool_()))])


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def slice_count(df: DataFrame) -> int:
    """Several slices for each shuffle partition, so that partitions come out even."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Which of equal slices of the hash space each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)


def groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the columns, and where equal values of the first one begin in it."""
    order = np.lexsort(columns[::-1])
    key = columns[0][order]
    return order, np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])


def marked(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, shared: np.ndarray,
           later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the repeated parts, and of the first place of every key.

    Entries with the same document and place are one place.  With ``later_only`` all places but the first are
    repeated.  Otherwise all places of a key are, if it has several or one is known as ``shared`` with others."""
    order, begin = groups(keys, docs, places)
    sizes = np.diff(np.append(begin, len(keys)))
    head = np.repeat(order[begin], sizes)
    repeated = (docs[order] != docs[head]) | (places[order] != places[head])
    if not later_only and len(begin):
        repeated = np.repeat(np.logical_or.reduceat(repeated | shared[order], begin), sizes)
    return order[repeated], order[begin]


def repeated_parts(docs: DataFrame, keys_of: KeysOf, later_only: bool) -> DataFrame:
    """(``doc_id``, ``places``): which keys of each document occur elsewhere too.

    ``keys_of`` turns a block's bytes and text offsets into keys and the texts' first keys; key 0 is none.
    Places count from 0 within a document and come in rising order.  Documents without any are left out, and
    so are those without an id."""
    buckets = slice_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            data, offsets = tb.flat_bytes(batch["text"])
            keys, first = keys_of(data, offsets)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            places = (np.arange(len(keys)) - first[text]).astype(np.int32)
            shared = np.zeros(len(keys), bool)
            columns = [c[keys != 0] for c in (keys, batch["doc_id"].to_numpy()[text], places, shared)]
            keys, shared = columns[0], columns[3]
            repeated, heads = marked(*columns, later_only)
            shared[repeated] = True
            for settled, chosen in ((True, repeated), (False, heads)):
                bucket = slice_of(tb.mix(columns[1][chosen].view(np.uint64)) if settled else keys[chosen], buckets)
                order, begin = groups(bucket, chosen)
                chosen, ends = chosen[order], np.append(begin, len(order))
                if len(begin):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket[order][begin]), pa.array(np.full(len(begin), settled)),
                         lists(keys[chosen].view(np.int64), ends), *(lists(c[chosen], ends) for c in columns[1:])], COLUMNS)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=ARROW) for b in batches], ARROW)
        known, rows = rows.filter(rows["settled"]), rows.filter(pc.invert(rows["settled"]))
        keys, doc, place, shared = (flat(rows[c]) for c in COLUMNS[2:])
        repeated, _ = marked(keys, doc, place, shared, later_only)
        doc = np.concatenate([doc[repeated], flat(known["docs"])])
        place = np.concatenate([place[repeated], flat(known["places"])])
        bucket = slice_of(tb.mix(doc.view(np.uint64)), buckets)
        order, begin = groups(bucket, doc, place)
        ends = np.append(begin, len(order))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][begin]), lists(doc[order], ends), lists(place[order], ends)],
                                         ["bucket", "docs", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        doc, place = (np.concatenate([np.empty(0, kind), *(b[c].flatten().to_numpy(zero_copy_only=False) for b in rows)])
                      for c, kind in (("docs", np.int64), ("places", np.int32)))
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))[:len(doc)]
        doc, place = doc[new], place[new]
        begin = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
        yield pa.RecordBatch.from_arrays([pa.array(doc[begin]), lists(place, np.append(begin, len(doc)))], ["doc_id", "places"])

    sent = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(send, SCHEMA).repartition("bucket")
    met = sent.mapInArrow(meet, "bucket int, docs array<bigint>, places array<int>").repartition("bucket")
    return met.mapInArrow(gather, "doc_id bigint, places array<int>")
