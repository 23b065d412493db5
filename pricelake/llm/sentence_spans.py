"""Substring deduplication by runs of consecutive sentences.

A sentence ends at a full stop, exclamation or question mark, or line break.  Longer ones are
cut behind words that the words around them determine, so that copies of a passage are cut
alike wherever they start.  A run begins at every sentence: at least ``RUN`` sentences and
``RUN_WORDS`` words.  Runs are hashed and compared across the whole corpus; a sentence inside any
run but the first of its kind (smallest ``doc_id``, then earliest place) is removed.

Case, punctuation and white space do not count in comparisons.  Repeated passages of 50 words
and more always hold such a run.

Defined results: null and empty texts have no sentences and stay as they are; a text that holds
fewer words than a run keeps everything; rows with equal ``doc_id`` and text count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.llm import text_blocks as tb
from pricelake.llm.key_exchange import repeated_parts

RUN, RUN_WORDS = 3, 20
#: In each stretch of this many words there is a cut.
CUT_WINDOW = 8
ARROW_COUNTS = pa.struct([("n_sentences", pa.int64()), ("n_removed", pa.int64())])
PLACE_BITS = np.uint64(30)
STOPS = np.isin(np.arange(256), list(b".!?\n"))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    n = len(values) - size + 1
    if n < 1:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[tb.Words, np.ndarray, np.ndarray]:
    """Words of a block, the first word of each sentence, and each text's first sentence."""
    words = tb.words(data, offsets)
    n = len(words.start)
    stops = np.concatenate([[0], np.cumsum(STOPS[data])])
    ends = np.ones(n, bool)
    ends[:-1] = stops[words.start[1:]] > stops[words.end[:-1]]
    ends[words.first[1:][words.first[1:] > 0] - 1] = True
    # The smallest hash of each window within a text marks a cut; the word's place breaks ties.
    ranked = (words.hash >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    last = np.repeat(words.first[1:], np.diff(words.first))[:max(0, n - CUT_WINDOW + 1)]
    cuts = sliding_min(ranked, CUT_WINDOW)[np.arange(len(last)) + CUT_WINDOW <= last]
    ends[(cuts & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)] = True
    begin = np.flatnonzero(np.append(True, ends[:-1])[:n])
    return words, begin, np.searchsorted(begin, words.first)


def run_ends(words: tb.Words, begin: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each sentence the sentence behind its run; 0 where the text ends before the run does."""
    limit = np.append(begin, len(words.start))
    end = np.maximum(np.searchsorted(limit, begin + RUN_WORDS), np.arange(len(begin)) + RUN)
    return np.where(end <= np.repeat(first[1:], np.diff(first)), end, 0)


def run_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each whole run, and each text's first run; whole runs come before the others in a text."""
    words, begin, first = sentences(data, offsets)
    end = run_ends(words, begin, first)
    whole = end > 0
    limit = np.append(begin, len(words.start))
    keys = tb.range_hashes(tb.prefix_hashes(words.hash), begin[whole], limit[end[whole]])
    return keys, np.concatenate([[0], np.cumsum(whole)])[first]


def cut_runs(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Take the sentences of the runs listed in the column ``name`` out of the texts, and put counts there."""
    for batch in tb.blocks(batches):
        data, offsets = tb.flat_bytes(batch["text"])
        words, begin, first = sentences(data, offsets)
        end, starts = run_ends(words, begin, first), words.start[begin]
        texts, counts = batch["text"].to_pylist(), []
        for i, places in enumerate(batch[name].to_pylist()):
            a, b = first[i], first[i + 1]
            gone = np.zeros(b - a + 1, int)
            if places:
                np.add.at(gone, places, 1)
                np.add.at(gone, end[a + np.array(places)] - a, -1)
            gone = np.cumsum(gone)[:-1] > 0
            if places:
                edges = np.append(starts[a:b], offsets[i + 1])
                kept = [data[edges[s]:edges[e]].tobytes() for s, e in zip(*tb.runs(~gone))]
                texts[i] = b"".join([data[offsets[i]:edges[0]].tobytes(), *kept]).decode()
            counts.append({"n_sentences": int(b - a), "n_removed": int(gone.sum())})
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        yield batch.set_column(batch.schema.get_field_index(name), name, pa.array(counts, ARROW_COUNTS))


def remove_repeated_spans(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` without repeated sentences, and the struct ``name`` with ``n_sentences`` and ``n_removed``.

    If ``docs`` has such a column, the new one gets an underscore.  Rows without an id keep all sentences."""
    name = tb.free_name(docs, name)
    found = repeated_parts(docs, run_keys, later_only=True)
    found = found.withColumnRenamed("places", name)
    counts = T.StructType([T.StructField(c, T.LongType()) for c in ("n_sentences", "n_removed")])
    return docs.join(found, "doc_id", "left").select(*docs.columns, name).mapInArrow(
        lambda batches: cut_runs(batches, name), T.StructType([*docs.schema, T.StructField(name, counts)]))


def sentence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without repeated passages, with counts of its sentences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "text", "spans.n_sentences", "spans.n_removed")
