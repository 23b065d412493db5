"""Marked ranges of a text: a column of (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm import text_blocks as tb

Span = tuple[str, int, int]
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                      T.StructField("end", T.LongType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def add_spans(docs: DataFrame, find: Callable[[list[str]], list[list[Span]]], name: str) -> DataFrame:
    """Add what ``find`` returns for each block of texts (null: empty) as column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            found = find([x or "" for x in batch["text"].to_pylist()])
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found]
            yield batch.append_column(name, pa.array(rows, ARROW_SPANS))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, SPAN_TYPE)]))


def in_order(spans: list[Span], kinds: list[str]) -> list[Span]:
    """By start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, kind)).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
