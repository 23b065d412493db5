"""Personal data: fixed patterns, and a skip-chain conditional random field around them.

E-mail and IP addresses, payment cards and phone numbers follow fixed patterns.  Fragments and
variants escape those, for instance the last part of a number that was written out earlier.
The random field labels every token with a digit or an ``@``: neighbours in the text share a
chain potential, and distant tokens with the same digits or letters share a skip potential.
Loopy message passing then makes the labels of a document agree.  Tokens that it is sure of and
no pattern covers become spans of kind ``address`` or ``number``.

The field is fitted by pseudo-likelihood on at most ``sample_docs`` documents, with the patterns'
matches as labels: half of them from all documents, half from those with a match, each time those
with the lowest hashed ids.

Defined results: null and empty texts have no spans; where no document with an id has a match of any
pattern there is no field, and the fixed patterns alone decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm import spans as sp
from pricelake.llm import text_blocks as tb

PATTERN_KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", "address", "number"]
KINDS = [*PATTERN_KINDS, *LABELS[1:]]
LABEL_OF = {"email": 1, "ip": 1, "card": 2, "phone": 2}

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[sp.Span]:
    """Each ``@`` with the longest local part before it and the longest domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[sp.Span]:
    """All matches of the fixed patterns that pass their checks."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sp.in_order(found, KINDS)


def describe(token: str) -> list[float]:
    """Features of a token's form."""
    digits = re.sub("[^0-9]", "", token)
    n, parts = len(digits), token.split(".")
    return [1.0, "@" in token, token.startswith("+"), "(" in token, "-" in token.strip("-"),
            any(c.isalpha() for c in token), len(parts) == 4 and all(x.isdigit() and len(x) < 4 for x in parts), n <= 2, n == 3,
            4 <= n <= 6, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 19, n > 19, 12 <= n <= 19 and luhn(digits)]


def key_of(token: str) -> str | None:
    """What distant tokens must share to influence each other: their digits, or a whole address."""
    if "@" in token:
        return token.lower()
    digits = re.sub("[^0-9]", "", token)
    return digits if len(digits) >= 4 else None


class Graph:
    """Tokens of several documents with their chain edges (type 0) and skip edges (type 1)."""

    def __init__(self):
        self.features: list[list[float]] = []
        self.edges: list[tuple[int, int, int]] = []

    def add(self, text: str) -> list[tuple[int, int]]:
        """Take in a document; returns its tokens' places, without punctuation around them."""
        places, last, seen = [], None, {}
        for m in TOKEN.finditer(text):
            bare = m[0].strip(".,;:!?\"'<>[]{}#*$%&|=")
            if not bare:
                continue
            node, start = len(self.features), m.start() + m[0].index(bare)
            places.append((start, start + len(bare)))
            self.features.append(describe(bare))
            if last is not None and text[last:m.start()].isspace():
                self.edges.append((node - 1, node, 0))
            last, key = m.end(), key_of(bare)
            if key in seen:  # each occurrence with the one before, so edges grow with tokens
                self.edges.append((seen[key], node, 1))
            if key:
                seen[key] = node
        return places

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        edges = np.array(self.edges, np.int64).reshape(-1, 3)
        both = np.concatenate([edges, edges[:, [1, 0, 2]]])  # edge e runs back as edge e + n, and vice versa
        return np.array(self.features, float).reshape(-1, len(describe(""))), both


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


class Field(NamedTuple):
    """Weights of the features per label, and symmetric potentials of the two edge types."""
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, features: np.ndarray, edges: np.ndarray, steps: int = 12) -> np.ndarray:
        """Label probabilities of every token by damped loopy belief propagation."""
        unary, half = features @ self.weights, len(edges) // 2
        source, target, kind = edges.T
        back = np.roll(np.arange(len(edges)), half)
        messages = np.zeros((len(edges), len(LABELS)))
        for _ in range(steps if len(edges) else 0):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            scores = (belief[source] - messages[back])[:, :, None] + self.potentials[kind]
            new = np.logaddexp.reduce(scores, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.mean(1, keepdims=True))
        np.add.at(unary, target, messages)
        return softmax(unary)


def fit_field(features: np.ndarray, edges: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.05,
              ridge: float = 1e-3) -> Field:
    """Maximise each label's likelihood given its neighbours' labels (Adam with an L2 penalty)."""
    source, target, kind = edges.T
    truth, n = np.eye(len(LABELS))[labels], len(labels)
    around = np.zeros((n, 2, len(LABELS)))
    np.add.at(around, (target, kind), truth[source])
    inputs = np.concatenate([features, around.reshape(n, -1)], 1)
    weights = np.zeros((inputs.shape[1], len(LABELS)))
    mean, square, d = np.zeros_like(weights), np.zeros_like(weights), features.shape[1]
    for step in range(1, steps + 1):
        slope = inputs.T @ (softmax(inputs @ weights) - truth) / n + ridge * weights
        pairs = slope[d:].reshape(2, len(LABELS), -1)
        slope[d:] = ((pairs + pairs.transpose(0, 2, 1)) / 2).reshape(-1, len(LABELS))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Field(weights[:d], weights[d:].reshape(2, len(LABELS), -1))


def labelled_graph(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of the texts, labelled by the pattern that covers them."""
    graph, labels = Graph(), []
    for text in texts:
        matches = pattern_spans(text)
        for start, end in graph.add(text):
            labels.append(next((LABEL_OF[k] for k, a, b in matches if a < end and start < b), 0))
    return *graph.arrays(), np.array(labels, np.int64)


def with_matches(docs: DataFrame) -> DataFrame:
    """Ids of the documents in which a pattern matches."""
    def run(batches: Iterator[tb.pa.RecordBatch]) -> Iterator[tb.pa.RecordBatch]:
        for batch in tb.blocks(batches):
            yield batch.filter(tb.pa.array([bool(pattern_spans(x)) for x in batch["text"].to_pylist()], tb.pa.bool_())).select(["doc_id"])

    return docs.select("doc_id", "text").where("text rlike '[0-9@]'").mapInArrow(run, docs.select("doc_id").schema)


def learn_field(docs: DataFrame, sample_docs: int = 5_000) -> Field | None:
    """Fit the field on the bounded sample; only stretches around candidate tokens reach the driver."""
    docs = docs.where("doc_id is not null")
    halves = [part.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs // 2) for part in (docs, with_matches(docs))]
    ids = halves[0].union(halves[1])
    keep = F.regexp_replace("text", r"(?<!\S)[^\s0-9@]++(?!\S)", "_")  # words that can't be candidates
    rows = docs.join(F.broadcast(ids), "doc_id", "left_semi").where("text rlike '[0-9@]'").select("doc_id", keep.alias("text"))
    features, edges, labels = labelled_graph([r.text for r in sorted(rows.collect(), key=lambda r: r.doc_id)])
    return fit_field(features, edges, labels) if labels.any() else None


def personal_spans(texts: list[str], field: Field | None, sure: float = 0.8) -> list[list[sp.Span]]:
    """Pattern matches of each text, and what the field adds to them."""
    found = [pattern_spans(text) for text in texts]
    graph = Graph()
    places = [graph.add(text) for text in texts] if field else []
    if not graph.features:
        return found
    chances = field.marginals(*graph.arrays())
    label = np.where(chances[:, 0] < 1 - sure, chances.argmax(1), 0).tolist()
    node = 0
    for spans, own in zip(found, places):
        matches = sorted((a, b) for _, a, b in spans)
        at = reach = 0
        for (start, end), kind in zip(own, label[node:node + len(own)]):
            while at < len(matches) and matches[at][0] < end:
                reach, at = max(reach, matches[at][1]), at + 1
            if kind and reach <= start:
                spans.append((LABELS[kind], start, end))
        spans[:] = sp.in_order(spans, KINDS)
        node += len(own)
    return found


def find_personal_data(docs: DataFrame, name: str = "spans") -> DataFrame:
    """Add all personal data of ``text`` as a column of spans, replacing a column of that name."""
    field = docs.sparkSession.sparkContext.broadcast(learn_field(docs))
    return sp.add_spans(docs.drop(name), lambda texts: personal_spans(texts, field.value), name)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Put the kind in angle brackets in place of all personal data; rows and columns stay."""
    field = docs.sparkSession.sparkContext.broadcast(learn_field(docs))

    def masked(batches):
        for batch in tb.blocks(batches):
            texts = batch["text"].to_pylist()
            found = personal_spans([x or "" for x in texts], field.value)
            at = batch.schema.get_field_index("text")
            texts = [sp.mask(x, spans) if spans else x for x, spans in zip(texts, found)]
            yield batch.set_column(at, batch.schema.field(at), tb.pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(masked, T.StructType(list(docs.schema)))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).drop("text")
    spans = F.col("spans")
    return found.select(
        "doc_id", *(sp.count_kind(spans, k).alias(f"n_{k}") for k in PATTERN_KINDS),
        F.sha2(sp.as_text(sp.of_kinds(spans, *PATTERN_KINDS)), 256).alias("base_sha256"), sp.as_text(spans).alias("spans"))
