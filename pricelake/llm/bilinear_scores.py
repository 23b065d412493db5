"""Log probabilities of texts under a log-bilinear neural language model, beside those of single words.

The model (``LogBilinear``) predicts a word's *unit* from the units of the words before it.  Frequent
words and the end of a text are units of their own; the others share a unit with all words of the same
ending, in which each has its share of occurrences.  So every word of any corpus has a normalised probability,
and the network's size does not depend on the vocabulary.

1. All words of the training texts are counted.  The table of counts stays in Spark; only the
   ``LOOKUP`` most frequent words are sent to the tasks.
2. Every training text is learned from once, by noise-contrastive estimation, which compares the true
   unit with a few drawn ones and needs no sum over all of them.  Tasks learn side by side; their
   parameters are averaged after each of ``ROUNDS`` parts of the texts.
3. Scoring multiplies all contexts of a block with all units at once and normalises.  Words outside the lookup
   table get their counts from a join.

Words are told apart by 64-bit hashes.

Defined results: null, empty and blank texts consist of their end only.  Rows are scored one by one, so repeated rows
all get a score; rows without an id are learned from.  Without training texts every word counts as new.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import text_blocks as tb
from pricelake.llm.vector_sums import total
from pricelake.session import materialize

LOOKUP = 1 << 18  # most frequent words, whose counts every task has
FREQUENT, ENDINGS = 256, 256  # units: the end of a text and frequent words; endings of the others
CONTEXT, WIDTH, NOISE, BATCH = 3, 16, 32, 1024
ROUNDS = (1, 2, 3, 6)  # sizes of the parts, as shares of their sum
COUNT_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the hashes


def word_table() -> np.ndarray:
    """Byte table: ASCII white space separates, A-Z are lower-cased; the zero byte takes the code freed by A."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 65
    table[[32, *range(9, 14)]] = 0
    return table


TABLE = word_table()


class Tokens(NamedTuple):
    """Words of all texts, each text closed by ``END``: hashes, endings, and each text's first token."""
    hash: np.ndarray
    ending: np.ndarray
    first: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    data, offsets = tb.flat_bytes(texts)
    words = tb.words(data, offsets, TABLE)
    last = TABLE[data[words.end - 1]].astype(np.int64)
    before = np.where(words.end - words.start > 1, TABLE[data[words.end - 2]], 0)
    ends = words.first[1:]
    hashes = np.insert(words.hash, ends, END)
    ending = np.insert((before * 31 + last) % ENDINGS, ends, 0)
    return Tokens(hashes, ending, words.first + np.arange(len(words.first)))


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``ending``, ``n``) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, block_bytes=COUNT_BYTES):
            found = tokens(batch["text"])
            words, at, n = np.unique(found.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(found.ending[at].astype(np.int32)),
                                              pa.array(n)], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word bigint, ending int, n bigint")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """The most frequent words (sorted hashes) with counts and units, and what words of one ending amount to."""
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    unit_totals: np.ndarray
    tokens: int
    distinct: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def frequent_only(self) -> Vocabulary:
        keep = self.units < FREQUENT
        return self._replace(words=self.words[keep], counts=self.counts[keep], units=self.units[keep])

    def units_of(self, found: Tokens, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        units = FREQUENT + found.ending
        units[known] = self.units[at[known]]
        return units


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the leading words off the table of counts; ties at the limit are left to the join."""
    steps = counts.groupBy(F.floor(16 * F.log2("n")).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    least, room = None, LOOKUP
    for step in steps.orderBy(F.desc("step")).collect():
        room -= step["words"]
        if room < 0:
            break
        least = step["least"]
    top = counts.where(F.col("n") >= least if least else F.lit(False)).toArrow()
    words, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    words = words.view(np.uint64)
    ranked = np.lexsort((words, -n, words != END))[:FREQUENT]
    units = FREQUENT + ending.astype(np.int64)
    sums, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sums[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    total_tokens, total_words = int(sums.sum()), int(distinct.sum())
    np.subtract.at(sums, ending[ranked], n[ranked])
    np.subtract.at(distinct, ending[ranked], 1)
    units[ranked] = np.arange(len(ranked))
    totals = np.concatenate([np.zeros(FREQUENT), sums + 0.5 * (distinct + 1)])
    totals[units[ranked]] = n[ranked]
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], units[order], totals, total_tokens, total_words)


class LogBilinear:
    """A context's vector is the sum of its units' vectors, weighted by position; its product with a
    unit's own vector, plus the unit's bias, is the unit's score."""

    UNITS = FREQUENT + ENDINGS
    SHAPES = {"context": (UNITS + 1, WIDTH), "weights": (CONTEXT, WIDTH), "target": (UNITS, WIDTH), "bias": (UNITS,),
              "context_steps": (UNITS + 1, 1), "weights_steps": (CONTEXT, 1), "target_steps": (UNITS, 1), "bias_steps": (UNITS,)}
    SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())

    def __init__(self, values: np.ndarray):
        self.values, start = values.astype(np.float32), 0
        for name, shape in self.SHAPES.items():
            end = start + int(np.prod(shape))
            setattr(self, name, self.values[start:end].reshape(shape))
            start = end

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        """Before learning, every context predicts the units' shares."""
        model, random = cls(np.zeros(cls.SIZE)), np.random.default_rng(0)
        model.context[:] = random.normal(0, 0.3, model.context.shape)
        model.target[:] = random.normal(0, 0.01, model.target.shape)
        model.weights[:] = 1 / CONTEXT
        model.bias[:] = np.log(shares)
        for name in ("context", "weights", "target", "bias"):
            getattr(model, f"{name}_steps")[:] = 1e-6
        return model

    def contexts(self, units: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The units before each token, nearest first; ``UNITS`` in front of a text."""
        place = np.arange(len(units)) - np.repeat(first[:-1], np.diff(first))
        return np.column_stack([np.where(place >= back, np.roll(units, back), self.UNITS) for back in range(1, CONTEXT + 1)])

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        return sum(self.context[contexts[:, j]] * self.weights[j] for j in range(CONTEXT))

    def log_probabilities(self, units: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's normalised probability."""
        contexts, out = self.contexts(units, first), np.empty(len(units))
        for start in range(0, len(units), BATCH):
            here = slice(start, start + BATCH)
            scores = self.predict(contexts[here]) @ self.target.T
            scores += self.bias
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(scores)), units[here]]
            np.exp(scores, out=scores)
            out[here] = own - np.log(scores.sum(axis=1))
        return out

    def step(self, name: str, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Add up the gradients of equal rows and move each row; rows that moved much move less."""
        order = np.argsort(rows, kind="stable")
        begin = np.flatnonzero(np.diff(rows[order], prepend=-1))
        rows, gradient = rows[order[begin]], np.add.reduceat(gradient[order], begin, axis=0) / BATCH
        steps = getattr(self, f"{name}_steps")
        steps[rows] += (gradient ** 2).mean(axis=1, keepdims=True) if gradient.ndim > 1 else gradient ** 2
        getattr(self, name)[rows] += rate * gradient / np.sqrt(steps[rows])

    def learn(self, contexts: np.ndarray, units: np.ndarray, shares: np.ndarray, random: np.random.Generator,
              rate: float = 0.05) -> None:
        """One step of noise-contrastive estimation: tell the true units from ``NOISE`` drawn by their shares."""
        drawn = np.searchsorted(np.cumsum(shares), random.random(NOISE)).clip(max=self.UNITS - 1)
        expected = np.log(NOISE * shares).astype(np.float32)
        seen, own, noise = self.predict(contexts), self.target[units], self.target[drawn]
        true = 1 / (1 + np.exp((seen * own).sum(axis=1) + self.bias[units] - expected[units]))
        false = -1 / (1 + np.exp(-(seen @ noise.T + (self.bias[drawn] - expected[drawn]))))
        back = true[:, None] * own + false @ noise
        self.step("target", np.append(units, drawn), np.concatenate([true[:, None] * seen, false.T @ seen]), rate)
        self.step("bias", np.append(units, drawn), np.append(true, false.sum(axis=0)), rate)
        inputs = [self.context[contexts[:, j]] for j in range(CONTEXT)]
        self.step("context", contexts.T.ravel(), np.concatenate([back * self.weights[j] for j in range(CONTEXT)]), rate)
        self.step("weights", np.arange(CONTEXT), np.array([(back * inputs[j]).sum(axis=0) for j in range(CONTEXT)]), rate)


def train(docs: DataFrame, vocab: Vocabulary) -> LogBilinear:
    """Learn from every text once; each round continues from the average of the tasks' parameters."""
    shares = (vocab.unit_totals + 0.5) / (vocab.unit_totals + 0.5).sum()
    model, frequent = LogBilinear.start(shares), vocab.frequent_only()
    part = F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(sum(ROUNDS)))
    for number, size in enumerate(ROUNDS):
        begin, values = sum(ROUNDS[:number]), model.values

        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            local, random, learned = LogBilinear(values), np.random.default_rng(number), 0
            for batch in tb.blocks(batches):
                found = tokens(batch["text"])
                units = frequent.units_of(found, *frequent.find(found.hash))
                contexts, order = local.contexts(units, found.first), random.permutation(len(units))
                for start in range(0, len(order), BATCH):
                    chosen = order[start:start + BATCH]
                    local.learn(contexts[chosen], units[chosen], shares, random)
                learned += len(units)
            return np.append(local.values.astype(float) * learned, learned) if learned else None

        sums = total(docs.where((part >= begin) & (part < begin + size)).select("text"), partial, LogBilinear.SIZE + 1)
        if sums[-1]:
            model = LogBilinear(sums[:-1] / sums[-1])
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id`` and scores of each row of ``docs``; the model learns from rows that are not ``held_out``.

    ``base_score`` takes each word's share of the training texts, ``score`` is the model's."""
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = materialize(count_words(training), "word-counts")
    vocab = vocabulary(counts)
    model = train(training, vocab)
    names = ["doc_id", "held_out", "n_tokens", "known", "base", "neural", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            found = tokens(batch["text"])
            at, known = vocab.find(found.hash)
            units = vocab.units_of(found, at, known)
            shared = units >= FREQUENT
            counted = np.zeros(len(units))
            counted[known] = np.log10(vocab.counts[at[known]] + 0.5)
            neural = model.log_probabilities(units, found.first) / np.log(10)
            neural[shared] += counted[shared] - np.log10(vocab.unit_totals[units[shared]])
            rare = np.flatnonzero(~known)
            sums = [np.add.reduceat(values, found.first[:-1]) for values in (known.astype(np.int64), counted, neural)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, found.first), pa.int32()),
                                             pa.array(found.hash[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(np.diff(found.first)),
                                              *map(pa.array, sums), lists], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens bigint, known bigint, base double, "
                                    "neural double, rare array<bigint>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("found"), F.count("n").alias("more")))
    found = F.coalesce("found", F.lit(0.0))
    share = float(np.log10(vocab.tokens + 0.5 * (vocab.distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + found - F.col("n_tokens") * share).alias("base_score"), (F.col("neural") + found).alias("score"))


def score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by their ids, is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
