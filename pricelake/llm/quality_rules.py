"""Document quality: fixed base rules, then a decision list learned from labelled statistics.

Statistics are Spark expressions over whole texts.  ``learn`` reads the statistics of at most
``sample_rows`` labelled documents (those with the lowest hashed ids, so the same ones in every
run) and finds conditions that mark bad ones by sequential covering: grow a conjunction of
thresholds on two thirds of the rows, prune it on the rest, take out the rows it covers, go on.
The rules come back as an ordered ``CASE`` expression that any DataFrame or SQL query can use.

Defined results: a null, empty or blank text has no words and fails the base rules; documents
without a label are judged like all others; without labelled rows of both kinds there are no
learned rules, and the base rules alone decide.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text_blocks import free_name

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def count_repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array.

    Windows become numbers with a hash in the upper bits and the position in as few lower bits
    as it needs; after sorting, equal windows are neighbours.
    """
    def positions(keys: Column, bits: Column) -> Column:
        following = F.slice(keys, 2, F.greatest(F.size(keys) - 1, F.lit(0)))
        same = F.zip_with(keys, following, lambda a, b: F.when(
            F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.array(a, b)))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return let(low, lambda mask: F.array_sort(F.array_distinct(F.transform(
            F.flatten(F.filter(same, lambda x: x.isNotNull())), lambda x: x.bitwiseAND(mask)))))

    def keys(words: Column, bits: Column) -> Column:
        n = F.greatest(F.size(words) - 2, F.lit(0))
        windows = F.arrays_zip(*(F.slice(words, i, n).alias(f"w{i}") for i in (1, 2, 3)))
        return F.sort_array(F.transform(windows, lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w["w1"], w["w2"], w["w3"]), bits).bitwiseOR(i.cast("long"))))

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return let(words, lambda w: let(F.length(F.bin(F.size(w).cast("long"))), lambda bits: F.aggregate(
        let(keys(w, bits), lambda k: positions(k, bits)), nothing,
        lambda all_, at: F.struct((all_["n"] + at + 3 - F.greatest(at, all_["end"])).alias("n"), (at + 3).alias("end")),
        lambda all_: all_["n"])))


def statistics(text: Column) -> Column:
    """Struct of counts and shares over a whole text."""
    text = F.coalesce(text, F.lit(""))
    blank = functools.reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.array_remove(F.split(blank, " "), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        count_repeat_words(words).alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[.,;:!?]")).cast("long").alias("n_marks"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct")))
    return counts


def features(stats: Column) -> dict[str, Column]:
    """What learned conditions may test: counts per word or per character."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "n_words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbol_share": stats["n_symbols"] / words,
        "repeat_share": stats["n_repeat_words"] / words,
        "distinct_share": stats["n_distinct"] / words,
        "dup_lines_share": stats["n_dup_lines"] / words,
        "capital_share": stats["n_capitals"] / chars,
        "mark_share": stats["n_marks"] / words,
    }


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


class Condition(NamedTuple):
    feature: str
    sign: str
    threshold: float

    def holds(self, values: dict):
        """Works on numpy columns and on Spark columns."""
        compare = operator.le if self.sign == "<=" else operator.ge
        return compare(values[self.feature], float(self.threshold))


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: dict):
    return functools.reduce(operator.and_, (c.holds(values) for c in rule))


def grow(values: dict[str, np.ndarray], bad: np.ndarray, cuts: int, longest: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < longest and bad[inside].any() and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 0.0
        for feature, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0, 1, cuts))):
                for sign in ("<=", ">="):
                    covered = inside & Condition(feature, sign, threshold).holds(values)
                    p2, n2 = bad[covered].sum(), covered.sum()
                    if p2 and (more := p2 * (np.log2(p2 / n2) - np.log2(p / n))) > gain + 1e-9:
                        best, gain = Condition(feature, sign, threshold), more
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(values)
    return rule


def cover(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, cuts: int = 33,
          longest: int = 4, most_rules: int = 12) -> list[Rule]:
    """Sequential covering: ordered rules for bad rows, each at least so precise on held-out rows."""
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules and bad[left & ~held].any():
        part = left & ~held
        rule = grow({k: v[part] for k, v in values.items()}, bad[part], cuts, longest)

        def worth(rule: Rule) -> tuple[float, int]:
            covered = covers(rule, values) & left & held
            p = bad[covered].sum()
            return (2 * p - covered.sum()) / max(1, covered.sum()), -len(rule)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        if worth(rule)[0] < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~covers(rule, values)
    return rules


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> list[Rule]:
    """Fit rules for ``quality = 0`` on at most ``sample_rows`` labelled documents."""
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    stats = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "quality", statistics(F.col("text")).alias("stats"))
    # The base rules apply afterwards: as a filter here, Spark would work out the statistics of all documents for them.
    rows = stats.select("quality", *(x.alias(name) for name, x in features(F.col("stats")).items()), "doc_id",
                        base_failed(F.col("stats")).alias("failed")).collect()
    rows = sorted((r for r in rows if not r.failed), key=lambda r: r.doc_id)
    names = list(features(F.col("stats")))
    values = {name: np.array([r[name] for r in rows], float) for name in names}
    return cover(values, np.array([r.quality == 0 for r in rows], bool))


def first_rule(rules: list[Rule], values: dict[str, Column]) -> Column:
    """Number of the first rule that covers a row, from 1; null where none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(covers(rule, values), i).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule], name: str = "verdict") -> DataFrame:
    """Add the struct ``name``: the counts, ``base_failed``, the ``rule`` that rejects, ``kept``."""
    stats = free_name(docs, "stats")
    judged = docs.withColumn(stats, statistics(F.col("text")))
    failed, rule = base_failed(F.col(stats)), first_rule(rules, features(F.col(stats)))
    return judged.withColumn(name, F.struct(
        *(F.col(stats)[c].alias(c) for c in COUNTS), failed.alias("base_failed"), rule.alias("rule"),
        (~failed & rule.isNull()).alias("kept"))).drop(stats)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that neither the base rules nor the learned rules reject, with all their columns."""
    name = free_name(docs, "verdict")
    return judge(docs, learn(docs, labels), name).where(F.col(name)["kept"]).drop(name)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document; rules are learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rules = learn(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge(docs, rules).select("doc_id", "verdict.*")
