"""Secrets in texts: fixed patterns, and values in credential context that are hard to guess.

The fixed kinds are ``assign`` (a name such as password or token with a value), ``access``
(access-key ids) and ``hex`` (long lower-case hexadecimal runs).  The fourth kind, ``guess``,
looks at values after a wider set of credential words and estimates how many guesses they
would take: the cheapest way to cut a value into known words, dates, repeats, keyboard or
alphabet walks and single characters, found by dynamic programming.  Known words are those of
passwords and placeholders, the corpus's own words by how many documents hold them, and the words
around.  Words are read outside such values and fixed kinds, so that no secret makes another, or
itself, look known.  Placeholders and everyday words stay cheap and are left alone.

The guesser's dictionary holds the ``most`` most widespread words that at least two documents share.

Defined results: null and empty texts have no spans; a value that a fixed kind already covers
is not reported again.  Costs and time grow linearly with a value's length.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import spans as sp
from pricelake.llm import text_blocks as tb

KINDS = ["assign", "access", "hex", "guess"]
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key", "login", "auth", "pin")
CONTEXT = re.compile(
    r"""(?ai)\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_\x20-]?key"""
    r"""|login|auth|pin)["']?\x20*(?:[:=]|\bis\b)\x20*["']?([^\s"'<>,;]{6,})""")

#: Words that people use in passwords and placeholders.
COMMON_WORDS = """
    password pass admin welcome login secret changeme letmein master dragon monkey shadow sunshine princess football
    baseball iloveyou trustno hello freedom whatever test guest root user default example sample your insert here token
    key value none null true false required invalid missing hidden removed redacted
""".split()
PASSWORD_WORDS = dict.fromkeys(COMMON_WORDS, 2.0)
#: Rows of a keyboard and runs of the alphabet and digits, for walks in either direction.
WALK_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789",
             "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm")
NEIGHBOURS = {pair for row in WALK_ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?"
                  r"(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
LONGEST_WORD = 24
WORD = re.compile(r"[^\W\d_]{3,24}")


def character_cost(char: str) -> float:
    """log10 of the alphabet that a guesser has to try for this character."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() and char.isascii() else 33 if char.isascii() else 100)


def walk_ends(value: str) -> list[int]:
    """For each position the end of the longest keyboard or alphabet walk that starts there."""
    ends = list(range(1, len(value) + 1))
    for i in range(len(value) - 2, -1, -1):
        if (value[i], value[i + 1]) in NEIGHBOURS:
            ends[i] = ends[i + 1]
    return ends


def repeat_ends(value: str, size: int) -> list[int]:
    """For each position the end of the longest text there that repeats its first ``size`` characters."""
    ends = [min(i + size, len(value)) for i in range(len(value))]
    for i in range(len(value) - size - 1, -1, -1):
        if value[i] == value[i + size]:
            ends[i] = max(ends[i + 1], i + size + 1)
    return ends


def guess_cost(value: str, known: Mapping[str, float]) -> float:
    """log10 of the guesses for the cheapest segmentation; ``known`` has costs of whole words."""
    plain, best = value.lower(), [0.0] + [float("inf")] * len(value)
    walks = walk_ends(plain)
    repeats = [(size, repeat_ends(value, size)) for size in (1, 2, 3, 4)]
    characters = [character_cost(c) for c in value]
    for i, so_far in enumerate(best[:-1]):
        so_far = best[i]

        def reach(end: int, cost: float) -> None:
            best[end] = min(best[end], so_far + cost)

        reach(i + 1, characters[i])
        for end in range(i + 3, min(i + LONGEST_WORD, len(value)) + 1):
            if (cost := known.get(plain[i:end])) is not None:
                reach(end, cost + 0.3 * (plain[i:end] != value[i:end]))
        if walks[i] - i >= 3:
            reach(walks[i], log10(50 * (walks[i] - i)))
        for size, ends in repeats:
            if ends[i] - i >= max(3, 2 * size):
                reach(ends[i], sum(characters[i:i + size]) + log10(ends[i] - i))
        if value[i].isdigit() and (date := DATE.match(value, i)):
            reach(date.end(), log10(366 * 100))
    return best[-1]


def fixed_spans(text: str) -> Iterator[sp.Span]:
    """Matches of the three fixed patterns."""
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if len(m[0]) >= 20:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def context_values(text: str) -> list[tuple[int, int]]:
    """Places of all values in credential context."""
    lower = text.lower()
    return [m.span(1) for m in CONTEXT.finditer(text)] if any(word in lower for word in CONTEXT_WORDS) else []


def words_outside(text: str, places: list[tuple[int, int]]) -> set[str]:
    """Lower-cased words of the text with these places cut out."""
    around, done = [], 0
    for start, end in sorted(places):
        around.append(text[done:start])
        done = max(done, end)
    return set(WORD.findall(" ".join([*around, text[done:]]).lower()))


def hard_values(text: str, taken: list[sp.Span], least_cost: float, common: Mapping[str, float]) -> Iterator[sp.Span]:
    """Values in credential context that take at least ``10 ** least_cost`` guesses."""
    values = context_values(text)
    open_ = [(start, end) for start, end in values if not any(a < end and start < b for _, a, b in taken)]
    if not open_:
        return
    # A guesser also tries the words around.
    nearby = words_outside(text, values + [(a, b) for _, a, b in taken])
    cost = log10(len(nearby) + 1)
    known = ChainMap({word: min(cost, common.get(word, cost)) for word in nearby}, common)
    for start, end in open_:
        if guess_cost(text[start:end], known) >= least_cost:
            yield "guess", start, end


def secret_spans(texts: list[str], common: Mapping[str, float] = PASSWORD_WORDS, least_cost: float = 9.0) -> list[list[sp.Span]]:
    out = []
    for text in texts:
        found = list(fixed_spans(text))
        found += hard_values(text, list(found), least_cost, common)
        out.append(sp.in_order(found, KINDS))
    return out


def dictionary(docs: DataFrame, most: int = 50_000) -> dict[str, float]:
    """Guess costs of words: log10 of their rank by the number of documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            counts = Counter()
            for text in filter(None, batch["text"].to_pylist()):
                counts.update(words_outside(text, context_values(text) + [(a, b) for _, a, b in fixed_spans(text)]))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # In one partition, a task picks the words; otherwise each partition would send the driver as many as are wanted.
    top = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(most).repartition(1).collect()
    ranked = sorted(top, key=lambda row: (-row.n, row.word))
    return {row.word: log10(rank) for rank, row in enumerate(ranked, 1)} | PASSWORD_WORDS


def find_secrets(docs: DataFrame, name: str = "spans") -> DataFrame:
    """Add all secrets of ``text`` as a column of spans, replacing a column of that name."""
    common = docs.sparkSession.sparkContext.broadcast(dictionary(docs))
    return sp.add_spans(docs.drop(name), lambda texts: secret_spans(texts, common.value), name)


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).drop("text")
    spans = F.col("spans")
    return found.select(
        "doc_id", *(sp.count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(sp.as_text(sp.of_kinds(spans, *KINDS[:3])), 256).alias("base_sha256"), sp.as_text(spans).alias("spans"))
