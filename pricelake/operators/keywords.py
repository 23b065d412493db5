"""Search of texts for many keywords at once, and what rests on it: item categories and brands.

Keywords are configuration.  They form a trie of words, which every task gets; a text is read once
from left to right, however many keywords there are and however long the longest one is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import is_null_like, strip_ws
from pricelake.operators.taxonomy import first_token_brand
from pricelake.session import collect_bounded

MAX_KEYWORDS = 200_000

# What shops enter as the maker when they name none.
GENERIC_VENDORS = ("generic", "default vendor", "no brand", "brand", "vendor")

# A word is a run of letters and digits of any script.
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class KeywordTrie:
    """Finds the longest keyword in a text: most characters, then first in order.

    Keywords match as whole words, whatever the case and whatever stands between the words."""

    def __init__(self, keywords: Iterable[str]):
        self.root: dict = {}
        for keyword in keywords:
            node, found = self.root, words_of(keyword)
            for word in found:
                node = node.setdefault(word, {})
            if found:
                best = (-len(keyword), keyword)
                node[""] = min(node.get("", best), best)

    def longest(self, texts: Iterable[str | None]) -> str | None:
        best = None
        for text in texts:
            words = words_of(text or "")
            for start in range(len(words)):
                node = self.root
                for word in words[start:]:
                    node = node.get(word)
                    if node is None:
                        break
                    if "" in node and (best is None or node[""] < best):
                        best = node[""]
        return best and best[1]


def keyword_path(texts: Column, keywords: DataFrame) -> Column:
    """The ``path`` of the longest ``keyword`` in any of an array of texts; null if there is none."""
    paths = dict(collect_bounded(keywords.select("keyword", "path").where("keyword is not null"), MAX_KEYWORDS, "the keyword table"))
    trie = KeywordTrie(paths)

    @F.pandas_udf("string")
    def find(rows: pd.Series) -> pd.Series:
        return pd.Series([paths.get(trie.longest(row if row is not None else ())) for row in rows], dtype=object)

    return find(texts)


def resolve_aliases(names: dict[str, str | None]) -> dict[str, str]:
    """What each name stands for in the end; of names that stand for each other, the first in order."""
    resolved = {}
    for name in names:
        chain, current = [], name
        while current not in chain and names.get(current):
            chain.append(current)
            current = names[current]
        resolved[name] = min(chain[chain.index(current):]) if current in chain else current
    return resolved


def brand_targets(names: DataFrame) -> DataFrame:
    """(``form``, ``stands_for``): each name of ``names`` in lower case, and the name it stands for in the end."""
    rows = collect_bounded(names.select("name", "alias_of").where("name is not null"), MAX_KEYWORDS, "the table of brand names")
    found = {name.lower(): brand for name, brand in sorted(resolve_aliases(dict(map(tuple, rows))).items(), reverse=True)}
    return names.sparkSession.createDataFrame(list(found.items()), "form string, stands_for string")


def longest_known_label(titles: DataFrame, labels: DataFrame) -> DataFrame:
    """(``title``, ``label``): the longest of ``labels`` in each title that has one, for any number of labels.

    Both come as matching forms, ``words`` and ``label``.  Titles meet labels by the label's first word, at one row
    per word of the title, however long labels are."""
    known = labels.select("label", F.split("label", " ").alias("parts")).withColumn("first", F.col("parts")[0])
    places = titles.select("title", "words", F.posexplode_outer("words").alias("at", "first"))
    found = places.join(known, "first").where(F.slice("words", F.col("at") + 1, F.size("parts")) == F.col("parts"))
    return found.groupBy("title").agg(F.max_by("label", F.struct(F.length("label"), F.col("label"))).alias("label"))


def dictionary_brand(vendor, title, names: DataFrame) -> Column:
    """The vendor unless generic, else the longest known name in the title, else the title's first token.

    ``names`` has ``name`` and ``alias_of``.  A known name, in any letter case, gives what it stands for."""
    rows = collect_bounded(names.select("name", "alias_of").where("name is not null"), MAX_KEYWORDS, "the table of brand names")
    resolved = resolve_aliases({name: alias for name, alias in rows})
    trie, known = KeywordTrie(resolved), {" ".join(words_of(name)): brand for name, brand in sorted(resolved.items(), reverse=True)}
    vendor = F.col(vendor) if isinstance(vendor, str) else vendor
    title = F.col(title) if isinstance(title, str) else title
    stated = F.when(~is_null_like(vendor) & ~F.lower(strip_ws(vendor)).isin(*GENERIC_VENDORS), strip_ws(vendor))

    @F.pandas_udf("string")
    def brand(stated: pd.Series, title: pd.Series, first: pd.Series) -> pd.Series:
        found = [s or trie.longest([t]) or f for s, t, f in zip(stated, title, first)]
        return pd.Series([f and known.get(" ".join(words_of(f)), f) for f in found], dtype=object)

    return brand(stated, title, first_token_brand(title))
