"""Products from stored page state: one JSON list whose values name each other by position.

Pages built on a reactive framework ship their data this way::

    [{"name": 1, "brand": 2}, "Green Tea", {"name": 3}, "Qalix"]

Objects share members and may lead back to themselves, so a page is read by following positions from
each product, never by unfolding the whole state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

# Marks in front of a position that only say how the framework watches the value there.
WRAPPERS = ("Reactive", "ShallowReactive", "Ref", "ComputedRef")

PRODUCT_FORM = ("url_key string, name string, price double, old_price double, brand string, category string, related int")


class PageState:
    """Values of one page; ``None`` stands for no value."""

    def __init__(self, entries: list):
        self.entries = entries

    def at(self, reference: Any) -> Any:
        """The value that a member of an object or list stands for, behind any wrappers."""
        passed = set()
        while not isinstance(reference, bool) and isinstance(reference, (int, float)) and reference == int(reference):
            position = int(reference)
            if not 0 <= position < len(self.entries) or position in passed:
                return None
            passed.add(position)
            value = self.entries[position]
            if not (isinstance(value, list) and len(value) > 1 and isinstance(value[0], str) and value[0] in WRAPPERS):
                return value
            reference = value[1]
        return reference

    def member(self, owner: Any, name: str, kind: type | tuple) -> Any:
        value = self.at(owner.get(name)) if isinstance(owner, dict) else None
        return value if isinstance(value, kind) and not isinstance(value, bool) else None

    def url_key(self, entry: Any) -> str | None:
        """The key of a product; ``None`` for anything that lacks a key or a name."""
        key, name = self.member(entry, "url_key", str), self.member(entry, "name", str)
        return key if key and key.strip() and name and name.strip() else None

    def category_path(self, product: dict) -> str | None:
        category, passed, names = self.member(product, "category", dict), [], []
        while category is not None and not any(category is c for c in passed):
            passed.append(category)
            names.append(self.member(category, "name", str))
            category = self.member(category, "parent", dict)
        return " > ".join(n for n in reversed(names) if n) or None

    def products(self) -> Iterator[tuple]:
        """Rows in ``PRODUCT_FORM``, one per key: the one at the lowest position."""
        found = {}
        for entry in self.entries:
            key = self.url_key(entry)
            if key is not None:
                found.setdefault(key, entry)
        for key, product in found.items():
            price, old_price = (self.member(product, name, (int, float)) for name in ("price", "old_price"))
            related = {self.url_key(self.at(r)) for r in self.member(product, "related", list) or ()} - {None, key}
            yield (key, self.member(product, "name", str), price, old_price,
                   self.member(self.member(product, "brand", dict), "name", str), self.category_path(product), len(related))


def read_products(body: str | None) -> list[tuple]:
    try:
        entries = json.loads(body or "")
    except ValueError:
        return []
    return list(PageState(entries).products()) if isinstance(entries, list) else []


def page_state_products(states: DataFrame) -> DataFrame:
    """(``state_id``, product): bodies that are cut short or are no list give no rows."""
    columns = ["state_id", *(part.split()[0] for part in PRODUCT_FORM.split(", "))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(state, *product) for state, body in zip(batch["state_id"], batch["body"]) for product in read_products(body)]
            yield pd.DataFrame(rows, columns=columns)

    return states.select("state_id", "body").mapInPandas(read, f"state_id bigint, {PRODUCT_FORM}")
