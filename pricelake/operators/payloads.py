"""Contract listings from catalogue responses whose shape differs by site.

A configuration table says where each site keeps each field: member paths inside a product, or
codes of its attribute list, in order of preference.  The first source with a value wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import strip_ws
from pricelake.operators.extract import resolve_url
from pricelake.schemas import CONTRACT_FIELDS
from pricelake.session import collect_bounded

ATTRIBUTES = "array<struct<attribute_code:string,value:variant>>"
LINKS = ("product_url", "product_image_url")
#: Fields for which sites write 0 where they know no value.
AMOUNTS = ("product_current_price", "product_old_price", "product_weight")


def filled(value: Column, field: str) -> Column:
    """A source's text without surrounding space; null for blanks, nested objects and unknown amounts."""
    text = strip_ws(value)
    empty = (text == "") | text.rlike(r"^[{\[]")
    if field in AMOUNTS:
        empty = empty | F.coalesce(text.try_cast("double") == 0, F.lit(False))
    return F.when(~empty, text)


def member(item: str, source: str, kind: str = "string") -> Column:
    """A member of a variant by names joined with dots."""
    path = "$" + "".join(f"['{name}']" for name in source.split("."))
    return F.try_variant_get(F.col(item), path, kind)


def configured_listings(responses: DataFrame, fields: DataFrame, most_sources: int = 10_000) -> DataFrame:
    """One row per product of each response: ``response_id``, ``site``, ``place`` in the list and the contract fields.

    Responses without a readable product list, and sites without configuration, give no rows.
    ``fields`` becomes part of the query, which fails if it has more than ``most_sources`` rows."""
    sources = sorted(collect_bounded(fields, most_sources, "payload fields"), key=lambda r: (r.site, r.field, r.position))

    def by_site(field: str, read) -> Column:
        found = F.lit(None)
        for site in sorted({r.site for r in sources if r.field == field}):
            options = [read(r) for r in sources if (r.site, r.field) == (site, field)]
            found = F.when(F.col("site") == site, F.coalesce(*options)).otherwise(found)
        return found

    def read_field(row) -> Column:
        if row.kind == "path":
            return filled(member("item", row.source), row.field)
        values = F.transform(F.filter("attributes", lambda a: a["attribute_code"] == row.source),
                             lambda a: filled(F.try_variant_get(a["value"], "$", "string"), row.field))
        return F.try_element_at(F.array_compact(values), F.lit(1))

    parsed = responses.withColumn("body", F.try_parse_json("body"))
    items = by_site("items", lambda r: member("body", r.source, "array<variant>"))
    rows = parsed.select("response_id", "site", "url", "fetched_at", F.posexplode(items.cast("array<variant>")).alias("place", "item"))
    rows = rows.withColumn("attributes", member("item", "custom_attributes", ATTRIBUTES))
    rows = rows.withColumns({f: by_site(f, read_field).cast("string") for f in CONTRACT_FIELDS})
    for field in LINKS:
        rows = rows.withColumn(field, F.when(F.col(field).isNotNull(), resolve_url(F.col(field), F.col("url"))))
    return rows.withColumns({
        "product_seller": F.coalesce("product_seller", "site"),
        "scraping_time": F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "timestamp_timezone": F.lit("UTC"),
    }).select("response_id", "site", "place", *CONTRACT_FIELDS)
