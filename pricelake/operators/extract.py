"""Extraction of listings from stored pages and payloads.

Documents are rows ``(doc_id, site, url, doc_type, http_status, fetched_at,
body)``.  Markup is read with regular expressions and JSON with
``from_json`` or VARIANT functions, all on the executors.  Only two steps
need per-document Python, as small helpers inside ``mapInPandas``: walking
JSON state of unknown shape and flattening category trees of any depth.
"""

from __future__ import annotations

import html
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.text import parse_price_text
from pricelake.functions.titles import slug_title, url_handle
from pricelake.schemas import CONTRACT_FIELDS

HTML_TYPES = ("product_page", "results_page", "embedded_state")

# Invisible direction and byte-order marks removed from page text.
DIRECTION_MARKS = "[‎‏‪-‮﻿]"


def docs_of(docs: DataFrame, types, ok_only: bool = True) -> DataFrame:
    types = (types,) if isinstance(types, str) else tuple(types)
    d = docs.filter(F.col("doc_type").isin(*types) & F.col("body").isNotNull())
    return d.filter(F.col("http_status") == 200) if ok_only else d


# ---------------------------------------------------------------- markup


@F.pandas_udf(T.StringType())
def unescape_entities(text: pd.Series) -> pd.Series:
    """Decode named and numeric HTML entities (a vectorised per-batch helper)."""
    return text.map(lambda s: html.unescape(s) if isinstance(s, str) else s)


def strip_tags(c: Column) -> Column:
    s = F.regexp_replace(c, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    return F.regexp_replace(s, r"(?s)<[^>]*>", " ")


def plain_text(c: Column) -> Column:
    """Tags, scripts and styles removed, marks dropped, entities decoded, spaces collapsed."""
    s = F.regexp_replace(strip_tags(c), DIRECTION_MARKS, "")
    s = unescape_entities(s)
    return F.trim(F.regexp_replace(s, r"(?U)\s+", " "))


def clean_markup(docs: DataFrame) -> DataFrame:
    return docs_of(docs, HTML_TYPES, ok_only=False).select("doc_id", plain_text(F.col("body")).alias("text"))


def _inner_text(c: Column) -> Column:
    s = F.regexp_replace(F.regexp_replace(c, r"(?s)<[^>]*>", " "), DIRECTION_MARKS, "")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


# ---------------------------------------------------------------- URLs


def origin_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:]*)", 1))


def without_dot_segments(path: Column) -> Column:
    """A rooted path with its ``.`` and ``..`` segments applied."""
    parts = F.split(path, "/")
    walked = F.aggregate(
        F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.array_append(done, part)))
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(walked) > 0), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(walked, "/"), folder)).otherwise(path)


def resolve_url(href: Column, base: Column) -> Column:
    """Resolve a link against the page address as browsers do; an empty link or a bare fragment is the page itself."""
    h = F.trim(href)
    page = F.regexp_extract(base, r"^([^?#]*)", 1)
    folder = F.regexp_extract(base, r"^([^:/?#]*://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1)
    full = (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), h)
            .when(h.startswith("//"), F.concat(F.regexp_extract(base, r"^([^:/]*:)", 1), h))
            .when(h.startswith("/"), F.concat(origin_of(base), h))
            .when((h == "") | h.startswith("#"), F.concat(F.regexp_extract(base, r"^([^#]*)", 1), h))
            .when(h.startswith("?"), F.concat(page, h))
            .otherwise(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/"), h)))

    def tidy(url: Column) -> Column:
        origin, path, rest = (F.regexp_extract(url, r"^([^:/?#]*://[^/?#]*)(/[^?#]*)(.*)$", i) for i in (1, 2, 3))
        return F.when(url.rlike(r"^[^?#]*://[^?#]*/\."), F.concat(origin, without_dot_segments(path), rest)).otherwise(url)

    return F.transform(F.array(full), tidy)[0]  # so that the link is resolved once


def drop_fragment_and_utm(url: Column) -> Column:
    no_frag = F.regexp_replace(url, r"#.*$", "")
    base = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(no_frag, r"\?(.*)$", 1)
    params = F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).startswith("utm_"))
    return F.when(F.size(params) > 0, F.concat(base, F.lit("?"), F.array_join(params, "&"))).otherwise(base)


# ---------------------------------------------------------------- sitemaps and links


def sitemap_urls(docs: DataFrame) -> DataFrame:
    """Product entries of sitemaps and sitemap addresses of robots files."""
    xml = docs_of(docs, "sitemap_xml").select(
        "doc_id", F.explode(F.regexp_extract_all("body", F.lit(r"(?s)<url>(.*?)</url>"), 1)).alias("u"))
    entries = xml.select(
        "doc_id", F.lit("product").alias("kind"),
        F.trim(F.regexp_extract("u", r"(?s)<loc>(.*?)</loc>", 1)).alias("url"),
        F.regexp_extract("u", r"(?s)<image:loc>(.*?)</image:loc>", 1).alias("image"),
        F.regexp_extract("u", r"(?s)<image:title>(.*?)</image:title>", 1).alias("title"))
    entries = entries.select("doc_id", "kind", "url", *[F.when(F.col(c) != "", F.col(c)).alias(c)
                                                       for c in ("image", "title")])
    robots = docs_of(docs, "robots_txt").select(
        "doc_id", F.explode(F.split("body", r"\r?\n")).alias("line"))
    maps = robots.filter(F.lower(F.ltrim("line")).startswith("sitemap:")).select(
        "doc_id", F.lit("sitemap").alias("kind"),
        F.trim(F.regexp_replace(F.ltrim("line"), r"(?i)^sitemap:", "")).alias("url"),
        F.lit(None).cast("string").alias("image"), F.lit(None).cast("string").alias("title"))
    return entries.unionByName(maps)


def page_links(docs: DataFrame) -> DataFrame:
    """Distinct same-site links of HTML pages classed as product, category or other."""
    pages = docs_of(docs, HTML_TYPES).select(
        "doc_id", "url", F.explode(F.regexp_extract_all("body", F.lit(r"""(?i)href\s*=\s*["']([^"']*)["']"""), 1))
        .alias("href"))
    links = pages.select("doc_id", "url", drop_fragment_and_utm(resolve_url(F.col("href"), F.col("url"))).alias("link"))
    links = links.filter(host_of(F.col("link")) == host_of(F.col("url"))).select("doc_id", "link").distinct()
    path = F.regexp_extract("link", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    kind = (F.when(path.contains("/product") | path.contains("/p/"), "product")
            .when(path.contains("/c/") | path.contains("/category"), "category").otherwise("other"))
    return links.withColumn("kind", kind)


# ---------------------------------------------------------------- JSON-LD


def _vstr(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def jsonld_products(docs: DataFrame) -> DataFrame:
    """Product nodes of JSON-LD blocks: top level, inside arrays or in @graph; trailing commas tolerated."""
    blocks = docs_of(docs, HTML_TYPES).select(
        "doc_id", F.explode(F.regexp_extract_all(
            "body", F.lit(r"""(?is)<script[^>]*type\s*=\s*["']application/ld\+json["'][^>]*>(.*?)</script>"""), 1))
        .alias("block"))
    v = F.try_parse_json(F.regexp_replace("block", r",(\s*[}\]])", "$1"))
    parsed = blocks.select("doc_id", v.alias("v")).filter(F.col("v").isNotNull())
    as_array = F.try_variant_get("v", "$", "array<variant>")
    graph = F.try_variant_get("v", "$['@graph']", "array<variant>")
    nodes = parsed.select("doc_id", F.explode(F.coalesce(as_array, graph, F.array("v"))).alias("n"))
    types = F.coalesce(F.try_variant_get("n", "$['@type']", "array<string>"),
                       F.array(_vstr(F.col("n"), "$['@type']")))
    products = nodes.filter(F.array_contains(types, "Product"))
    brand_kind = F.schema_of_variant(F.try_variant_get("n", "$.brand", "variant"))
    brand = F.coalesce(_vstr(F.col("n"), "$.brand.name"),
                       F.when(brand_kind == "STRING", _vstr(F.col("n"), "$.brand")))
    offer = F.coalesce(F.try_variant_get("n", "$.offers[0]", "variant"), F.try_variant_get("n", "$.offers", "variant"))
    out = products.select("doc_id", "n", offer.alias("o"))
    return out.select("doc_id", _vstr(F.col("n"), "$.name").alias("name"), _vstr(F.col("n"), "$.sku").alias("sku"),
                      brand.alias("brand"), _vstr(F.col("o"), "$.price").alias("price"),
                      _vstr(F.col("o"), "$.priceCurrency").alias("currency"),
                      _vstr(F.col("o"), "$.availability").alias("availability"))


# ---------------------------------------------------------------- result cards, specs, breadcrumbs


def listing_cards(docs: DataFrame) -> DataFrame:
    """One listing per product id on each results page (the first card with that id)."""
    pages = docs_of(docs, "results_page").select(
        "doc_id", "url", F.posexplode(F.split("body", r"(?i)<div[^>]*class\s*=\s*[\"'][^\"']*product-card")).alias("pos", "card"))
    cards = pages.filter(F.col("pos") > 0).withColumn(
        "product_id", F.regexp_extract("card", r"""data-product-id\s*=\s*["']([^"']*)["']""", 1))
    cards = cards.filter(F.col("product_id") != "")

    def cls(name):
        return _inner_text(F.regexp_extract("card", r"(?s)class\s*=\s*[\"']" + name + r"[\"'][^>]*>(.*?)</", 1))

    fields = cards.select(
        "doc_id", "product_id", "pos",
        cls("name").alias("name"), cls("amount").alias("price"), cls("was").alias("old_price"),
        cls("badge").alias("badge"),
        resolve_url(F.regexp_extract("card", r"""href\s*=\s*["']([^"']*)["']""", 1), F.col("url")).alias("url"),
        F.regexp_extract("card", r"""<img[^>]*src\s*=\s*["']([^"']*)["']""", 1).alias("image"))
    fields = fields.select("doc_id", "product_id", "pos",
                           *[F.when(F.col(c) != "", F.col(c)).alias(c)
                             for c in ("name", "price", "old_price", "badge", "url", "image")])
    first = fields.groupBy("doc_id", "product_id").agg(
        F.min(F.struct("pos", "name", "price", "old_price", "badge", "url", "image")).alias("w"))
    return first.select("doc_id", "product_id", "w.name", "w.price", "w.old_price", "w.badge", "w.url", "w.image")


def spec_tables(docs: DataFrame) -> DataFrame:
    """Label-to-value rows of specification tables; the first value of a repeated label wins."""
    rows = docs_of(docs, "product_page").select(
        "doc_id", F.posexplode(F.regexp_extract_all("body", F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)).alias("pos", "tr"))
    one = rows.filter((F.regexp_count("tr", F.lit(r"(?i)<th\b")) == 1) & (F.regexp_count("tr", F.lit(r"(?i)<td\b")) == 1))
    pairs = one.select("doc_id", "pos",
                       _inner_text(F.regexp_extract("tr", r"(?is)<th[^>]*>(.*?)</th>", 1)).alias("label"),
                       _inner_text(F.regexp_extract("tr", r"(?is)<td[^>]*>(.*?)</td>", 1)).alias("value"))
    return (pairs.groupBy("doc_id", "label").agg(F.min(F.struct("pos", "value")).alias("w"))
            .select("doc_id", "label", "w.value"))


def breadcrumb_path(docs: DataFrame) -> DataFrame:
    """Category path of product-page breadcrumbs without home, promotions or the product itself."""
    pages = docs_of(docs, "product_page")
    lists = pages.select("doc_id",
                         F.regexp_extract("body", r"(?is)<(?:ul|ol|nav)[^>]*class\s*=\s*[\"'][^\"']*breadcrumb[^\"']*[\"'][^>]*>(.*?)</(?:ul|ol|nav)>", 1).alias("bc"),
                         _inner_text(F.regexp_extract("body", r"(?is)<h1[^>]*>(.*?)</h1>", 1)).alias("h1"))
    lists = lists.filter(F.col("bc") != "")
    crumbs = F.transform(F.regexp_extract_all("bc", F.lit(r"(?is)<li[^>]*>(.*?)</li>"), 1), lambda x: _inner_text(x))
    kept = F.filter(crumbs, lambda x: (x != "") & (F.lower(x) != "home") & ~F.lower(x).rlike("offer|sale|deal"))
    c = lists.select("doc_id", "h1", kept.alias("k"))
    last_is_title = (F.size("k") > 0) & (F.element_at("k", -1) == F.col("h1"))
    c = c.withColumn("k", F.when(last_is_title, F.slice("k", 1, F.size("k") - 1)).otherwise(F.col("k")))
    return c.select("doc_id", F.array_join("k", " > ").alias("path"),
                    F.try_element_at("k", F.lit(1)).alias("root"),
                    F.try_element_at("k", F.lit(2)).alias("second"),
                    F.when(F.size("k") > 0, F.element_at("k", -1)).alias("leaf"))


# ---------------------------------------------------------------- product payloads

PRODUCT_SCHEMA = T.StructType([T.StructField("product", T.StructType([
    T.StructField("id", T.LongType()), T.StructField("handle", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("vendor", T.StringType()),
    T.StructField("product_type", T.StringType()), T.StructField("body_html", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(T.StructType([T.StructField("src", T.StringType())]))),
    T.StructField("variants", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("sku", T.StringType()), T.StructField("price", T.StringType()),
        T.StructField("compare_at_price", T.StringType()), T.StructField("available", T.BooleanType()),
        T.StructField("grams", T.DoubleType()),
        T.StructField("featured_image", T.StructType([T.StructField("src", T.StringType())])),
    ]))),
    T.StructField("collections", T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))),
]))])


def product_payloads(docs: DataFrame, ok_only: bool = True) -> DataFrame:
    """Parsed product payloads: ``p`` is the product struct; bodies that do not parse are dropped."""
    d = docs_of(docs, "product_json", ok_only)
    parsed = d.select("doc_id", "site", "url", F.from_json("body", PRODUCT_SCHEMA)["product"].alias("p"),
                      F.try_parse_json("body").alias("_v"))
    return parsed.filter(F.col("_v").isNotNull() & F.col("p").isNotNull()).drop("_v")


def explode_variants(docs: DataFrame) -> DataFrame:
    """One listing per variant (or one row when there are none), inheriting the product's fields."""
    p = product_payloads(docs)
    n = F.coalesce(F.size("p.variants"), F.lit(0))
    rows = p.select("doc_id", "url", "p", n.alias("n_variants"),
                    F.explode_outer(F.when(n > 0, F.col("p.variants"))).alias("v"))
    vt = F.col("v.title")
    title = F.when(vt.isNotNull() & (vt != "Default Title"), F.concat(F.col("p.title"), F.lit(" - "), vt)) \
        .otherwise(F.col("p.title"))
    base_url = F.concat(origin_of(F.col("url")), F.lit("/products/"), F.col("p.handle"))
    url = F.when(F.col("n_variants") > 1, F.concat(base_url, F.lit("?variant="), F.col("v.id").cast("string"))) \
        .otherwise(base_url)
    image = F.coalesce(F.col("v.featured_image.src"), F.try_element_at(F.col("p.images"), F.lit(1))["src"])
    return rows.select("doc_id", F.col("v.id").alias("variant_id"), title.alias("title"), url.alias("url"),
                       F.col("v.price").alias("price"), F.col("v.compare_at_price").alias("old_price"),
                       image.alias("image"), F.col("v.available").alias("in_stock"),
                       F.col("v.grams").alias("weight_grams"), F.col("p.vendor").alias("vendor"),
                       F.col("p.product_type").alias("product_type"))


def collection_memberships(docs: DataFrame) -> DataFrame:
    """One row per (site, product, collection) with the product's number of distinct collections."""
    p = product_payloads(docs, ok_only=False)
    rows = p.select("site", F.col("p.id").alias("product_id"),
                    F.explode("p.collections").alias("c")).select(
        "site", "product_id", F.trim(F.col("c.title")).alias("collection"))
    rows = rows.filter(F.col("collection").isNotNull() & (F.col("collection") != "")
                       & F.col("product_id").isNotNull()).distinct()
    per = rows.groupBy("site", "product_id").agg(F.count(F.lit(1)).cast("int").alias("collections_of_product"))
    return rows.join(per, ["site", "product_id"])


# Words that mark a collection as marketing rather than a product category.
MARKETING_WORDS = ("sale", "best", "new", "offer", "deal")


def primary_collection(docs: DataFrame) -> DataFrame:
    """One collection per product: non-marketing, then smallest, then shortest title, else product type."""
    members = collection_memberships(docs)
    sizes = members.groupBy("site", "collection").agg(F.count_distinct("product_id").alias("size"))
    m = members.join(sizes, ["site", "collection"])
    marketing = F.lower(F.col("collection")).rlike("|".join(MARKETING_WORDS))
    best = m.groupBy("site", "product_id").agg(
        F.min(F.struct(marketing.alias("mk"), F.col("size"), F.length("collection").alias("len"),
                       F.col("collection"))).alias("w"))
    products = product_payloads(docs, ok_only=False).select(
        "site", F.col("p.id").alias("product_id"),
        F.when(F.trim(F.col("p.product_type")) != "", F.trim(F.col("p.product_type"))).alias("ptype"))
    products = products.filter(F.col("product_id").isNotNull()).groupBy("site", "product_id") \
        .agg(F.min("ptype").alias("ptype"))
    out = products.join(best, ["site", "product_id"], "left")
    return out.select("site", "product_id", F.coalesce(F.col("w.collection"), F.col("ptype")).alias("primary_collection"))


def coverage_audit(docs: DataFrame) -> DataFrame:
    """Per site: products, variants, multi-variant products and URL counts by locale."""
    p = product_payloads(docs, ok_only=False)
    per_product = p.select("site", F.col("p.id").alias("pid"),
                           F.explode_outer("p.variants.id").alias("vid"))
    variants_per = per_product.groupBy("site", "pid").agg(F.count_distinct("vid").alias("nv"))
    counts = per_product.groupBy("site").agg(F.count_distinct("pid").alias("products"),
                                             F.count_distinct("vid").alias("variants"))
    multi = variants_per.groupBy("site").agg(F.count_if(F.col("nv") >= 2).alias("multi_variant_products"))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    is_ar = path.contains("/ar/")
    no_ar = F.regexp_replace("url", r"(^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)/ar(?=/|$|\?|#)", "$1")
    urls = p.groupBy("site").agg(F.count_distinct(F.when(~is_ar, F.col("url"))).alias("urls_en"),
                                 F.count_distinct(F.when(is_ar, F.col("url"))).alias("urls_ar"),
                                 F.count_distinct(no_ar).alias("urls_all"))
    return counts.join(multi, "site").join(urls, "site").select(
        "site", "products", "variants", "multi_variant_products", "urls_en", "urls_ar", "urls_all")


# ---------------------------------------------------------------- catalogue queries and menus

ITEMS_SCHEMA = ("struct<data:struct<products:struct<items:array<struct<name:string,sku:string,url_key:string,"
                "stock_status:string,price_range:struct<minimum_price:struct<regular_price:struct<value:double>,"
                "final_price:struct<value:double>,discount:struct<percent_off:double>>>>>>>>")


def price_range_items(docs: DataFrame) -> DataFrame:
    """Catalogue-query items flattened to listings with final price, regular price and percent off."""
    d = docs_of(docs, "graphql_items").filter(F.try_parse_json("body").isNotNull())
    items = d.select("doc_id", F.explode(F.from_json("body", ITEMS_SCHEMA)["data"]["products"]["items"]).alias("i"))
    mp = F.col("i.price_range.minimum_price")
    price, regular, pct = mp["final_price"]["value"], mp["regular_price"]["value"], mp["discount"]["percent_off"]
    old = F.when((pct > 0) | (regular > price), regular)
    return items.select("doc_id", F.col("i.sku").alias("sku"), F.col("i.name").alias("name"),
                        F.col("i.url_key").alias("url_key"), price.alias("price"), old.alias("old_price"),
                        pct.alias("percent_off"),
                        F.coalesce(F.upper(F.col("i.stock_status")) == "IN_STOCK", F.lit(False)).alias("in_stock"))


MENU_SCHEMA = ("struct<store:struct<id:bigint,name:string,menu:struct<categories:array<struct<id:bigint,name:string,"
               "items:array<struct<id:bigint,name:string,price:double,old_price:double,discount:string,image:string>>>>>>>")


def menu_items(docs: DataFrame) -> DataFrame:
    """Store menus flattened to listings with a store > category path."""
    d = docs_of(docs, "menu_json").filter(F.try_parse_json("body").isNotNull())
    s = d.select("doc_id", F.from_json("body", MENU_SCHEMA)["store"].alias("s"))
    cats = s.select("doc_id", F.col("s.name").alias("store_name"), F.explode("s.menu.categories").alias("c"))
    items = cats.select("doc_id", "store_name", F.col("c.name").alias("category"), F.explode("c.items").alias("i"))
    return items.select("doc_id", "store_name", "category",
                        F.concat_ws(" > ", "store_name", "category").alias("path"),
                        F.col("i.id").alias("item_id"), F.col("i.name").alias("name"),
                        F.col("i.price").alias("price"), F.col("i.old_price").alias("old_price"),
                        F.col("i.discount").alias("discount"), F.col("i.image").alias("image")) \
        .withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in ("discount", "image")})


# ---------------------------------------------------------------- JSON of unknown shape (per-document helpers)

TREE_SCHEMA = "doc_id bigint, id bigint, name string, parent_id bigint, level int, root_name string, path string"


def _flatten_trees(batches):
    for pdf in batches:
        out = []
        for doc_id, body in zip(pdf["doc_id"], pdf["body"]):
            try:
                roots = json.loads(body).get("categories") or []
            except (ValueError, AttributeError):
                continue
            seen = set()
            stack = [(node, None, 0, None, []) for node in reversed(roots) if isinstance(node, dict)]
            while stack:
                node, parent, level, root, names = stack.pop()
                nid = node.get("id")
                name = node.get("name")
                root_name = name if root is None else root
                path = names + [str(name)]
                if nid is not None and nid not in seen:
                    seen.add(nid)
                    out.append((doc_id, nid, name, parent, level, root_name, " > ".join(path)))
                children = node.get("children") or []
                for child in reversed(children):
                    if isinstance(child, dict):
                        stack.append((child, nid, level + 1, root_name, path))
        yield pd.DataFrame(out, columns=["doc_id", "id", "name", "parent_id", "level", "root_name", "path"])


def category_tree(docs: DataFrame) -> DataFrame:
    """Every node of stored category trees with parent, level, root and path; first occurrence wins."""
    d = docs_of(docs, "category_tree").select("doc_id", "body")
    return d.mapInPandas(_flatten_trees, TREE_SCHEMA)


EMBEDDED_SCHEMA = "doc_id bigint, title string, price double, old_price double, image string"


def _num(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.replace(",", ""))
        except ValueError:
            return None
    return None


def _product_objects(batches):
    for pdf in batches:
        out = []
        for doc_id, state in zip(pdf["doc_id"], pdf["state"]):
            try:
                root = json.loads(state)
            except (ValueError, TypeError):
                continue
            stack = [root]
            while stack:
                node = stack.pop()
                if isinstance(node, dict):
                    title = node.get("title")
                    if isinstance(title, str) and len(title) <= 180 and ("price" in node or "image" in node):
                        price = node.get("price")
                        image = node.get("image")
                        out.append((doc_id, title,
                                    _num(price.get("amount")) if isinstance(price, dict) else _num(price),
                                    _num(price.get("old")) if isinstance(price, dict) else None,
                                    image.get("url") if isinstance(image, dict) else
                                    (image if isinstance(image, str) else None)))
                    stack.extend(reversed(list(node.values())))
                elif isinstance(node, list):
                    stack.extend(reversed(node))
        yield pd.DataFrame(out, columns=["doc_id", "title", "price", "old_price", "image"])


def embedded_state(docs: DataFrame) -> DataFrame:
    """JSON state of pages: application/json scripts and JSON.parse string arguments, unescaped."""
    d = docs_of(docs, "embedded_state")
    scripts = d.select("doc_id", F.explode(F.regexp_extract_all(
        "body", F.lit(r"""(?is)<script[^>]*type\s*=\s*["']application/json["'][^>]*>(.*?)</script>"""), 1)).alias("state"))
    parsed_calls = d.select("doc_id", F.explode(F.regexp_extract_all(
        "body", F.lit(r"""JSON\.parse\(\s*("(?:[^"\\]|\\.)*")\s*\)"""), 1)).alias("lit"))
    unescaped = parsed_calls.select("doc_id", F.from_json(F.concat(F.lit("["), "lit", F.lit("]")), "array<string>")[0]
                                    .alias("state"))
    return scripts.unionByName(unescaped).filter(F.col("state").isNotNull())


def embedded_products(docs: DataFrame) -> DataFrame:
    """Product-shaped objects at any depth of embedded page state."""
    return embedded_state(docs).mapInPandas(_product_objects, EMBEDDED_SCHEMA)


# ---------------------------------------------------------------- product pages and whole extraction


def _meta(prop: str) -> Column:
    return F.regexp_extract("body", r"""(?i)<meta[^>]*(?:property|name)\s*=\s*["']""" + prop
                            + r"""["'][^>]*content\s*=\s*["']([^"']*)["']""", 1)


def _blank_null(c: Column) -> Column:
    return F.when(c != "", c)


def product_pages(docs: DataFrame) -> DataFrame:
    """One contract listing per product page, each field from the first source that has it.

    Title: JSON-LD, Open Graph, heading, URL slug.  Price: JSON-LD offer, price meta tag, markup.
    Old price: markup, else the current price plus the amount saved.  Category: breadcrumbs.
    """
    pages = docs_of(docs, "product_page")
    facts = jsonld_products(pages).groupBy("doc_id").agg(
        *(F.first(c, True).alias(f"ld_{c}") for c in ("name", "price", "brand", "availability")))
    label = F.lower("label")
    specs = spec_tables(pages).groupBy("doc_id").agg(
        *(F.first(F.when(label == c, F.col("value")), True).alias(f"spec_{c}") for c in ("brand", "ram", "storage", "weight")))
    crumbs = breadcrumb_path(pages).select("doc_id", "root", "second")

    def marked(pattern: str) -> Column:
        """Text of the first element whose class matches."""
        return _blank_null(_inner_text(F.regexp_extract(
            "body", rf"(?is)<(?:span|div|b|p)[^>]*class\s*=\s*[\"'][^\"']*(?:{pattern})[^\"']*[\"'][^>]*>(.*?)</", 1)))

    saved = F.regexp_extract(F.regexp_replace("body", "(?is)<(script|style).*?</\\1>", " "), r"(?i)(?:save|وفر)\s*(?:egp)?\s*([\d,.]*\d)", 1)
    read = pages.select(
        "doc_id", "site", "url", "fetched_at",
        _blank_null(unescape_entities(_meta("og:title"))).alias("og_title"),
        _blank_null(_inner_text(F.regexp_extract("body", r"(?is)<h1[^>]*>(.*?)</h1>", 1))).alias("heading"),
        _blank_null(_meta("product:price:amount")).alias("meta_price"), marked("price--now").alias("now"),
        marked("price--old|old-price").alias("was"), parse_price_text(_blank_null(saved)).alias("saved"),
        marked("discount|badge").alias("badge"),
        F.coalesce(_blank_null(_meta("og:image")), _blank_null(F.regexp_extract("body", r"""<img[^>]*src\s*=\s*["']([^"']*)["']""", 1))).alias("image"))
    rows = read.join(facts, "doc_id", "left").join(specs, "doc_id", "left").join(crumbs, "doc_id", "left")
    price = F.coalesce("ld_price", "meta_price", "now")
    fields = {
        "title": F.coalesce("ld_name", "og_title", "heading", slug_title(url_handle(F.col("url")))),
        "product_current_price": price,
        "product_old_price": F.coalesce(F.col("was"), (parse_price_text(price) + F.col("saved")).cast("string")),
        "product_discount": F.col("badge"), "product_url": F.col("url"), "product_image_url": resolve_url(F.col("image"), F.col("url")),
        "product_availability": F.col("ld_availability"), "product_category": F.col("root"), "product_subcategory": F.col("second"),
        "product_weight": F.col("spec_weight"), "product_brand": F.coalesce("ld_brand", "spec_brand"),
        "product_ram": F.col("spec_ram"), "product_storage": F.col("spec_storage"),
    }
    return contract_listings(rows, fields)


def contract_listings(rows: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """``doc_id``, ``site`` and the 18 contract fields; the site sells what names no other seller."""
    fields = fields | {
        "product_seller": F.coalesce(fields.get("product_seller", F.lit(None)), "site"),
        "scraping_time": F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "timestamp_timezone": F.lit("UTC"),
    }
    return rows.select("doc_id", "site", *(fields.get(c, F.lit(None)).cast("string").alias(c) for c in CONTRACT_FIELDS))
