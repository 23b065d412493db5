"""Column expressions that read listing titles, URLs, prices and stock text.

All work runs as built-in Spark expressions (regular expressions and
higher-order array functions); nothing calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import WORD_END, WORD_START, col_of, parse_price_text, strip_ws

# ---------------------------------------------------------------- URLs

# Query parameters dropped from canonical URLs besides every utm_* parameter.
TRACKING_PARAMETERS = ("fbclid", "gclid")

_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def canonical_url(url) -> Column:
    """Scheme and host lower-cased, fragment and tracking parameters removed; path unchanged."""
    u = strip_ws(col_of(url))
    u = F.when(u.startswith("//"), F.concat(F.lit("https:"), u)).otherwise(u)
    scheme = F.lower(F.regexp_extract(u, _URL, 1))
    host = F.regexp_extract(u, _URL, 2)
    host = F.when(scheme != "", F.lower(host)).otherwise(host)
    path = F.regexp_extract(u, _URL, 3)
    query = F.regexp_extract(u, _URL, 4)
    params = F.filter(F.split(F.substring(query, 2, 1 << 30), "&"),
                      lambda p: (p != "") & ~F.substring_index(p, "=", 1).startswith("utm_")
                      & ~F.substring_index(p, "=", 1).isin(*TRACKING_PARAMETERS))
    kept = F.array_join(params, "&")
    q = F.when(F.size(params) > 0, F.concat(F.lit("?"), kept)).otherwise(F.lit(""))
    out = F.concat(scheme, host, path, q)
    return F.when(u.isNotNull() & (u != "") & u.rlike(_URL), out).when(u != "", u)


def url_handle(url) -> Column:
    """Last non-empty path segment of a URL, query and fragment removed, percent-decoded."""
    u = strip_ws(col_of(url))
    path = F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    last = F.element_at(segs, -1)
    decoded = F.try_url_decode(F.regexp_replace(last, r"\+", "%2B"))
    return F.when(F.size(segs) > 0, F.coalesce(decoded, last))


def slug_title(handle) -> Column:
    """A readable title from a URL handle: separators as spaces, words capitalised."""
    s = F.regexp_replace(col_of(handle), r"[-_]", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.initcap(s)


def slugify(text) -> Column:
    """Lower case, runs of characters other than letters and digits as '-', no edge dashes; null as ''."""
    s = F.lower(F.coalesce(col_of(text), F.lit("")))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


# ---------------------------------------------------------------- discounts


def discount_percent(discount_text, current_text, old_text) -> Column:
    """Stated percentage if the label has '%' and a number, else (old - current) / old x 100 to 3 places."""
    label = F.coalesce(col_of(discount_text), F.lit(""))
    before_pct = F.regexp_extract(label, r"(\d+(?:\.\d+)?)\s*%", 1)
    first = F.regexp_extract(label, r"(\d+(?:\.\d+)?)", 1)
    stated = F.when(label.contains("%") & (first != ""),
                    F.when(before_pct != "", before_pct).otherwise(first).try_cast("double"))
    c, o = parse_price_text(current_text), parse_price_text(old_text)
    computed = F.when(o > c, F.round(((o - c) / o * 100).cast("decimal(38,10)"), 3).cast("double"))
    return F.coalesce(stated, computed)


# ---------------------------------------------------------------- memory and storage

_STORAGE_WORD = rf"\s*(?:ssd|hdd|nvme|storage|rom){WORD_END}"
_NOT_STORAGE = f"(?!{_STORAGE_WORD})"
# Tested first, so that what stands before a figure is looked at only where there is one.
_AT_DIGIT = r"(?=\d)"
# A figure starts where no digit touches it and no "2 x" multiplies it.
_FIGURE = r"(?<![\d.])(?<!\d\s?x\s?)"
_NOT_GRAPHICS = rf"(?<!{WORD_START}(?:gpu|vram|graphics)[\s:]{{0,3}})"
_IS_MEMORY = rf"\s*(?:ddr\d\w*\s*)?{WORD_START}(?:ram|memory){WORD_END}"
# RAM in front of a figure marks it, unless it belongs to the figure before, as in '8GB RAM 256GB'.  A figure of graphics
# memory has no RAM.
_OWN_RAM = (r"(?:(?<!gb\s{0,3})(?<!gb\s{0,3}ddr\d\w{0,3}\s{0,3})"
            rf"|(?<={WORD_START}(?:gpu|vram|graphics)[\s:]{{0,3}}\d{{1,3}}\s{{0,3}}gb\s{{0,3}})){WORD_START}ram")


def _numbers(text: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda x: x.try_cast("int"))


def ram_gb(title) -> Column:
    """Largest memory figure (GB, 2 to 256) named in a title; kits multiply, storage figures are skipped."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    kits = F.transform(
        F.regexp_extract_all(t, F.lit(_AT_DIGIT + _NOT_GRAPHICS + r"(\d+\s*x\s*\d+)\s*gb" + _NOT_STORAGE), 1),
        lambda k: F.split(k, r"\s*x\s*")[0].try_cast("int") * F.split(k, r"\s*x\s*")[1].try_cast("int"))
    before = _numbers(t, _AT_DIGIT + _NOT_GRAPHICS + _FIGURE + r"(\d+)\s*gb" + _IS_MEMORY)
    after = _numbers(t, "(?=ram)" + _OWN_RAM + r"\s*:?\s*(\d+)\s*gb" + _NOT_STORAGE)
    pair = _numbers(t, _AT_DIGIT + _NOT_GRAPHICS + r"(?<![\d/])(\d+)\s*/\s*\d+(?:\s*gb)?" + _NOT_STORAGE)
    allc = F.filter(F.concat(kits, before, after, pair), lambda x: x.between(2, 256))
    return F.array_max(allc)


def storage_gb(title) -> Column:
    """Largest storage capacity in GB (TB x 1024, 32 to 65536) named in a title, RAM figures excluded."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    caps = F.regexp_extract_all(
        t, F.lit(_AT_DIGIT + rf"(?:(?<!{_OWN_RAM}\s{{0,3}}:?\s{{0,3}})|(?=[\d.]+\s*(?:gb|tb){_STORAGE_WORD}))" + _FIGURE
                 + rf"(\d+(?:\.\d+)?\s*(?:gb|tb))(?!{_IS_MEMORY})"), 1)
    sizes = F.transform(caps, lambda c: F.when(
        c.endswith("tb"), F.regexp_extract(c, r"([\d.]+)", 1).try_cast("double") * 1024)
        .otherwise(F.regexp_extract(c, r"([\d.]+)", 1).try_cast("double")))
    ok = F.filter(sizes, lambda x: x.between(32, 65536))
    return F.array_max(ok).cast("int")


def storage_kind(title) -> Column:
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    return (F.when(t.contains("nvme"), "NVMe SSD").when(t.contains("ssd"), "SSD")
            .when(t.rlike(r"hdd|hard drive"), "HDD").otherwise("unknown"))


# ---------------------------------------------------------------- quantities

_Q_UNIT = r"(?:kg|g|ml|l|liters?|pcs|pieces?)"
_QUANTITY = (r"(?i)((?:set|pack)\s+of\s+\d+|\d+\s*x\s*\d+(?:[.,]\d+)?\s*" + _Q_UNIT + r"(?![\p{L}\p{N}])"
             r"|\d+(?:[.,]\d+)?\s*" + _Q_UNIT + r"(?![\p{L}\p{N}]))")


def _plain_decimal(x: Column) -> Column:
    s = x.cast("decimal(30,6)").cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def quantity_text(title) -> Column:
    """Quantities in title order with normalised units (g, kg, ml, L, pcs), joined by ' + '."""
    t = F.coalesce(col_of(title), F.lit(""))
    found = F.regexp_extract_all(t, F.lit(_QUANTITY), 1)

    def one(m):
        low = F.lower(m)
        is_pack = low.rlike(r"^(set|pack)")
        count = F.regexp_extract(low, r"(\d+)", 1)
        multi = low.rlike(r"^\d+\s*x")
        n = F.when(multi, F.regexp_extract(low, r"^(\d+)", 1).cast("double")).otherwise(F.lit(1.0))
        qty_txt = F.when(multi, F.regexp_extract(low, r"x\s*(\d+(?:[.,]\d+)?)", 1)) \
            .otherwise(F.regexp_extract(low, r"^(\d+(?:[.,]\d+)?)", 1))
        q = F.regexp_replace(qty_txt, ",", ".").cast("double") * n
        unit_word = F.regexp_extract(low, r"([a-z]+)$", 1)
        unit = (F.when(unit_word == "kg", "kg").when(unit_word == "g", "g").when(unit_word == "ml", "ml")
                .when(unit_word.isin("l", "liter", "liters"), "L").otherwise("pcs"))
        to_kg = (unit == "g") & (q >= 1000)
        value = F.when(to_kg, q / 1000).otherwise(q)
        unit = F.when(to_kg, F.lit("kg")).otherwise(unit)
        return F.when(is_pack, F.concat(count, F.lit(" pcs"))) \
            .otherwise(F.concat(_plain_decimal(value), F.lit(" "), unit))

    parts = F.transform(found, one)
    return F.when(F.size(parts) > 0, F.array_join(parts, " + "))


# ---------------------------------------------------------------- colours

# Colour words in English and Arabic with the colour they name, in match order.
COLOUR_WORDS = (
    ("black", "Black"), ("white", "White"), ("silver", "Silver"), ("gold", "Gold"),
    ("blue", "Blue"), ("red", "Red"), ("green", "Green"), ("grey", "Grey"), ("gray", "Grey"),
    ("pink", "Pink"), ("purple", "Purple"), ("yellow", "Yellow"), ("orange", "Orange"),
    ("brown", "Brown"), ("beige", "Beige"),
    ("أسود", "Black"), ("أبيض", "White"), ("فضي", "Silver"), ("ذهبي", "Gold"),
    ("أزرق", "Blue"), ("أحمر", "Red"), ("أخضر", "Green"), ("رمادي", "Grey"),
    ("وردي", "Pink"), ("بنفسجي", "Purple"), ("أصفر", "Yellow"), ("برتقالي", "Orange"),
    ("بني", "Brown"), ("بيج", "Beige"),
)


def colour(title) -> Column:
    """A colour stated after the last ' - ' if it is a colour word, else the first colour word in the title.

    "First" goes by the order of ``COLOUR_WORDS``.  One search finds all of them, so long titles stay cheap."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    words = F.array(*[F.lit(word) for word, _ in COLOUR_WORDS])
    names = F.array(*[F.lit(name) for _, name in COLOUR_WORDS])
    tail = F.trim(F.regexp_extract(t, r" - ([^-]+)$", 1))
    any_word = r"(?<![\p{L}\p{N}])(" + "|".join(word for word, _ in COLOUR_WORDS) + r")(?![\p{L}\p{N}])"
    found = F.transform(F.regexp_extract_all(t, F.lit(any_word), 1), lambda word: F.array_position(words, word))
    place = F.coalesce(F.nullif(F.array_position(words, tail), F.lit(0)), F.array_min(found))
    return F.get(names, place.cast("int") - 1)


# ---------------------------------------------------------------- title parts

_SPEC_TOKEN = r"(?i)\d+(?:\.\d+)?(?:gb|tb|mb|mah|w|hz|inch)(?![\p{L}\p{N}])"


def split_title(title) -> tuple[Column, Column, Column]:
    """(name, specs, colour): colour follows the last ' - ', specs start at the first spec token or comma."""
    t = strip_ws(col_of(title))
    has_dash = t.contains(" - ")
    color = F.when(has_dash, F.trim(F.regexp_extract(t, r"^.* - (.*)$", 1)))
    body = F.when(has_dash, F.regexp_extract(t, r"^(.*) - .*$", 1)).otherwise(t)
    pos = F.regexp_instr(body, F.lit("(" + _SPEC_TOKEN + ")"))
    comma = F.instr(body, ",")
    specs = (F.when(pos > 0, F.trim(F.substring(body, pos, 1 << 30)))
             .when(comma > 0, F.trim(F.substring(body, comma + 1, 1 << 30))))
    cut = F.when(pos > 0, pos).when(comma > 0, comma)
    name = F.when(cut.isNotNull(), F.substring(body, 1, cut - 1)).otherwise(body)
    name = F.regexp_replace(F.trim(name), r",$", "")
    name = F.trim(name)
    specs = F.when(specs != "", specs)
    return name, specs, color


def arabic_count(title) -> Column:
    t = F.coalesce(col_of(title), F.lit(""))
    return (F.length(t) - F.length(F.regexp_replace(t, r"[\x{0600}-\x{06FF}]", ""))).cast("int")


def english_only(title) -> Column:
    t = F.regexp_replace(F.coalesce(col_of(title), F.lit("")), r"[\x{0600}-\x{06FF}]", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


# ---------------------------------------------------------------- short names

_SIZE_WORDS = r"(?i)(?<![\p{L}\p{N}])\d+(?:[.,]\d+)?\s*(?:kg|g|ml|l|liters?|pcs|pieces?|gb|tb|inch|cm|mm)(?![\p{L}\p{N}])"


def short_name(title, brand, limit: int = 120) -> Column:
    """Title without the brand prefix, colour suffix, sizes and trailing specs, cut on a word boundary."""
    name, _, _ = split_title(title)
    b = F.coalesce(strip_ws(col_of(brand)), F.lit(""))
    starts = (b != "") & F.lower(name).startswith(F.lower(b))
    s = F.when(starts, F.substring(name, F.length(b) + 1, 1 << 30)).otherwise(name)
    s = F.regexp_replace(s, _SIZE_WORDS, " ")
    s = F.regexp_replace(s, r"(?i)(?<![\p{L}\p{N}])(?:pack|set) of \d+(?![\p{L}\p{N}])", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    cut = F.regexp_extract(s, r"^(.{0," + str(limit) + r"})(?:\s|$)", 1)
    return F.when(F.length(s) <= limit, s).otherwise(F.trim(F.coalesce(F.when(cut != "", cut), F.substring(s, 1, limit))))
