"""Column expressions for cleaning free text: blanks, null-like words, label forms.

Every function maps Columns to a Column and runs inside whole-stage code
generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that shops write instead of leaving a field empty, compared after
# trimming and lower-casing.
NULL_LIKE_VALUES = (
    "", " ", "nan", "none", "null", "na", "n/a", "n\\a",
    "undefined", "unknown", "not available", "n.a", "-", "--",
)

# Leading and trailing white space: spaces, tabs and line breaks.
_EDGE_SPACE = r"^\s+|\s+$"

# A plain decimal number such as 188, 99.5 or -3 (no grouping, no currency).
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Word boundaries that treat letters and digits of every script as word
# characters, so Arabic words are whole words too.
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of a field: space, tab, line feed,
# carriage return, form feed and vertical tab.
EDGE_SPACE_CHARS = " \t\n\r\f\x0b"


def strip_ws(c) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE_CHARS))


def blank_to_null(c) -> Column:
    """Stripped text, or null when nothing remains."""
    return F.nullif(strip_ws(c), F.lit(""))


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_like_words() -> Column:
    """The null-like words as one array literal expression."""
    return F.expr("array(" + ", ".join(_sql_str(v) for v in NULL_LIKE_VALUES) + ")")


def in_null_like(text: Column) -> Column:
    """True when already trimmed, lower-cased text is a null-like word."""
    return F.array_contains(null_like_words(), text)


def is_null_like(c) -> Column:
    """True when the value is null or a null-like word after trimming."""
    c = col_of(c)
    return c.isNull() | in_null_like(F.lower(strip_ws(c)))


def null_if_null_like(c) -> Column:
    """The value unchanged, or null when it is null-like."""
    c = col_of(c)
    return F.when(~is_null_like(c), c)


def plain_number(c) -> Column:
    """Read trimmed text as a plain decimal number; null-like or other text gives null."""
    s = strip_ws(c)
    return F.when(~is_null_like(c) & s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def normalize_label(c) -> Column:
    """Matching form of a category, subcategory or brand label.

    Lower-cases, decodes ``&amp;``, spells out ``+``, turns separators and
    punctuation into spaces and collapses them.  Letters of every script are
    kept.  Null-like labels, before or after the rewrite, give null.
    """
    c = col_of(c)
    s = F.lower(strip_ws(c))
    s = F.regexp_replace(s, r"&amp;(&amp;)?", "&")
    s = F.regexp_replace(s, r"\+", " plus ")
    s = F.regexp_replace(s, r"[/_,|\-]+", " ")
    s = F.regexp_replace(s, r"\s*&\s*", " & ")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_ &']", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return F.when(~is_null_like(c) & ~in_null_like(s), s)


def name_key(c) -> Column:
    """Lookup form of a product name: lower case, punctuation as spaces, never null."""
    s = F.lower(strip_ws(F.coalesce(col_of(c), F.lit(""))))
    s = F.regexp_replace(s, r"&amp;", "&")
    s = F.regexp_replace(s, r"[^\p{L}\p{N} &']", " ")
    return F.trim(F.regexp_replace(s, r" +", " "))


# Words behind a number that make it a size, and words that announce a pack count.
SIZE_UNITS = ("kg", "g", "gm", "ml", "l", "m", "cm", "mm", "inch", "oz")
PACK_WORDS = ("pack", "set", "bundle", "box")


def _without(text: Column, phrase: str) -> Column:
    """The text with each whole-word match of a phrase turned into a space."""
    return F.regexp_replace(text, WORD_START + phrase + WORD_END, " ")


def class_key(key: Column) -> Column:
    """Classification key of a name key: without sizes, pack counts and numbers, in this order.

    A name key has no decimal points left, so whole numbers are all there is.  Size and pack
    variants of a product share the result; the name key itself stays where nothing would remain.
    """
    sizes, packs = "|".join(SIZE_UNITS), "|".join(PACK_WORDS)
    bare = _without(_without(_without(key, rf"\d+ *(?:{sizes})"), rf"(?:{packs}) *(?:of *)?\d+"), r"\d+")
    short = F.trim(F.regexp_replace(bare, " +", " "))
    return F.coalesce(F.nullif(short, F.lit("")), key)


def first_number(c, whole: bool = False) -> Column:
    """First number in the text as a double, or null."""
    pattern = r"(\d+)" if whole else r"(\d+(?:\.\d+)?)"
    s = F.regexp_extract(F.coalesce(col_of(c), F.lit("")), pattern, 1)
    return F.when(s != "", s.try_cast("double"))


def parse_price_text(c, minor_units: bool = False) -> Column:
    """First number of free price text, grouping commas dropped, rounded half-up to 2 places.

    Zero and text without a number give null.  With ``minor_units`` whole
    numbers of 10000 or more are read as hundredths.
    """
    s = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"(?<=\d),(?=\d)", "")
    raw = F.regexp_extract(s, r"(\d+(?:\.\d+)?)", 1)
    dec = F.when(raw != "", raw.try_cast("decimal(38,10)"))
    if minor_units:
        dec = F.when(~raw.contains(".") & (dec >= 10000), dec / 100).otherwise(dec)
    value = F.round(dec, 2).cast("double")
    return F.when(value != 0, value)


# ---------------------------------------------------------------- text read with the wrong character set

def _windows_characters() -> dict[int, str]:
    """The character that Windows-1252 reads for each byte from 80 up; the five open ones keep their number."""
    open_bytes = (0x81, 0x8D, 0x8F, 0x90, 0x9D)
    return {b: chr(b) if b in open_bytes else bytes([b]).decode("cp1252") for b in range(0x80, 0x100)}


_READ_AS = _windows_characters()


def _read_bytes(*ranges: tuple[int, int]) -> str:
    """A character class of what the bytes in ``ranges`` are read as."""
    return "[" + "".join(f"\\x{{{ord(_READ_AS[b]):X}}}" for first, last in ranges for b in range(first, last + 1)) + "]"


_NEXT = _read_bytes((0x80, 0xBF))
# Every valid UTF-8 form of one character outside ASCII.
_MISREAD = "|".join((
    _read_bytes((0xC2, 0xDF)) + _NEXT,
    _read_bytes((0xE0, 0xE0)) + _read_bytes((0xA0, 0xBF)) + _NEXT,
    _read_bytes((0xE1, 0xEC), (0xEE, 0xEF)) + _NEXT + "{2}",
    _read_bytes((0xED, 0xED)) + _read_bytes((0x80, 0x9F)) + _NEXT,
    _read_bytes((0xF0, 0xF0)) + _read_bytes((0x90, 0xBF)) + _NEXT + "{2}",
    _read_bytes((0xF1, 0xF3)) + _NEXT + "{3}",
    _read_bytes((0xF4, 0xF4)) + _read_bytes((0x80, 0x8F)) + _NEXT + "{2}",
))


def is_misread(c) -> Column:
    """Whether text holds UTF-8 that was read as Windows-1252."""
    return F.coalesce(col_of(c).rlike(_MISREAD), F.lit(False))


def repair_text(c) -> Column:
    """Text in which UTF-8 that was read as Windows-1252 is restored, once, and all else stays as it is."""
    text = col_of(c)
    moved = {character: chr(byte) for byte, character in _READ_AS.items() if character != chr(byte)}

    def restore(misread: Column) -> Column:
        as_bytes = F.encode(F.translate(misread, "".join(moved), "".join(moved.values())), "ISO-8859-1")
        return F.decode(as_bytes, "UTF-8")

    pieces = F.zip_with(F.split(text, _MISREAD, -1), F.regexp_extract_all(text, F.lit(_MISREAD), F.lit(0)),
                        lambda sound, misread: F.concat(sound, F.coalesce(restore(misread), F.lit(""))))
    return F.when(is_misread(text), F.array_join(pieces, "")).otherwise(text)
