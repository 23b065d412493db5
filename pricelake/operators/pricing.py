"""Prices, discounts, availability and units of measure.

Strategies are per-row columns (from the seller profile), so one plan serves
every seller: each strategy is a branch of a CASE expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import PLAIN_NUMBER, WORD_END, col_of, first_number, is_null_like, plain_number, strip_ws

# Words naming the currency in a discount label; such a label states an amount.
CURRENCY_WORDS = ("egp", "pound", "pounds", "جنيه", "جنيهات")
_CURRENCY_PATTERN = "(?i)(" + "|".join(CURRENCY_WORDS) + ")"


def add_price_features(df: DataFrame, strategy_col: str = "price_strategy",
                       cur_col: str = "product_current_price", old_col: str = "product_old_price",
                       label_col: str = "product_discount", prefix: str = "") -> DataFrame:
    """Add repaired prices (``cur_price``, ``old_price``) and the discount amount, percentage and flag.

    ``swap_fix``: missing current is 0, missing old is current, and a lower old
    price is swapped.  ``label_reconstruct``: a missing old price comes from the
    discount label (an amount when it names the currency, else a percentage).
    ``percent_label``: a missing old price comes from the label's first whole
    number read as a percentage.  Unknown strategies keep the parsed prices.

    Parsed inputs are projected once and the strategies read those columns.
    """
    label = F.col(label_col)
    df = df.withColumns({"_p_cur": plain_number(F.col(cur_col)), "_p_old": plain_number(F.col(old_col)),
                         "_p_text": F.coalesce(label, F.lit("")),
                         "_p_d": first_number(label), "_p_dw": first_number(label, whole=True)})
    cur, old = F.col("_p_cur"), F.col("_p_old")
    c = F.coalesce(cur, F.lit(0.0))
    o = F.coalesce(old, c)
    strategy = F.col(strategy_col)
    d, dw, text = F.col("_p_d"), F.col("_p_dw"), F.col("_p_text")
    label_old = (F.when(old.isNotNull(), old)
                 .when(text.rlike(_CURRENCY_PATTERN), cur + d)
                 .when(text.contains("%"), F.try_divide(cur, F.lit(1.0) - d / 100))
                 .otherwise(cur))
    percent_old = F.when(old.isNotNull(), old).when(dw < 100, F.try_divide(cur, F.lit(1.0) - dw / 100))
    df = df.withColumns({
        f"{prefix}cur_price": F.when(strategy == "swap_fix", F.least(c, o)).otherwise(cur),
        f"{prefix}old_price": (F.when(strategy == "swap_fix", F.greatest(c, o))
                               .when(strategy == "label_reconstruct", label_old)
                               .when(strategy == "percent_label", percent_old)
                               .otherwise(old)),
    })
    cur_p, old_p = F.col(f"{prefix}cur_price"), F.col(f"{prefix}old_price")
    has = F.coalesce(old_p > cur_p, F.lit(False))
    amount = old_p - cur_p
    return (df.withColumns({
        f"{prefix}discount_amount": F.when(has, amount).otherwise(F.lit(0.0)),
        f"{prefix}discount_percentage": F.when(has, F.try_divide(amount, old_p) * 100).otherwise(F.lit(0.0)),
        f"{prefix}has_discount": has.cast("int"),
    }).drop("_p_cur", "_p_old", "_p_text", "_p_d", "_p_dw"))


# ---------------------------------------------------------------- availability

# Text read as a boolean by the default strategy.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Substrings that the stock_string strategy reads as in stock.
STOCK_STRING_MARKERS = ("in_stock", "true", "1", "available")

# Free stock text mapped by the status strategy, negative phrases first.
OUT_OF_STOCK_PHRASES = ("out of stock", "out_of_stock", "outofstock", "sold out", "unavailable", "غير متوفر")
OUT_OF_STOCK_WORDS = ("no", "false", "0")
IN_STOCK_PHRASES = ("in stock", "in_stock", "instock", "available", "متوفر")
IN_STOCK_WORDS = ("yes", "true", "1")


# Whole texts that say yes and no, in English and Arabic.
YES_TEXTS = ("true", "1", "yes", "y", "available", "in stock", "متوفر", "متاح", "موجود", "عندنا")
NO_TEXTS = ("false", "0", "no", "n", "unavailable", "out of stock", "غير متوفر", "فير متاح", "مش موجود", "مش عندنا")


def numeric_flag(text) -> Column:
    """1 for yes, 0 for no; other plain numbers give their whole part, anything else 0."""
    word = F.lower(strip_ws(col_of(text)))
    whole = F.when(word.rlike(PLAIN_NUMBER), F.regexp_replace(word, r"\..*$", "").try_cast("int"))
    return F.when(word.isin(*YES_TEXTS), 1).when(word.isin(*NO_TEXTS), 0).otherwise(F.coalesce(whole, F.lit(0)))


def stock_status(text) -> Column:
    """'out_of_stock', 'in_stock' or null for free availability text."""
    t = F.lower(strip_ws(col_of(text)))
    out = F.lit(False)
    for p in OUT_OF_STOCK_PHRASES:
        out = out | t.contains(p)
    inn = F.lit(False)
    for p in IN_STOCK_PHRASES:
        inn = inn | t.contains(p)
    qty = t.rlike(r"^\d+$") & (t.try_cast("decimal(38,0)") > 0)
    return (F.when(out | t.isin(*OUT_OF_STOCK_WORDS), F.lit("out_of_stock"))
            .when(inn | t.isin(*IN_STOCK_WORDS) | qty, F.lit("in_stock")))


def availability_flag(strategy: Column, text, current_price: Column) -> Column:
    """0/1 availability by strategy.

    ``stock_string``: the lower-cased text contains a stock marker anywhere.
    ``price_positive``: current price above 0.  ``status``: the stock_status
    reading, falling back to price for unrecognised text.  ``price_fillna``
    (default): the text read as a boolean, else price above 0.
    """
    text = col_of(text)
    low = F.lower(text)
    marker = F.lit(False)
    for m in STOCK_STRING_MARKERS:
        marker = marker | F.coalesce(low.contains(m), F.lit(False))
    positive = F.coalesce(current_price > 0, F.lit(False)).cast("int")
    word = F.lower(strip_ws(text))
    as_bool = F.when(word.isin(*TRUE_WORDS), 1).when(word.isin(*FALSE_WORDS), 0)
    status = stock_status(text)
    return (F.when(strategy == "stock_string", marker.cast("int"))
            .when(strategy == "price_positive", positive)
            .when(strategy == "status",
                  F.when(status == "in_stock", 1).when(status == "out_of_stock", 0).otherwise(positive))
            .otherwise(F.coalesce(as_bool, positive)))


def add_availability(df: DataFrame, strategy_col: str = "availability_strategy",
                     text_col: str = "product_availability", price_col: str = "cur_price") -> DataFrame:
    """Add the 0/1 ``availability_flag``; needs the repaired current price."""
    return df.withColumn("availability_flag",
                         availability_flag(F.col(strategy_col), F.col(text_col), F.col(price_col)))


# ---------------------------------------------------------------- units

# Measuring units and the words that name them.
MEASURES = {
    "Kilogram": ("kg", "kilogram", "kilograms"),
    "Gram": ("g", "gm", "gram", "grams"),
    "Milliliter": ("m", "ml", "milliliter"),
    "Liter": ("l", "liter", "liters"),
    "Piece": ("pc", "pcs", "piece"),
}
PIECE = "Piece"


def add_units(df: DataFrame, weight_col: str = "product_weight", title_col: str = "title",
              measures: dict | None = None) -> DataFrame:
    """Add ``measuring_unit``, ``weight_value`` and ``count_value``.

    A quantity is a number with a unit word behind it.  A filled weight text gives it, and there any word may
    be the unit, or none; else the first quantity with a known unit in the title does.  Pieces are counted,
    all else is weighed."""
    named = {word: measure for measure, words in (measures or MEASURES).items() for word in words}

    def quantity(text: Column, unit: str) -> Column:
        """(number, unit word) of the first match; both empty if there is none."""
        pattern = rf"(?i)(\d+(?:\.\d+)?)\s*({unit}){WORD_END}"
        return F.struct(F.regexp_extract(text, pattern, 1).alias("n"), F.lower(F.regexp_extract(text, pattern, 2)).alias("word"))

    weight, title = F.col(weight_col), F.col(title_col)
    in_weight, bare = quantity(weight, r"\p{L}+"), F.struct(F.regexp_substr(weight, F.lit(r"\d+(?:\.\d+)?")).alias("n"), F.lit("").alias("word"))
    df = df.withColumn("_amount", F.when(is_null_like(weight), quantity(title, "|".join(named)))
                       .when(in_weight["n"] != "", in_weight).otherwise(bare))
    number, word = F.col("_amount.n").try_cast("double"), F.col("_amount.word")
    units = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    df = df.withColumn("measuring_unit", F.coalesce(F.try_element_at(units, word), F.initcap(F.nullif(word, F.lit(""))), F.lit(PIECE)))
    counted = F.col("measuring_unit") == PIECE
    return df.withColumns({
        "weight_value": F.when(counted, 0.0).otherwise(F.coalesce(number, F.lit(0.0))),
        "count_value": F.when(counted, F.coalesce(number, F.lit(1.0))).otherwise(1.0),
    }).drop("_amount")
