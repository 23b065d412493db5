"""Category, subcategory and brand resolution, and image and spec flags.

Alias maps become literal map lookups and ordered rules one flat CASE chain,
so resolution needs no join: the registry is configuration of checked size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import col_of, is_null_like, normalize_label, strip_ws
from pricelake.sources.config import TaxonomyRegistry


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_lookup(mapping: dict, key: str) -> Column:
    """Exact lookup of a matching form in column ``key``; a miss or an empty map gives null.

    The map is one SQL literal, so a large registry costs a single expression.
    """
    if not mapping:
        return F.lit(None).cast("string")
    pairs = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in sorted(mapping.items()))
    return F.expr(f"try_element_at(map({pairs}), `{key}`)")


def first_rule_match(rules: tuple, value: str) -> Column:
    """Target of the first rule (in position order) whose pattern matches column ``value``, case ignored."""
    if not rules:
        return F.lit(None).cast("string")
    branches = " ".join(f"WHEN `{value}` RLIKE {sql_string('(?iU)' + p)} THEN {sql_string(t)}"
                        if t is not None else
                        f"WHEN `{value}` RLIKE {sql_string('(?iU)' + p)} THEN CAST(NULL AS STRING)"
                        for p, t in rules)
    return F.expr(f"CASE {branches} END")


def denoised_label(reg: TaxonomyRegistry, label) -> Column:
    """Matching form of a label, null when it is a brand name misused as a label."""
    n = normalize_label(col_of(label))
    if not reg.brand_noise:
        return n
    return F.when(~n.isin(*reg.brand_noise), n)


def resolve_categories(reg: TaxonomyRegistry, category: str, subcategory: str,
                       title: str) -> tuple[Column, Column]:
    """Canonical category and subcategory: aliases first, then ordered rules, then the title.

    Arguments name columns holding the projected matching forms (see
    ``category_inputs``), so the rule chains read each normalised value once.
    """
    cat, sub, ttl = category, subcategory, title
    category_out = F.coalesce(
        alias_lookup(reg.category_aliases, cat), first_rule_match(reg.category_rules, cat),
        alias_lookup(reg.category_aliases, sub), first_rule_match(reg.category_rules, sub),
        first_rule_match(reg.category_rules, ttl))
    subcategory_out = F.coalesce(
        alias_lookup(reg.subcategory_aliases, sub), first_rule_match(reg.subcategory_rules, sub),
        alias_lookup(reg.subcategory_aliases, cat), first_rule_match(reg.subcategory_rules, cat),
        first_rule_match(reg.subcategory_rules, ttl))
    return category_out, subcategory_out


def category_inputs(reg: TaxonomyRegistry, category, subcategory, title) -> dict:
    """Normalised inputs of category resolution, to be projected as columns first."""
    return {
        "_cat_form": denoised_label(reg, category),
        "_sub_form": denoised_label(reg, subcategory),
        "_title_form": F.lower(col_of(title)),
    }


# ---------------------------------------------------------------- brand

BRAND_SOURCES = ("brand_column", "category_brand_noise", "subcategory_brand_noise",
                 "product_name_first_token", "llm_pending")


def first_token_brand(title) -> Column:
    """Leading token of two or more letters, digits or apostrophes, title-cased."""
    tok = F.regexp_extract(strip_ws(F.coalesce(col_of(title), F.lit(""))),
                           r"^([\p{L}\p{N}']{2,})(?![\p{L}\p{N}'])", 1)
    return F.when(tok != "", F.initcap(tok))


def brand_candidates(reg: TaxonomyRegistry, strategy: Column, brand, category, subcategory,
                     title, category_form: Column | None = None,
                     subcategory_form: Column | None = None) -> tuple[Column, Column]:
    """Brand and the source that gave it.

    Order: the brand column (unless the strategy is ``title_only``), a
    category or subcategory that is a known brand name, and for
    ``title_only`` the title's first token.  Nothing found: null brand and
    source ``llm_pending``.  Pass the labels' matching forms when they are
    already projected.
    """
    brand, category, subcategory = col_of(brand), col_of(category), col_of(subcategory)
    title_only = strategy == "title_only"
    from_col = F.when(~title_only & ~is_null_like(brand), strip_ws(brand))
    noise = list(reg.brand_noise)
    if noise:
        cat_form = normalize_label(category) if category_form is None else category_form
        sub_form = normalize_label(subcategory) if subcategory_form is None else subcategory_form
        from_cat = F.when(cat_form.isin(*noise), strip_ws(category))
        from_sub = F.when(sub_form.isin(*noise), strip_ws(subcategory))
    else:
        from_cat = from_sub = F.lit(None).cast("string")
    from_title = F.when(title_only, first_token_brand(title))
    value = F.coalesce(from_col, from_cat, from_sub, from_title)
    source = (F.when(from_col.isNotNull(), F.lit("brand_column"))
              .when(from_cat.isNotNull(), F.lit("category_brand_noise"))
              .when(from_sub.isNotNull(), F.lit("subcategory_brand_noise"))
              .when(from_title.isNotNull(), F.lit("product_name_first_token"))
              .otherwise(F.lit("llm_pending")))
    return value, source


# ---------------------------------------------------------------- image and spec flags

MISSING_IMAGE = "missing_url"
UNKNOWN_SPEC = "unknown"


def image_url_and_flag(strategy: Column, image) -> tuple[Column, Column]:
    """Cleaned image URL (``missing_url`` when absent) and its 0/1 presence flag."""
    image = col_of(image)
    url = F.when(~is_null_like(image), strip_ws(image))
    url = F.when((strategy == "placeholder") & F.lower(url).contains("placeholder"), F.lit(None)) \
        .when((strategy == "unknown") & (url == "unknown"), F.lit(None)) \
        .otherwise(url)
    has = url.isNotNull()
    return F.when(has, url).otherwise(F.lit(MISSING_IMAGE)), has.cast("int")


def spec_value_and_flag(value) -> tuple[Column, Column]:
    """Trimmed RAM or storage text (``unknown`` when absent) and its 0/1 presence flag."""
    value = col_of(value)
    v = F.when(~is_null_like(value), strip_ws(value)).otherwise(F.lit(UNKNOWN_SPEC))
    return v, (v != UNKNOWN_SPEC).cast("int")
