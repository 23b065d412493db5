"""The cleaning chain from raw listing rows to the 71-column staging table.

One plan serves every seller: strategies are columns from the broadcast
profile table, the taxonomy is folded into expressions, and the only shuffle
is the keyed de-duplication, done as a partial aggregation so a hot key is
collapsed on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import is_null_like, normalize_label, strip_ws
from pricelake.operators import imputation, pricing, taxonomy, temporal
from pricelake.schemas import CONTRACT_FIELDS, DATE_COLUMNS, LOCAL_ZONE, TIME_COLUMNS
from pricelake.sources.config import TaxonomyRegistry, attach_profiles

UNKNOWN_SELLER = "unknown_seller"


def dedup_value(key_name: Column, df_columns: list[str]) -> Column:
    """Trimmed text of the column a profile names as its de-duplication key."""
    branches = None
    names = {"product_name": "title"}
    for c in CONTRACT_FIELDS:
        if c not in df_columns:
            continue
        cond = key_name == c
        branches = F.when(cond, F.col(c)) if branches is None else branches.when(cond, F.col(c))
    for alias, target in names.items():
        if target in df_columns:
            branches = branches.when(key_name == alias, F.col(target))
    return F.nullif(strip_ws(branches), F.lit(""))


def keyed_rows(rows: DataFrame, profiles: DataFrame, as_of=None, known_time: str | None = None) -> DataFrame:
    """Attach each row's seller profile, local scrape time, date and time keys and dedup value."""
    df = attach_profiles(rows, profiles)
    df = temporal.add_local_time(df, "scraping_time", as_of, known=known_time)
    return with_time_keys(df).withColumn("dedup_value", dedup_value(F.col("dedup_key"), rows.columns))


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add the date and time keys of each row's local time."""
    return df.withColumns({"date_id": temporal.date_id_of(F.col("local_time")),
                           "time_id": temporal.time_id_of(F.col("local_time"))})


def add_attributes(df: DataFrame, registry: TaxonomyRegistry) -> DataFrame:
    """Add ``category``, ``subcategory``, ``brand`` and ``brand_source`` from a row's labels, title and brand strategy."""
    df = df.withColumns({
        "_cat_norm": normalize_label(F.col("product_category")),
        "_sub_norm": normalize_label(F.col("product_subcategory")),
        "_title_form": F.lower(F.col("title")),
    })
    noise = list(registry.brand_noise)
    if noise:
        cat_form = F.when(~F.col("_cat_norm").isin(*noise), F.col("_cat_norm"))
        sub_form = F.when(~F.col("_sub_norm").isin(*noise), F.col("_sub_norm"))
    else:
        cat_form, sub_form = F.col("_cat_norm"), F.col("_sub_norm")
    df = df.withColumns({"_cat_form": cat_form, "_sub_form": sub_form})
    cat, sub = taxonomy.resolve_categories(registry, "_cat_form", "_sub_form", "_title_form")
    brand, brand_source = taxonomy.brand_candidates(
        registry, F.col("brand_strategy"), F.col("product_brand"), F.col("product_category"),
        F.col("product_subcategory"), F.col("title"),
        category_form=F.col("_cat_norm"), subcategory_form=F.col("_sub_norm"))
    return df.withColumns({"category": cat, "subcategory": sub, "brand": brand, "brand_source": brand_source}).drop(
        "_cat_form", "_sub_form", "_title_form", "_cat_norm", "_sub_norm")


def enrich_rows(df: DataFrame, registry: TaxonomyRegistry, marketplace: tuple = ()) -> DataFrame:
    """Row-level cleaning of keyed contract rows; adds derived columns and keeps the inputs.

    Added: ``cur_price``, ``old_price``, ``discount_amount``,
    ``discount_percentage``, ``has_discount``, ``availability_flag``,
    ``measuring_unit``, ``weight_value``, ``count_value``, ``category``,
    ``subcategory``, ``brand``, ``brand_source``, ``image_url``,
    ``has_image``, ``ram``, ``has_ram``, ``storage``, ``has_storage``,
    ``seller_name`` (the seller a fact is filed under) and
    ``is_marketplace_seller``.

    Work is staged: each normalised input is projected once and later
    expressions read that column, which keeps plans and generated code small.
    """
    df = pricing.add_price_features(df)
    df = pricing.add_availability(df)
    df = pricing.add_units(df)
    df = add_attributes(df, registry)
    img, has_img = taxonomy.image_url_and_flag(F.col("image_strategy"), F.col("product_image_url"))
    ram, has_ram = taxonomy.spec_value_and_flag(F.col("product_ram"))
    storage, has_storage = taxonomy.spec_value_and_flag(F.col("product_storage"))
    row_seller = F.coalesce(F.when(~is_null_like(F.col("product_seller")), strip_ws("product_seller")),
                            F.lit(UNKNOWN_SELLER))
    df = df.withColumns({
        "image_url": img,
        "has_image": has_img,
        "ram": ram,
        "has_ram": has_ram,
        "storage": storage,
        "has_storage": has_storage,
        "seller_name": F.when(F.col("keep_row_seller"), row_seller).otherwise(F.col("seller_slug")),
    })
    marketplace_seller = F.col("is_marketplace")
    if marketplace:
        marketplace_seller = marketplace_seller | F.lower(F.col("seller_name")).isin(*marketplace)
    return df.withColumn("is_marketplace_seller", marketplace_seller)


def _q(name: str) -> str:
    return f"`{name}`"


# Columns that decide which row of a group is kept.
DEDUP_COLUMNS = ("seller_slug", "dedup_value", "local_time", "title", "source_file")


def dedup_survivors(enriched: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (seller_slug, dedup_value): latest local time, then smallest title and file.

    Done as a grouped ``min`` over an ordering struct, which Spark combines
    partially before the shuffle; ``kept`` counts the rows of each group.
    """
    payload = payload if payload is not None else [c for c in enriched.columns if c not in DEDUP_COLUMNS]
    order = ("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', local_time) AS o_time, "
             "title IS NULL AS o_title_null, title AS o_title, "
             "source_file IS NULL AS o_file_null, source_file AS o_file")
    carried = ", ".join(_q(c) for c in ("local_time", *payload))
    keyed = enriched.filter(F.col("dedup_value").isNotNull())
    grouped = keyed.groupBy("seller_slug", "dedup_value").agg(
        F.expr("count(1) AS kept"), F.expr(f"min(struct({order}, {carried})) AS w"))
    return grouped.selectExpr("seller_slug", "dedup_value", "kept", "w.local_time AS local_time",
                              "w.o_title AS title", "w.o_file AS source_file",
                              *[f"w.{_q(c)} AS {_q(c)}" for c in payload])


def keyed_survivors(rows: DataFrame, profiles: DataFrame, as_of=None) -> DataFrame:
    """The rows that de-duplication keeps, keyed as by ``keyed_rows``.

    What follows from a row's seller and local time is added afterwards, so the sort and the shuffle carry
    only the row itself.
    """
    kept = dedup_survivors(keyed_rows(rows, profiles, as_of), [c for c in rows.columns if c not in DEDUP_COLUMNS])
    return with_time_keys(attach_profiles(kept, profiles))


def staging_table(survivors: DataFrame, cache_lookup: DataFrame | None, holidays: DataFrame | None,
                  holiday_country: str | None = None, carry: tuple = ()) -> DataFrame:
    """The 71-column staging table from de-duplicated, enriched rows, followed by their columns in ``carry``.

    Missing category, subcategory and brand are filled from cached
    predictions, then from fallback words; calendar and clock columns are
    derived from the local time.
    """
    cols = {"category": "category", "subcategory": "subcategory", "brand": "brand"}
    if cache_lookup is not None:
        filled = imputation.fill_from_cache(survivors, cache_lookup, "title", cols)
    else:
        filled = imputation.apply_fallbacks(survivors, cols)
    staged = filled.withColumns({
        "product_name": strip_ws(F.col("title")),
        "date": F.to_date(F.col("local_time")),
        "timestamp_timezone": F.lit(LOCAL_ZONE),
    })
    staged = temporal.add_date_features(staged, holidays, "date", holiday_country)
    staged = temporal.add_time_features(staged, "local_time")
    product = [
        "product_name", "dedup_value", "regexp_replace(product_url, '^\\\\s+|\\\\s+$', '') AS product_url",
        "image_url AS product_image_url", "seller_name AS product_seller", "seller_slug",
        "category AS product_category", "subcategory AS product_subcategory",
        "brand AS product_brand", "brand_source AS product_brand_source",
        "measuring_unit AS product_measuring_unit", "ram AS product_ram", "storage AS product_storage",
        "timestamp_timezone", "cur_price AS product_current_price", "old_price AS product_old_price",
        "discount_amount AS product_discount_amount", "discount_percentage AS product_discount_percentage",
        "weight_value AS product_weight", "count_value AS product_count",
        "has_discount AS product_has_discount", "availability_flag AS product_availability",
        "has_image AS product_has_image_url", "has_ram AS product_has_ram",
        "has_storage AS product_has_storage", "is_marketplace_seller AS product_is_marketplace_seller",
        "local_time",
    ]
    date_time = list(DATE_COLUMNS) + list(TIME_COLUMNS)
    return staged.selectExpr(*product, *date_time, *carry)


# The staging table as published: 24 product, 29 date and 18 time columns.
def published_staging(staging: DataFrame) -> DataFrame:
    from pricelake.schemas import PRODUCT_COLUMNS
    return staging.select(*PRODUCT_COLUMNS, *DATE_COLUMNS, *TIME_COLUMNS)
