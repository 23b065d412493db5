"""Jobs on shops' own product feeds and page states."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import blank_to_null, is_misread, repair_text as repaired_text, strip_ws
from pricelake.functions.titles import canonical_url
from pricelake.operators import identities, keywords, page_state
from pricelake.schemas import CONTRACT_FIELDS
from pricelake.session import materialize, new_shared_path
from pricelake.sources.tables import read_table, spread

LOG = logging.getLogger(__name__)


def repair_text(spark: SparkSession, tables: str) -> DataFrame:
    """Item titles with UTF-8 that was read as Windows-1252 restored, and whether any was."""
    items = read_table(spark, tables, "shop_products")
    return items.select("product_id", repaired_text("title").alias("title"), is_misread("title").alias("repaired"))


def page_state_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products in stored page states whose values refer to each other by position."""
    return page_state.page_state_products(spread(read_table(spark, tables, "page_states")))


def clean_items(items: DataFrame, brand_names: DataFrame, category_keywords: DataFrame) -> DataFrame:
    """Feed items with repaired titles, one name per brand and a category by the longest keyword."""
    items = items.withColumn("title", strip_ws(repaired_text("title")))
    texts = F.concat(F.array("title", "product_type"), F.coalesce("tags", F.array().cast("array<string>")))
    return items.withColumns({"brand": keywords.dictionary_brand("vendor", "title", brand_names),
                              "category": keywords.keyword_path(texts, category_keywords)})


def contract_items(items: DataFrame) -> DataFrame:
    """Clean items in the form of scraped listings."""
    path = F.split("category", " > ")
    known = {"title": F.col("title"), "product_current_price": F.col("price"), "product_url": F.col("url"),
             "product_image_url": F.col("image_url"), "product_seller": F.col("site"), "product_brand": F.col("brand"),
             "product_category": F.get(path, F.lit(0)), "product_subcategory": F.get(path, F.lit(1)),
             "scraping_time": F.date_format(F.to_utc_timestamp("updated_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
             "timestamp_timezone": F.lit("UTC")}
    return items.select(*[known.get(c, F.lit(None)).cast("string").alias(c) for c in CONTRACT_FIELDS])


def load_shop_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Turn shops' feeds into clean items and remove duplicates by article code, address, then title and image.

    Items that stay are written as contract listings to ``out/listings``, the others to ``out/removed``
    with the identity that matched.  All items are returned."""
    out = out or new_shared_path(spark, "shop-feed")
    items = clean_items(spread(read_table(spark, tables, "shop_products")), read_table(spark, tables, "brand_names"),
                        read_table(spark, tables, "category_keywords"))
    shown = F.struct(F.lower(blank_to_null("title")).alias("title"), blank_to_null("image_url").alias("image"))
    complete = shown["title"].isNotNull() & shown["image"].isNotNull()
    flagged = identities.drop_duplicates_in_turn(items, "product_id", ["site"], {
        "sku": F.lower(blank_to_null("sku")),
        "url": canonical_url("url"),
        "title_image": F.when(complete, F.to_json(shown)),
    }, [-F.unix_micros("updated_at")])
    flagged = materialize(flagged, "feed-items")
    contract_items(flagged.where("removed_by is null")).write.parquet(f"{out}/listings")
    flagged.where("removed_by is not null").write.parquet(f"{out}/removed")
    LOG.info("shop feed written to %s", out)
    return flagged.select("product_id", "title", "brand", "category", "removed_by", "duplicate_of")
