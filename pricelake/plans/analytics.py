"""Report queries over the star schema: headline figures, breakdowns, rankings and filters.

All figures are distributed aggregates.  Top-k lists rank small aggregated
results (one row per category or seller), never the facts themselves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelake.functions.text import strip_ws
from pricelake.operators import temporal
from pricelake.plans.marts import Marts
from pricelake.session import materialize

UNKNOWN_CATEGORY = "Unknown"
UNBRANDED = "Unbranded"
UNKNOWN_SELLER_LABEL = "Unknown Seller"
MARKETPLACE_SOURCE = "Marketplace"
OTHER_SELLERS = "Other Sellers"


def _label(c: Column, fallback: str) -> Column:
    t = strip_ws(c)
    return F.when(t.isNull() | (t == ""), F.lit(fallback)).otherwise(t)


def marketplace_source(seller_flag: Column, seller_name: Column, marketplace: tuple) -> Column:
    """A fact is a marketplace fact when its seller is flagged or names the marketplace."""
    flag = F.coalesce(seller_flag, F.lit(False))
    low = F.lower(F.coalesce(seller_name, F.lit("")))
    for name in marketplace:
        flag = flag | low.contains(name)
    return flag


def report_facts(marts: Marts) -> DataFrame:
    """Facts with their report labels: category, brand, seller and marketplace source."""
    prod = marts.product.select("product_sk", "product_category", "product_brand")
    sell = marts.seller.select("seller_sk", "product_seller", "product_is_marketplace_seller")
    f = marts.fact.join(prod, "product_sk", "left").join(sell, "seller_sk", "left")
    return f.withColumns({
        "category": _label(F.col("product_category"), UNKNOWN_CATEGORY),
        "brand": _label(F.col("product_brand"), UNBRANDED),
        "seller": _label(F.col("product_seller"), UNKNOWN_SELLER_LABEL),
        "is_marketplace_source": marketplace_source(F.col("product_is_marketplace_seller"),
                                                    F.col("product_seller"), marts.marketplace),
        "scrape_date": temporal.date_of_id(F.col("date_id")),
    })


def summary_metrics(rf: DataFrame) -> DataFrame:
    """One row of headline figures; zeros on empty input."""
    return rf.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("product_sk").alias("unique_products"),
        F.count_distinct("seller_sk").alias("total_sellers"),
        F.coalesce(F.avg("product_current_price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.max("product_current_price"), F.lit(0.0)).alias("max_price"),
        F.coalesce(F.min("product_current_price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.avg("product_discount_percentage"), F.lit(0.0)).alias("avg_discount"),
        F.coalesce(F.sum("product_has_discount"), F.lit(0)).cast("bigint").alias("discounted"),
        F.coalesce(F.avg("product_availability") * 100, F.lit(0.0)).alias("availability_rate"),
        F.count_if(F.col("product_availability") == 0).alias("out_of_stock"),
        F.count_distinct(F.when(F.col("is_marketplace_source"), F.col("seller_sk"))).alias("marketplace_sellers"),
    )


def by_category(rf: DataFrame) -> DataFrame:
    return (rf.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("product_current_price").alias("avg_price"),
        F.avg("product_discount_percentage").alias("avg_discount"),
        (F.avg("product_availability") * 100).alias("availability_rate"),
        F.sum("product_has_discount").cast("bigint").alias("discounted_count"))
        .orderBy(F.desc("total_listings"), F.asc("category")))


def by_seller(rf: DataFrame) -> DataFrame:
    return (rf.groupBy("seller", "is_marketplace_source").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("product_sk").alias("unique_products"),
        F.avg("product_current_price").alias("avg_price"),
        F.avg("product_discount_percentage").alias("avg_discount"),
        (F.avg("product_availability") * 100).alias("availability_rate"))
        .orderBy(F.desc("total_listings"), F.asc("seller"), F.asc("is_marketplace_source")))


def top_brands(rf: DataFrame, limit: int = 10) -> DataFrame:
    return (rf.groupBy("brand").agg(F.count(F.lit(1)).alias("total_listings"),
                                    F.avg("product_current_price").alias("avg_price"))
            .orderBy(F.desc("total_listings"), F.asc("brand")).limit(limit))


# Right-closed current-price bands.
PRICE_BANDS = (("Under 50 EGP", None, 50), ("50-100 EGP", 50, 100), ("100-250 EGP", 100, 250),
               ("250-500 EGP", 250, 500), ("500-1000 EGP", 500, 1000), ("Over 1000 EGP", 1000, None))
# Discount-percentage bands.
DISCOUNT_BANDS = (("No Discount", -0.001, 0), ("1-10%", 0, 10), ("10-25%", 10, 25),
                  ("25-50%", 25, 50), ("50%+", 50, None))


def _band_counts(df: DataFrame, value: Column, bands, label: str) -> DataFrame:
    aggs = []
    for name, lo, hi in bands:
        cond = value.isNotNull()
        if lo is not None:
            cond = cond & (value > lo)
        if hi is not None:
            cond = cond & (value <= hi)
        aggs.append(F.count_if(cond).alias(f"b{len(aggs)}"))
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', b{i}" for i, (name, _, _) in enumerate(bands))
    return one.selectExpr(f"stack({len(bands)}, {pairs}) as ({label}, count)")


def price_distribution(fact: DataFrame) -> DataFrame:
    """Listings per right-closed price band; empty bands report 0."""
    return _band_counts(fact, F.col("product_current_price"), PRICE_BANDS, "price_range")


def discount_distribution(fact: DataFrame) -> DataFrame:
    """Listings per discount band; empty bands report 0."""
    return _band_counts(fact, F.col("product_discount_percentage"), DISCOUNT_BANDS, "discount_range")


def seller_source_split(rf: DataFrame, limit: int = 6) -> DataFrame:
    """Marketplace, the largest other sellers and the rest together, by listings."""
    src = F.when(F.col("is_marketplace_source"), F.lit(MARKETPLACE_SOURCE)).otherwise(F.col("seller"))
    counts = rf.groupBy(src.alias("source"), F.col("is_marketplace_source").alias("mp")) \
        .agg(F.count(F.lit(1)).alias("total_listings"))
    counts = counts.groupBy("source", "mp").agg(F.sum("total_listings").alias("total_listings"))
    w = Window.partitionBy("mp").orderBy(F.desc("total_listings"), F.asc("source"))
    ranked = counts.withColumn("rk", F.row_number().over(w))
    label = F.when(F.col("mp") | (F.col("rk") <= limit), F.col("source")).otherwise(F.lit(OTHER_SELLERS))
    out = (ranked.groupBy(label.alias("source"))
           .agg(F.sum("total_listings").cast("bigint").alias("total_listings"))
           .filter(F.col("total_listings") > 0))
    return out.orderBy(F.desc("total_listings"), F.asc("source"))


def facet_options(rf: DataFrame, limit: int = 120) -> DataFrame:
    """Most frequent category, brand and seller labels with their counts."""
    stacked = rf.select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("label")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("label")),
        F.struct(F.lit("seller").alias("facet"), F.col("seller").alias("label")))).alias("f")).select("f.*")
    counts = stacked.groupBy("facet", "label").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("facet").orderBy(F.desc("listings"), F.asc("label"))
    return (counts.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= limit)
            .drop("rk").orderBy("facet", F.desc("listings"), "label"))


@dataclass
class ReportFilters:
    """Optional report filters; an empty list or None means no filter."""

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    categories: list = field(default_factory=list)
    brands: list = field(default_factory=list)
    sellers: list = field(default_factory=list)
    platform: str | None = None          # 'marketplace' or 'other'
    availability: str | None = None      # 'in' or 'out'
    discount_state: str | None = None    # 'discounted' or 'not'


def apply_filters(rf: DataFrame, flt: ReportFilters | None, skip_platform: bool = False) -> DataFrame:
    flt = flt or ReportFilters()
    cond = F.lit(True)
    if flt.start_date is not None:
        cond = cond & (F.col("scrape_date") >= F.lit(str(flt.start_date)).cast("date"))
    if flt.end_date is not None:
        cond = cond & (F.col("scrape_date") <= F.lit(str(flt.end_date)).cast("date"))
    if flt.categories:
        cond = cond & F.col("category").isin(*flt.categories)
    if flt.brands:
        cond = cond & F.col("brand").isin(*flt.brands)
    if flt.sellers:
        cond = cond & F.col("seller").isin(*flt.sellers)
    if flt.platform and not skip_platform:
        mp = F.col("is_marketplace_source")
        cond = cond & (mp if flt.platform == "marketplace" else ~mp)
    if flt.availability:
        cond = cond & (F.col("product_availability") == (1 if flt.availability.startswith("in") else 0))
    if flt.discount_state:
        cond = cond & (F.col("product_has_discount") == (1 if flt.discount_state == "discounted" else 0))
    return rf.filter(cond)


def filter_listings(rf: DataFrame, flt: ReportFilters | None = None) -> DataFrame:
    return apply_filters(rf, flt).select("fact_id")


def platform_counts(rf: DataFrame, flt: ReportFilters | None = None) -> DataFrame:
    f = apply_filters(rf, flt, skip_platform=True)
    return f.agg(F.count(F.lit(1)).alias("all_listings"),
                 F.count_if(F.col("is_marketplace_source")).alias("marketplace_listings")) \
        .withColumn("other_listings", F.col("all_listings") - F.col("marketplace_listings"))


def date_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).select(
        temporal.date_of_id(F.col("lo")).alias("min_date"), temporal.date_of_id(F.col("hi")).alias("max_date"))


def _rank_lists(df: DataFrame, label_cols: list[str], specs) -> DataFrame:
    """The top rows of several rankings, stacked.

    ``specs`` are (ranking, value column, ascending, limit, filter).  Each list is a sort with a
    limit, of which every task keeps no more rows than the list has; only those are numbered.
    The rows are stored first, so that they are worked out once for all rankings.
    """
    df, lists = materialize(df, "ranked"), []
    for name, value_col, ascending, limit, cond in specs:
        value = F.col(value_col) if ascending else -F.col(value_col)
        order = [value.asc_nulls_last(), *(F.asc(c) for c in label_cols)]
        top = df.where(F.lit(True) if cond is None else cond).orderBy(*order).limit(limit)
        lists.append(top.select(F.lit(name).alias("ranking"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                *label_cols, F.col(value_col).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, lists)


def category_rankings(cats: DataFrame) -> DataFrame:
    specs = [("listings", "total_listings", False, 12, None),
             ("price", "avg_price", False, 14, None),
             ("discount", "avg_discount", False, 14, None),
             ("availability", "availability_rate", False, 14, None),
             ("dearest", "avg_price", False, 5, None),
             ("cheapest", "avg_price", True, 5, F.col("avg_price") > 0)]
    return _rank_lists(cats, ["category"], specs).select("ranking", F.col("rank").cast("int"), "category", "value")


def seller_rankings(sellers: DataFrame, limit: int = 12) -> DataFrame:
    specs = [("price", "avg_price", False, limit, None),
             ("discount", "avg_discount", False, limit, None),
             ("availability", "availability_rate", False, limit, None),
             ("listings", "total_listings", False, limit, None),
             ("products", "unique_products", False, limit, None)]
    return _rank_lists(sellers, ["seller", "is_marketplace_source"], specs).select(
        "ranking", F.col("rank").cast("int"), "seller", "is_marketplace_source", "value")


def seller_kpis(sellers: DataFrame, unfiltered_rf: DataFrame) -> DataFrame:
    top = sellers.agg(
        F.min_by("seller", F.struct(-F.col("total_listings"), F.col("seller"))).alias("top_seller"),
        F.avg("unique_products").alias("avg_products_per_seller"))
    mp = unfiltered_rf.agg(F.count_distinct(F.when(F.col("is_marketplace_source"), F.col("seller_sk")))
                           .alias("marketplace_sellers"))
    return top.crossJoin(mp).select(
        F.coalesce(F.col("top_seller"), F.lit("N/A")).alias("top_seller"),
        F.coalesce(F.col("avg_products_per_seller"), F.lit(0.0)).alias("avg_products_per_seller"),
        "marketplace_sellers")


def seller_positioning(sellers: DataFrame) -> DataFrame:
    biggest = sellers.agg(F.max("total_listings").alias("_max"))
    return sellers.crossJoin(biggest).select(
        "seller", "is_marketplace_source", "avg_price", "avg_discount", "total_listings",
        (F.col("total_listings") / F.col("_max") * 42 + 10).alias("size"))


# ---------------------------------------------------------------- named metrics

METRIC_AGGS = (
    ("average_product_price", lambda: F.avg("product_current_price")),
    ("discount_rate", lambda: F.avg("product_discount_percentage")),
    ("total_product_listings", lambda: F.count("fact_id")),
    ("in_stock_listings", lambda: F.sum("product_availability").cast("bigint")),
    ("discounted_listings", lambda: F.sum("product_has_discount").cast("bigint")),
)

GRAINS = ("day", "week", "month", "quarter", "year")


def metric_columns() -> list:
    return [fn().alias(name) for name, fn in METRIC_AGGS]


def daily_metrics(fact: DataFrame, grain: str = "day") -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    d = temporal.date_of_id(F.col("date_id"))
    period = d if grain == "day" else F.to_date(F.date_trunc(grain, d))
    return fact.groupBy(period.alias("period")).agg(*metric_columns()).orderBy("period")


# Dimensions of the semantic model: output name, owning table and column.
DIMENSIONS = {
    "has_discount": ("fact", "product_has_discount"),
    "availability": ("fact", "product_availability"),
    "measuring_unit": ("fact", "product_measuring_unit"),
    "scrape_date": ("fact", "date_id"),
    "product_name": ("product", "product_name"),
    "category": ("product", "product_category"),
    "subcategory": ("product", "product_subcategory"),
    "brand": ("product", "product_brand"),
    "seller_name": ("seller", "product_seller"),
    "is_marketplace": ("seller", "product_is_marketplace_seller"),
}


def metrics_by_dimension(marts: Marts, dims: list[str] | None = None) -> DataFrame:
    """The five named metrics grouped by the chosen dimensions; only needed dimensions are joined."""
    dims = dims or ["category"]
    unknown = [d for d in dims if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions: {unknown}")
    f = marts.fact
    need = {DIMENSIONS[d][0] for d in dims}
    if "product" in need:
        cols = {DIMENSIONS[d][1] for d in dims if DIMENSIONS[d][0] == "product"}
        f = f.join(marts.product.select("product_sk", *sorted(cols)), "product_sk", "left")
    if "seller" in need:
        cols = {DIMENSIONS[d][1] for d in dims if DIMENSIONS[d][0] == "seller"}
        f = f.join(marts.seller.select("seller_sk", *sorted(cols)), "seller_sk", "left")
    keys = []
    for d in dims:
        table, c = DIMENSIONS[d]
        expr = temporal.date_of_id(F.col(c)) if d == "scrape_date" else F.col(c)
        keys.append(expr.alias(d))
    return f.groupBy(*keys).agg(*metric_columns())


def approx_price_quantiles(rf: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current price per category."""
    p = rf.filter(F.col("product_current_price").isNotNull())
    return p.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("product_current_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("product_current_price", 0.9, accuracy).alias("p90"))


# Flags and measures that reports read without minding gaps or how they are stored.
REPORT_FLAGS = ("product_has_discount", "product_availability", "product_is_marketplace_seller", "product_has_image_url",
                "product_has_ram", "product_has_storage", "is_weekend")
REPORT_MEASURES = ("product_current_price", "product_old_price", "product_discount_amount", "product_discount_percentage",
                   "product_count", "product_weight")
TRUE_TEXTS = ("1", "true", "t", "yes", "y")


def coerce_view(df: DataFrame) -> DataFrame:
    """Flags as booleans, false where unknown, and measures as numbers, 0 where missing."""
    flag = {c: F.coalesce(F.lower(strip_ws(F.col(c).cast("string"))).isin(*TRUE_TEXTS), F.lit(False)) for c in REPORT_FLAGS}
    measure = {c: F.coalesce(F.col(c).cast("string").try_cast("double"), F.lit(0.0)) for c in REPORT_MEASURES}
    return df.withColumns({c: v for c, v in (flag | measure).items() if c in df.columns})


def listing_view(marts: Marts) -> DataFrame:
    """Every fact joined to its product, seller, date and time rows, with clean labels, flags and measures."""
    prod = marts.product.drop("product_url").withColumnRenamed("product_sk", "_psk")
    f = marts.fact.join(prod, marts.fact["product_sk"] == prod["_psk"], "left").drop("_psk")
    f = f.join(marts.seller, "seller_sk", "left")
    f = f.join(marts.date, "date_id", "left")
    f = f.join(marts.time.drop("timestamp_timezone"), "time_id", "left")
    labelled = f.withColumns({
        "category": _label(F.col("product_category"), UNKNOWN_CATEGORY),
        "brand": _label(F.col("product_brand"), UNBRANDED),
        "seller": _label(F.col("product_seller"), UNKNOWN_SELLER_LABEL),
        "is_marketplace_source": marketplace_source(F.col("product_is_marketplace_seller"),
                                                    F.col("product_seller"), marts.marketplace),
    })
    return coerce_view(labelled)
