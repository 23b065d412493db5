"""Job entry points: each takes a SparkSession and a folder of stored tables and returns a DataFrame.

These are the queries a data team schedules.  Each builds its plan lazily
from the stored tables; nothing is collected except bounded configuration.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import class_key, name_key, normalize_label, strip_ws
from pricelake.operators import imputation, temporal
from pricelake.plans import analytics, silver
from pricelake.plans.context import HOLIDAY_COUNTRY, ListingContext
from pricelake.session import materialize, new_shared_path, stored_version
from pricelake.sources import config, listings as listings_src
from pricelake.streaming import messages
from pricelake.streaming.log import MessageLog

LOG = logging.getLogger(__name__)

# ---------------------------------------------------------------- sources and contract


def conform_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows projected onto the 18-field contract, stripped, blanks as null."""
    return listings_src.conform_contract(ListingContext.of(spark, tables_dir).listings)


def validate_listing_files(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per delivered file: rows, rows lacking URL or current price, and whether it passes.

    With ``strict`` the run stops if a file fails."""
    listings = ListingContext.of(spark, tables_dir).listings
    if strict:
        listings_src.require_valid_files(listings)
    return listings_src.validate_listing_files(listings)


def seller_profile_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed seller's cleaning strategies: its profile overlaid on the defaults."""
    ctx = ListingContext.of(spark, tables_dir)
    return config.seller_profile_resolution(ctx.listings, ctx.profiles)


def taxonomy_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxonomy registry as clean alias maps, ordered rules and brand-noise keys."""
    return config.taxonomy_tables(ListingContext.of(spark, tables_dir).table("taxonomy_rules"))


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored holiday payloads flattened to one row per country and date."""
    return config.holiday_calendar(ListingContext.of(spark, tables_dir).table("holiday_payloads"))


# ---------------------------------------------------------------- row-level cleaning


def label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching form of every distinct raw category, subcategory and brand label."""
    l = ListingContext.of(spark, tables_dir).listings
    labels = l.select(F.explode(F.array("product_category", "product_subcategory", "product_brand"))
                      .alias("label")).filter(F.col("label").isNotNull()).distinct()
    return labels.select("label", normalize_label(F.col("label")).alias("normalized"))


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired current and old prices and the discount amount, percentage and flag per row."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return e.select("seller_slug", "product_url",
                    F.col("cur_price").alias("product_current_price"),
                    F.col("old_price").alias("product_old_price"),
                    F.col("discount_amount").alias("product_discount_amount"),
                    F.col("discount_percentage").alias("product_discount_percentage"),
                    F.col("has_discount").alias("product_has_discount"))


def availability_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 availability of every row by its seller's availability strategy."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return e.select("seller_slug", "product_url",
                    F.col("product_availability").alias("product_availability_text"),
                    F.col("availability_flag").alias("product_availability"))


def unit_weight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measuring unit, weight and item count of every row."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return e.select("title", F.col("product_weight").alias("product_weight_text"),
                    F.col("measuring_unit").alias("product_measuring_unit"),
                    F.col("weight_value").alias("product_weight"),
                    F.col("count_value").alias("product_count"))


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical category and subcategory of each distinct (category, subcategory, title)."""
    ctx = ListingContext.of(spark, tables_dir)
    from pricelake.operators import taxonomy
    reg = ctx.registry
    combos = ctx.listings.select(F.col("product_category").alias("product_category_raw"),
                                 F.col("product_subcategory").alias("product_subcategory_raw"),
                                 "title").distinct()
    combos = combos.withColumns(taxonomy.category_inputs(reg, F.col("product_category_raw"),
                                                         F.col("product_subcategory_raw"), F.col("title")))
    cat, sub = taxonomy.resolve_categories(reg, "_cat_form", "_sub_form", "_title_form")
    return combos.select("product_category_raw", "product_subcategory_raw", "title",
                         cat.alias("product_category"), sub.alias("product_subcategory"))


def extract_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand of every row and the source that gave it."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return e.select("seller_slug", "title", F.col("brand").alias("product_brand"),
                    F.col("brand_source").alias("product_brand_source"))


def image_spec_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned image URL and image, RAM and storage presence flags of every row."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return e.select("seller_slug", F.col("image_url").alias("product_image_url"),
                    F.col("has_image").alias("product_has_image_url"),
                    F.col("ram").alias("product_ram"), F.col("has_ram").alias("product_has_ram"),
                    F.col("storage").alias("product_storage"),
                    F.col("has_storage").alias("product_has_storage"))


def _with_profile(ctx: ListingContext, *columns: str) -> DataFrame:
    """Columns of the listings with what their sellers' profiles say about scrape times."""
    rows = config.attach_profiles(ctx.listings.select("seller_slug", *columns), ctx.profiles)
    return rows.select("seller_slug", *columns, "time_is_utc")


def time_keys(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Local Cairo time, date key and time key of every row's scrape time."""
    keyed = temporal.add_time_keys(_with_profile(ListingContext.of(spark, tables_dir), "scraping_time"), as_of=as_of)
    return keyed.select("scraping_time", "local_time", "date_id", "time_id")


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per seller and de-duplication key, the latest observation winning."""
    ctx = ListingContext.of(spark, tables_dir)
    e = ctx.keyed(conformed=False)
    return silver.dedup_survivors(e, payload=[]).select(
        "seller_slug", "dedup_value", "title", "source_file", "local_time", "kept")


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar columns and holiday flags of every row's local date."""
    ctx = ListingContext.of(spark, tables_dir)
    rows = temporal.add_time_keys(_with_profile(ctx, "source_file", "product_url", "scraping_time")).drop(
        "seller_slug", "time_is_utc")
    rows = rows.withColumn("date", F.to_date("local_time"))
    return temporal.add_date_features(rows, ctx.holidays, "date", HOLIDAY_COUNTRY)


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock columns of every row's local time."""
    ctx = ListingContext.of(spark, tables_dir)
    rows = temporal.add_time_keys(_with_profile(ctx, "source_file", "product_url", "scraping_time")).drop(
        "seller_slug", "time_is_utc")
    return temporal.add_time_features(rows)


def batch_silver_load(spark: SparkSession, tables_dir: str, strict: bool = False, report_path: str | None = None) -> DataFrame:
    """The whole batch job: validate the files, clean every listing and store the 71-column staging table.

    The validation result is stored at ``report_path`` and failing files are logged; with ``strict`` they stop the run."""
    path = report_path or new_shared_path(spark, "file-validation")
    validate_listing_files(spark, tables_dir, strict).write.parquet(path)
    failed = spark.read.parquet(path).where("not passed").count()
    if failed:
        LOG.warning("%d delivered files fail validation; see %s", failed, path)
    return silver.published_staging(ListingContext.of(spark, tables_dir).staging)


def load_warehouse_table(spark: SparkSession, tables_dir: str, table: str = "pricelake.listings", fmt: str = "parquet",
                         mode: str = "replace") -> DataFrame:
    """Load the de-duplicated listings into one catalogue table, seller by seller, and return the table.

    With ``mode`` 'append' the rows are added to what the table holds."""
    from pricelake.sources import warehouse
    rows = temporal.limit_dates(dedup_listings(spark, tables_dir))
    warehouse.load_by_seller(materialize(rows, "warehouse-rows"), table, fmt, mode)
    return spark.table(table)


# ---------------------------------------------------------------- imputation


def classification_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name key and classification key of each distinct trimmed title."""
    l = ListingContext.of(spark, tables_dir).listings
    titles = l.select(strip_ws(F.col("title")).alias("title")).distinct()
    return titles.select("title", name_key(F.col("title")).alias("name_key")).withColumn(
        "class_key", class_key(F.col("name_key")))


def cache_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable cached prediction per target and lookup key."""
    return ListingContext.of(spark, tables_dir).cache_lookup


def _row_attributes(ctx: ListingContext) -> DataFrame:
    e = ctx.enriched(conformed=False)
    return e.select("title", "category", "subcategory", "brand", "brand_source")


def _distinct_attributes(ctx: ListingContext) -> DataFrame:
    """Title and attributes of each distinct combination of what they are derived from."""
    inputs = config.attach_profiles(ctx.portions, ctx.profiles).select(
        "title", "product_category", "product_subcategory", "product_brand", "brand_strategy").distinct()
    return silver.add_attributes(inputs, ctx.registry).select("title", "category", "subcategory", "brand")


def unseen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(target, key) work list of unresolved attributes the cache cannot answer."""
    ctx = ListingContext.of(spark, tables_dir)
    return imputation.unseen_keys(_distinct_attributes(ctx), ctx.cache_lookup)


def impute_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's attributes with fixed fallback words where unresolved."""
    ctx = ListingContext.of(spark, tables_dir)
    out = imputation.apply_fallbacks(_row_attributes(ctx))
    return out.select("title", F.col("brand").alias("product_brand"),
                      F.col("brand_source").alias("product_brand_source"),
                      F.col("category").alias("product_category"),
                      F.col("subcategory").alias("product_subcategory"))


def impute_from_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's attributes filled from cached predictions, then fallbacks."""
    ctx = ListingContext.of(spark, tables_dir)
    out = imputation.fill_from_cache(_row_attributes(ctx), ctx.cache_lookup)
    return out.select("title", F.col("brand").alias("product_brand"),
                      F.col("category").alias("product_category"),
                      F.col("subcategory").alias("product_subcategory"))


# ---------------------------------------------------------------- marts


def fact_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.fact


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.product


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.seller


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.date


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.time


def time_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListingContext.of(spark, tables_dir).marts.spine()


# ---------------------------------------------------------------- reports


def listing_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.listing_view(ListingContext.of(spark, tables_dir).marts)


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_metrics(ListingContext.of(spark, tables_dir).report_facts)


def by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.by_category(ListingContext.of(spark, tables_dir).report_facts)


def by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.by_seller(ListingContext.of(spark, tables_dir).report_facts)


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_brands(ListingContext.of(spark, tables_dir).report_facts)


def price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_distribution(ListingContext.of(spark, tables_dir).marts.fact)


def discount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.discount_distribution(ListingContext.of(spark, tables_dir).marts.fact)


def seller_source_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.seller_source_split(ListingContext.of(spark, tables_dir).report_facts)


def facet_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.facet_options(ListingContext.of(spark, tables_dir).report_facts)


def platform_counts(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    return analytics.platform_counts(ListingContext.of(spark, tables_dir).report_facts, filters)


def filter_listings(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    return analytics.filter_listings(ListingContext.of(spark, tables_dir).report_facts, filters)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.date_bounds(ListingContext.of(spark, tables_dir).marts.fact)


def category_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_rankings(analytics.by_category(ListingContext.of(spark, tables_dir).report_facts))


def seller_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.seller_rankings(analytics.by_seller(ListingContext.of(spark, tables_dir).report_facts))


def seller_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = ListingContext.of(spark, tables_dir).report_facts
    return analytics.seller_kpis(analytics.by_seller(rf), rf)


def seller_positioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.seller_positioning(analytics.by_seller(ListingContext.of(spark, tables_dir).report_facts))


def daily_metrics(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    return analytics.daily_metrics(ListingContext.of(spark, tables_dir).marts.fact, grain)


def metrics_by_dimension(spark: SparkSession, tables_dir: str, dims=None) -> DataFrame:
    return analytics.metrics_by_dimension(ListingContext.of(spark, tables_dir).marts, dims)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(ListingContext.of(spark, tables_dir).report_facts)


def approx_distinct_products(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product URLs per seller and local day (HyperLogLog++)."""
    rows = _with_profile(ListingContext.of(spark, tables_dir), "product_url", "scraping_time")
    rows = temporal.add_local_time(rows.withColumn("url", strip_ws(F.col("product_url"))))
    rows = rows.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return rows.groupBy("seller_slug", F.to_date("local_time").alias("date")).agg(
        F.approx_count_distinct("url", rsd).alias("approx_products"))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every mart from the stored staging table; later reports read this build.

    Returned: one row per mart with its number of rows."""
    ctx = ListingContext.of(spark, tables_dir)
    vars(ctx).pop("marts", None)
    vars(ctx).pop("report_facts", None)
    m = ctx.marts
    parts = {"fact_product": m.fact, "dim_product": m.product, "dim_seller": m.seller,
             "dim_date": m.date, "dim_time": m.time, "time_spine": m.spine()}
    counts = [df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows")) for name, df in parts.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- data quality


def column_tests(spark: SparkSession, tables_dir: str, table: str = "fact_product",
                 column: str = "fact_id", test: str = "unique", **args) -> DataFrame:
    """Violating rows of one generic column test on a table this project builds."""
    from pricelake.plans import quality
    m = ListingContext.of(spark, tables_dir).marts
    tables = {"fact_product": (m.fact, ["fact_id"]), "dim_product": (m.product, ["product_sk"]),
              "dim_seller": (m.seller, ["seller_sk"]), "dim_date": (m.date, ["date_id"]),
              "dim_time": (m.time, ["time_id"]),
              "staging": (m.staging, ["seller_slug", "dedup_value"])}
    df, key = tables[table]
    return quality.column_test(df, key, column, test, **args)


def check_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    return quality.check_discounts(ListingContext.of(spark, tables_dir).staging)


def check_image_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose image flag contradicts their image URL."""
    from pricelake.plans import quality
    return quality.check_image_flag(ListingContext.of(spark, tables_dir).marts.product)


def check_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    m = ListingContext.of(spark, tables_dir).marts
    return quality.check_calendar(m.date, m.time)


def check_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    return quality.check_orphan_facts(ListingContext.of(spark, tables_dir).marts)


def check_fact_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    return quality.check_fact_grain(ListingContext.of(spark, tables_dir).marts.fact)


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    m = ListingContext.of(spark, tables_dir).marts
    return quality.check_row_counts(m.staging, m.fact)


def check_freshness(spark: SparkSession, tables_dir: str, as_of="2027-01-01") -> DataFrame:
    from pricelake.plans import quality
    rows = _with_profile(ListingContext.of(spark, tables_dir), "scraping_time")
    return quality.check_freshness(temporal.add_local_time(rows, "scraping_time", as_of), as_of)


def feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    return quality.feed_report(ListingContext.of(spark, tables_dir).listings)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.plans import quality
    return quality.quality_report(ListingContext.of(spark, tables_dir).marts)


def step_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each step of the cleaning chain, observed during a single run of it."""
    from pricelake.plans import quality
    ctx = ListingContext.of(spark, tables_dir)
    steps = []
    raw, o = quality.step_row_counts(ctx.listings, "read")
    steps.append(("read", o))
    conformed, o = quality.step_row_counts(listings_src.conform_contract(raw), "conform")
    steps.append(("conform", o))
    keyed, o = quality.step_row_counts(silver.keyed_rows(conformed, ctx.profiles, ctx.as_of), "profile_and_time")
    steps.append(("profile_and_time", o))
    kept, o = quality.step_row_counts(silver.dedup_survivors(keyed), "dedup")
    steps.append(("dedup", o))
    enriched, o = quality.step_row_counts(silver.enrich_rows(kept, ctx.registry, ctx.marketplace), "clean")
    steps.append(("clean", o))
    staged, o = quality.step_row_counts(
        silver.staging_table(enriched, ctx.cache_lookup, ctx.holidays, HOLIDAY_COUNTRY), "staging")
    steps.append(("staging", o))
    staged.write.format("noop").mode("overwrite").save()
    rows = [(i, name, int(obs.get.get("rows", 0))) for i, (name, obs) in enumerate(steps)]
    return spark.createDataFrame(rows, "step_order int, step string, rows bigint")


# ---------------------------------------------------------------- message log and streams


def _log_path(tables_dir: str) -> str:
    from pricelake.sources.tables import table_path
    return table_path(tables_dir, "listing_messages")


def decode_messages(spark: SparkSession, tables_dir: str, log: MessageLog | None = None) -> DataFrame:
    """Contract rows of every decodable message; the others are written to a quarantine table."""
    log = log or MessageLog(_log_path(tables_dir))
    stored = log.read(spark)
    messages.quarantined_messages(stored, log.codec).write.parquet(new_shared_path(spark, "quarantine"))
    return messages.decode_messages(stored, log.codec)


def publish_listing_messages(spark: SparkSession, tables_dir: str, sink: MessageLog | str | None = None) -> DataFrame:
    """Encode every row of the valid seller files as a message, publish it to ``sink`` and count per file.

    Files failing validation publish nothing and are reported with 0 messages.  Only the messages
    of this run count, whatever the sink held before."""
    ctx = ListingContext.of(spark, tables_dir)
    sink = MessageLog.of(sink or new_shared_path(spark, "published-messages"))
    report = materialize(listings_src.validate_listing_files(ctx.listings), "file-validation")
    counts = report.select("source_file", F.when(F.col("passed"), F.col("rows")).otherwise(0).alias("messages"))
    rows = listings_src.conform_contract(ctx.listings).join(report.where("passed"), "source_file", "left_semi")
    published, expected = sink.append(messages.encode_messages(rows, sink.codec)), counts.agg(F.sum("messages")).first()[0] or 0
    if published != expected:
        raise RuntimeError(f"published {published} of {expected} messages")
    return counts


def encode_binary_log(spark: SparkSession, tables_dir: str, log: MessageLog | str | None = None,
                      sink: MessageLog | str | None = None) -> DataFrame:
    """Rewrite a message log with binary records as values, and return the messages of this run.

    They are added to ``sink``, a new folder if none is given, whose readers find them by
    ``MessageLog(..., codec="binary")``."""
    source = MessageLog.of(log or _log_path(tables_dir))
    sink = MessageLog.of(sink or new_shared_path(spark, "binary-log"))
    encoded = materialize(messages.binary_messages(source.read(spark), source.codec), "binary-messages")
    LOG.info("%d messages written to %s", sink.append(encoded), sink.path or sink.format)
    return encoded


def stream_bronze(spark: SparkSession, tables_dir: str, log: MessageLog | str | None = None, out: str | None = None,
                  run=messages.run_available) -> DataFrame:
    """Decoded messages of the log, appended to the bronze table under ``out``; a later run goes on where this one ends.

    ``run`` may be ``messages.run_until_idle`` for a stream that waits for more messages."""
    return messages.stream_bronze(spark, log or _log_path(tables_dir), out or new_shared_path(spark, "bronze"), run)


def stream_seller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.stream_seller_counts(spark, _log_path(tables_dir), new_shared_path(spark, "seller-counts"))


def stream_hourly_seller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.stream_hourly_seller_counts(spark, _log_path(tables_dir), new_shared_path(spark, "hourly-counts"),
                                                ListingContext.of(spark, tables_dir).profiles)


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.stream_dedup_messages(spark, _log_path(tables_dir), new_shared_path(spark, "dedup-messages"))


def stream_product_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.stream_product_state(spark, _log_path(tables_dir), new_shared_path(spark, "product-state"),
                                         ListingContext.of(spark, tables_dir).profiles)


def stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages through the cleaning chain into the silver and staging tables, per micro-batch."""
    ctx = ListingContext.of(spark, tables_dir)

    def clean(batch: DataFrame) -> DataFrame:
        place = F.concat_ws(":", F.lit("message"), "partition", "offset")
        rows = config.with_seller_slug(batch.withColumn("source_file", place).fillna("unknown_seller", "seller"), ctx.profiles, "seller")
        kept = silver.keyed_survivors(listings_src.conform_contract(rows), ctx.profiles, ctx.as_of)
        return silver.enrich_rows(kept, ctx.registry, ctx.marketplace)

    def stage(cleaned: DataFrame) -> DataFrame:
        return silver.published_staging(silver.staging_table(cleaned, ctx.cache_lookup, ctx.holidays, HOLIDAY_COUNTRY))

    return messages.stream_silver(spark, _log_path(tables_dir), new_shared_path(spark, "silver"), clean, stage)


def stream_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the log twice from one checkpoint: the first run takes everything, the second nothing."""
    out = new_shared_path(spark, "drain")
    counts = []
    for run in (1, 2):
        table = messages.stream_bronze(spark, _log_path(tables_dir), out)
        counts.append((run, table))
    first = counts[0][1].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(1).alias("run"), "rows")
    return first.unionByName(counts[1][1].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(2).alias("run"), "rows"))


# ---------------------------------------------------------------- listing normalisation


def _titles(ctx: ListingContext) -> DataFrame:
    return ctx.listings.select("title").distinct()


def parse_price_text(spark: SparkSession, tables_dir: str, minor_units: bool = False) -> DataFrame:
    """First number of each distinct price text, to two places; zero is missing."""
    from pricelake.functions.text import parse_price_text as parse
    l = ListingContext.of(spark, tables_dir).listings
    texts = l.select(F.col("product_current_price").alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse(F.col("text"), minor_units).alias("price"))


def discount_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated or computed discount percentage of each listing row."""
    from pricelake.functions.titles import discount_percent
    l = ListingContext.of(spark, tables_dir).listings
    return l.select("product_url", "product_discount",
                    discount_percent(F.col("product_discount"), F.col("product_current_price"),
                                     F.col("product_old_price")).alias("percent"))


def canonical_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical form of each distinct listing URL."""
    from pricelake.functions.titles import canonical_url as canon
    l = ListingContext.of(spark, tables_dir).listings
    urls = l.select(strip_ws(F.col("product_url")).alias("url")).filter(
        F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    return urls.select("url", canon(F.col("url")).alias("canonical"))


def slug_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle and readable title of each distinct listing URL."""
    from pricelake.functions import titles
    l = ListingContext.of(spark, tables_dir).listings
    urls = l.select(F.col("product_url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    out = urls.withColumn("handle", titles.url_handle(F.col("url")))
    return out.withColumn("slug_title", titles.slug_title(F.col("handle")))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """in_stock, out_of_stock or null for each distinct availability text."""
    from pricelake.operators.pricing import stock_status as status
    l = ListingContext.of(spark, tables_dir).listings
    texts = l.select(F.col("product_availability").alias("text")).distinct()
    return texts.select("text", status(F.col("text")).alias("status"))


def normalize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English and Arabic yes/no words of each distinct availability text as a numeric flag."""
    from pricelake.operators.pricing import numeric_flag
    l = ListingContext.of(spark, tables_dir).listings
    return l.select(F.col("product_availability").alias("text")).distinct().select("text", numeric_flag("text").alias("flag"))


def extract_ram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import ram_gb
    return _titles(ListingContext.of(spark, tables_dir)).select("title", ram_gb(F.col("title")).alias("ram_gb"))


def extract_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import storage_gb, storage_kind
    t = _titles(ListingContext.of(spark, tables_dir)).withColumn("storage_gb", storage_gb(F.col("title")))
    return t.withColumn("kind", F.when(F.col("storage_gb").isNotNull(), storage_kind(F.col("title"))))


def extract_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import quantity_text
    return _titles(ListingContext.of(spark, tables_dir)).select(
        "title", quantity_text(F.col("title")).alias("quantity"))


def extract_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import colour
    return _titles(ListingContext.of(spark, tables_dir)).select("title", colour(F.col("title")).alias("color"))


def split_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import split_title as split
    l = ListingContext.of(spark, tables_dir).listings
    t = l.select(strip_ws(F.col("title")).alias("title")).filter(F.col("title").isNotNull()).distinct()
    name, specs, color = split(F.col("title"))
    return t.select("title", name.alias("name"), specs.alias("specs"), color.alias("color"))


def script_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.functions.titles import arabic_count, english_only
    t = _titles(ListingContext.of(spark, tables_dir)).withColumn("arabic_chars", arabic_count(F.col("title")))
    heavy = F.col("arabic_chars") > F.greatest(F.lit(5.0), F.length(F.coalesce("title", F.lit(""))) / 3)
    return t.select("title", "arabic_chars", heavy.alias("arabic_heavy"), english_only(F.col("title")).alias("english"))


def short_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortened listing names: no brand prefix, colour, sizes or trailing specs; at most 120 characters."""
    from pricelake.functions.titles import short_name as shorten
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    pairs = e.select("title", "brand").distinct()
    return pairs.select("title", "brand", shorten(F.col("title"), F.col("brand")).alias("short_name"))


def _with_family(e: DataFrame) -> DataFrame:
    from pricelake.functions import titles
    name, _, _ = titles.split_title(F.col("title"))
    parts = [titles.slugify(F.col("brand")), titles.slugify(F.col("category")), titles.slugify(name),
             F.coalesce(titles.ram_gb(F.col("title")).cast("string"), F.lit("")),
             F.coalesce(titles.storage_gb(F.col("title")).cast("string"), F.lit(""))]
    return e.withColumn("family_id", F.substring(F.sha1(F.concat_ws("|", *parts)), 1, 12))


def product_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 12-hex-digit family id of every listing row from brand, category, name, RAM and storage."""
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    return _with_family(e).select("title", "seller_slug", "family_id")


def cheapest_offer_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product family sold by two or more sellers: cheapest offer, its seller and the price spread."""
    ctx = ListingContext.of(spark, tables_dir)
    kept = silver.enrich_rows(silver.dedup_survivors(ctx.keyed(False)), ctx.registry, ctx.marketplace)
    offers = _with_family(kept).filter(F.col("cur_price") > 0)
    fam = offers.groupBy("family_id").agg(
        F.count_distinct("seller_slug").alias("sellers"),
        F.min("cur_price").alias("min_price"), F.max("cur_price").alias("max_price"),
        F.min(F.struct("cur_price", "seller_slug")).alias("cheapest"))
    return fam.filter(F.col("sellers") >= 2).select(
        "family_id", "sellers", "min_price", "max_price", F.col("cheapest.seller_slug").alias("cheapest_seller"),
        ((F.col("max_price") - F.col("min_price")) / F.col("min_price") * 100).alias("spread_pct"))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's current price at a seller between consecutive observations."""
    from pricelake.operators.history import price_changes
    e = ListingContext.of(spark, tables_dir).enriched(conformed=False)
    obs = e.select("seller_slug", strip_ws(F.col("product_url")).alias("product_url"), "local_time",
                   F.col("cur_price").alias("price")).filter(F.col("product_url").isNotNull())
    return price_changes(obs)


VALID_REASONS = ("no_title", "no_url", "no_price", "no_image", "test_product", "logo_image")


def valid_listings(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Every listing row with its rejection reasons and whether it is kept; rejected rows are also written apart."""
    from pricelake.functions.text import is_null_like, parse_price_text as parse
    l = ListingContext.of(spark, tables_dir).listings
    img = F.col("product_image_url")
    checks = [
        ("no_title", is_null_like(F.col("title"))),
        ("no_url", F.col("product_url").isNull() | (strip_ws(F.col("product_url")) == "")),
        ("no_price", parse(F.col("product_current_price")).isNull()),
        ("no_image", is_null_like(img)),
        ("test_product", F.coalesce(F.col("title").rlike(r"(?i)(?<![\p{L}\p{N}])test(?![\p{L}\p{N}])"), F.lit(False))),
        ("logo_image", F.coalesce(F.lower(img).contains("logo"), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    out = l.select("source_file", "title", reasons.alias("reasons")).withColumn("kept", F.size("reasons") == 0)
    out.filter(~F.col("kept")).write.parquet(rejected_path or new_shared_path(spark, "rejected-listings"))
    return out


def dedup_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row flagged kept or removed: one kept row per seller and best identity.

    Rows are counted per identity and file; the first file of an identity has the kept row.  A
    task writes out the rows of single files, however many an identity has in all.
    """
    from pricelake.functions.titles import canonical_url as canon
    l = ListingContext.of(spark, tables_dir).listings
    fallback = F.concat_ws("|", *(F.coalesce(strip_ws(F.col(c)), F.lit(""))
                                  for c in ("title", "product_current_price", "product_image_url")))
    key = ["seller_slug", "identity"]
    counts = l.select("seller_slug", "source_file", F.coalesce(canon(F.col("product_url")), fallback).alias("identity")) \
        .groupBy(*key, "source_file").agg(F.count(F.lit(1)).alias("n"))
    firsts = counts.groupBy(*key).agg(F.min("source_file").alias("first_file"))
    flagged = counts.join(firsts, key)
    flags = F.transform(F.sequence(F.lit(1), F.col("n").cast("int")),
                        lambda i: (i == 1) & (F.col("source_file") == F.col("first_file")))
    return flagged.select(*key, F.explode(flags).alias("kept"))


# ---------------------------------------------------------------- extraction from stored documents


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.sources.tables import spread
    return spread(ListingContext.of(spark, tables_dir).table("fetched_docs"))


def clean_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.clean_markup(_docs(spark, tables_dir))


def sitemap_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.sitemap_urls(_docs(spark, tables_dir))


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.page_links(_docs(spark, tables_dir))


def jsonld_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.jsonld_products(_docs(spark, tables_dir))


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.listing_cards(_docs(spark, tables_dir))


def spec_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.spec_tables(_docs(spark, tables_dir))


def breadcrumb_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.breadcrumb_path(_docs(spark, tables_dir))


def explode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.explode_variants(_docs(spark, tables_dir))


def price_range_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.price_range_items(_docs(spark, tables_dir))


def embedded_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.embedded_products(_docs(spark, tables_dir))


def menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.menu_items(_docs(spark, tables_dir))


def category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.category_tree(_docs(spark, tables_dir))


def collection_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.collection_memberships(_docs(spark, tables_dir))


def primary_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.primary_collection(_docs(spark, tables_dir))


def coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.coverage_audit(_docs(spark, tables_dir))


def merge_crawl_state(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge the crawl runs into the state table stored at ``state_path`` and return the table."""
    from pricelake.operators import crawl
    runs = ListingContext.of(spark, tables_dir).table("crawl_frontier")
    return crawl.store_state(runs, state_path or new_shared_path(spark, "crawl-state"))


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged URLs per site and status."""
    from pricelake.operators import crawl
    return crawl.pending_counts(crawl.merge_crawl_state(ListingContext.of(spark, tables_dir).table("crawl_frontier")))


# ---------------------------------------------------------------- cache upkeep and model-assisted filling


def compact_cache(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the prediction cache as a new version with one answer per target and key."""
    ctx = ListingContext.of(spark, tables_dir)
    return imputation.write_compacted(ctx.table("prediction_cache"), out_path or new_shared_path(spark, "cache"))


def extend_prediction_cache(spark: SparkSession, tables_dir: str, predictor=imputation.last_word,
                            additions: str | None = None) -> DataFrame:
    """Ask the predictor for every key without a cached answer, and append its answers to the cache.

    ``additions`` is the folder of appended answers that later runs read too."""
    ctx = ListingContext.of(spark, tables_dir)
    answers = imputation.extend_cache(_distinct_attributes(ctx), ctx.table("prediction_cache"), predictor,
                                      additions or new_shared_path(spark, "predictions"))
    return answers.select("target", "input_key", "predicted_value")


def predict_with_failover(spark: SparkSession, tables_dir: str, predictors=imputation.STAND_INS, attempts: int = 3,
                          additions: str | None = None) -> DataFrame:
    """Ask the predictors in order for every key without a cached answer; each gets what the earlier ones left open.

    Answers are appended to the cache under ``additions``, which later runs read too."""
    ctx = ListingContext.of(spark, tables_dir)
    return imputation.predict_with_failover(_distinct_attributes(ctx), ctx.table("prediction_cache"), predictors,
                                            additions or new_shared_path(spark, "predictions"), attempts)


def impute_attributes(spark: SparkSession, tables_dir: str, predictor=None, additions: str | None = None) -> DataFrame:
    """Fill category, subcategory and brand from the cache, new predictions, then fallbacks.

    With a ``predictor``, keys without a cached answer are asked first and the answers stored under ``additions``."""
    ctx = ListingContext.of(spark, tables_dir)
    rows, cache = _row_attributes(ctx), ctx.table("prediction_cache")
    if predictor:
        additions = additions or new_shared_path(spark, "predictions")
        imputation.extend_cache(rows, cache, predictor, additions)
    out = imputation.fill_from_cache(rows, imputation.cache_lookup(imputation.extended_cache(cache, additions)))
    return out.select("title", F.col("brand").alias("product_brand"), F.col("brand_source").alias("product_brand_source"),
                      F.col("category").alias("product_category"), F.col("subcategory").alias("product_subcategory"))


def map_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract listings from catalogue responses, by each site's configured fields."""
    from pricelake.operators import payloads
    ctx = ListingContext.of(spark, tables_dir)
    return payloads.configured_listings(ctx.table("catalog_responses"), ctx.table("payload_fields"))


def product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelake.operators import extract
    return extract.product_pages(_docs(spark, tables_dir))


def keyword_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 'parent > child' category path per product payload: that of the longest known keyword in its
    product type, tags or title, else by the registry's ordered rules."""
    from pricelake.operators import extract, keywords, taxonomy
    ctx = ListingContext.of(spark, tables_dir)
    p = extract.product_payloads(_docs(spark, tables_dir))
    texts = F.concat(F.array("p.product_type", "p.title"), F.coalesce("p.tags", F.array().cast("array<string>")))
    rows = p.select("doc_id", "site", F.col("p.id").alias("product_id"), F.col("p.title").alias("title"), texts.alias("_texts"))
    rows = rows.withColumns({"_path": keywords.keyword_path(F.col("_texts"), ctx.table("category_keywords")),
                             "_kw": F.lower(F.array_join("_texts", " "))})
    parent = F.coalesce(taxonomy.first_rule_match(ctx.registry.category_rules, "_kw"), F.lit("general"))
    child = taxonomy.first_rule_match(ctx.registry.subcategory_rules, "_kw")
    return rows.select("doc_id", "site", "product_id", "title",
                       F.coalesce("_path", F.concat_ws(" > ", parent, child)).alias("category_path"))


def dictionary_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand per distinct (title, vendor): vendor unless generic, else the longest known brand in the title,
    else the title's first token.

    Known brands are the labels of the brand column and the registry's brand names.  If the folder has a table
    ``brand_names``, a brand that it lists gives the name it stands for."""
    from pricelake.functions.text import is_null_like
    from pricelake.operators import keywords
    from pricelake.operators.taxonomy import first_token_brand
    from pricelake.sources.tables import table_path
    ctx = ListingContext.of(spark, tables_dir)
    noise = ctx.table("taxonomy_rules").where("rule_set = 'brand_noise'").select(normalize_label("match").alias("label"))
    labels = ctx.listings.select("product_brand").distinct().select(normalize_label("product_brand").alias("label")).union(noise).where(
        (F.col("label") != "") & ~F.col("label").isin(*keywords.GENERIC_VENDORS)).distinct()
    # Stored, so that their size is known: few labels go to the titles, and no word of a title is sent anywhere.
    labels = materialize(labels, "brand-labels")
    pairs = ctx.listings.select("title", F.col("product_brand").alias("vendor")).distinct()
    titles = pairs.select("title").distinct().select("title", F.split(normalize_label("title"), " ").alias("words"))
    stated = ~is_null_like(F.col("vendor")) & ~normalize_label("vendor").isin(*keywords.GENERIC_VENDORS)
    found = pairs.join(keywords.longest_known_label(titles, labels), "title", "left").select("title", "vendor", F.coalesce(
        F.when(stated, F.trim("vendor")), F.initcap("label"), first_token_brand("title")).alias("brand"))
    if stored_version(spark, table_path(tables_dir, "brand_names")) is None:
        return found
    targets = F.broadcast(keywords.brand_targets(ctx.table("brand_names")))
    return found.join(targets, F.lower("brand") == F.col("form"), "left").select(
        "title", "vendor", F.coalesce("stands_for", "brand").alias("brand"))


def extract_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole extraction job: every stored page and payload to contract listings, validated and exported.

    Listings without title, address or current price are returned with ``kept`` false and not
    exported.  The extraction runs once; exports and the result read what it stored."""
    from pricelake.operators import extract
    docs = _docs(spark, tables_dir)
    sites = docs.select("doc_id", "site", "fetched_at")

    def listing(found: DataFrame, **fields) -> DataFrame:
        columns = {("" if name == "title" else "product_") + name: F.col(c) if isinstance(c, str) else c for name, c in fields.items()}
        return extract.contract_listings(found.join(sites, "doc_id"), columns)

    stock = F.when(F.col("in_stock"), "in_stock").when(~F.col("in_stock"), "out_of_stock")
    prices = {"current_price": "price", "old_price": "old_price"}
    parts = [
        extract.product_pages(docs),
        listing(extract.listing_cards(docs), title="name", **prices, discount="badge", url="url", image_url="image"),
        listing(extract.explode_variants(docs), title="title", **prices, url="url", image_url="image", availability=stock, brand="vendor",
                category="product_type", weight=F.concat(F.col("weight_grams").cast("bigint"), F.lit("g"))),
        listing(extract.price_range_items(docs), title="name", **prices, availability=stock,
                discount=F.when(F.col("percent_off") > 0, F.concat(F.col("percent_off"), F.lit("%")))),
        listing(extract.embedded_products(docs), title="title", **prices, image_url="image"),
        listing(extract.menu_items(docs), title="name", **prices, discount="discount", image_url="image", seller="store_name", category="path"),
    ]
    complete = reduce(lambda a, b: a & b, (F.coalesce(strip_ws(c) != "", F.lit(False)) for c in ("title", "product_url", "product_current_price")))
    stored = materialize(reduce(DataFrame.unionByName, parts).withColumn("kept", complete), "extracted-listings")
    target = out_dir or new_shared_path(spark, "extracted")
    listings_src.export_listings(stored.where("kept"), csv_path=f"{target}/csv", json_path=f"{target}/json")
    return stored


def learned_category_imputation(spark: SparkSession, tables_dir: str,
                                catch_all: tuple = ("general",)) -> DataFrame:
    """Learn categories from listings the taxonomy resolves and predict them for unresolved keys.

    Training rows are the distinct (classification key, category) pairs of
    resolved listings; the model is a multinomial naive Bayes over hashed key
    words, fitted in one distributed pass.  Categories in ``catch_all`` (the
    target of a match-anything rule) count as unresolved.  Returned: one row
    per unresolved classification key with its predicted category.
    """
    ctx = ListingContext.of(spark, tables_dir)
    rows = _row_attributes(ctx).withColumn("key", imputation.lookup_key_for("category", F.col("title")))
    rows = materialize(rows.filter(F.col("key") != "").select("key", "category").distinct(), "category-keys")
    resolved = F.col("category").isNotNull() & ~F.col("category").isin(*catch_all)
    labelled = rows.filter(resolved).select("key", "category").distinct()
    unresolved = rows.filter(~resolved).select("key").distinct()
    model, to_label = imputation.train_category_model(labelled)
    return imputation.predict_categories(model, to_label, unresolved)
